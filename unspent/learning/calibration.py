"""Least-squares regression of final breakage on unbooked hours for each day of the cycle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unspent.functions.breakage import HAS_HOURS, IS_CLOSED
from unspent.settings import Settings


def fit_calibration_lines(cycle_usage: DataFrame, settings: Settings) -> DataFrame:
    """Fit each day's line from its moments in one pass. Both variables are shares of plan hours."""

    def unbooked_share_sql(booked_hundredths: str) -> str:
        return f"greatest(hours_purchased * 100 - {booked_hundredths}, 0) / (hours_purchased * 100)"

    open_day_usage = f"slice(hundredths_by_day, 1, {settings.last_day})"
    moments = (
        cycle_usage.filter(f"{IS_CLOSED} AND {HAS_HOURS}")
        .selectExpr(
            "hours_purchased",
            f"{unbooked_share_sql('hundredths')} AS y",
            f"posexplode({open_day_usage}) AS (days_elapsed, booked)",
        )
        .withColumn("x", F.expr(unbooked_share_sql("booked")))
        .groupBy("days_elapsed")
        .agg(
            F.expr("count(*) AS cycles"),
            F.expr("avg(x) AS mean_x"),
            F.expr("avg(y) AS mean_y"),
            F.expr("var_pop(y) AS variance_y"),
            F.expr("covar_pop(x, y) AS covariance"),
            F.expr("IF(min(x) = max(x), 0, covar_pop(x, y) / var_pop(x)) AS slope"),
        )
    )
    return moments.selectExpr(
        "days_elapsed",
        "cycles",
        "mean_y - slope * mean_x AS intercept",
        "slope",
        "sqrt(greatest(variance_y - slope * covariance, 0)) AS rmse",
    )
