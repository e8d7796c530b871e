"""Cohort analysis of students grouped by join month or first payment month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unspent.functions.breakage import IS_CLOSED, revenue
from unspent.functions.numbers import sum_or_zero
from unspent.operators.series import calendar_window, fill_months
from unspent.settings import Settings

_COHORT_COLUMN = "first_payment_cohort"


def compute_retention(cycles: DataFrame, settings: Settings) -> DataFrame:
    """Compute the share of each first-payment cohort paying each month, through the as-of date."""
    paid_months = (
        cycles.filter(F.col("cycle_start") <= settings.as_of)
        .groupBy("student_id")
        .agg(F.collect_set("payment_cohort").alias("months"))
        .selectExpr(
            f"array_min(months) AS {_COHORT_COLUMN}", "explode(months) AS month"
        )
    )
    monthly_payers = paid_months.groupBy(_COHORT_COLUMN, "month").agg(
        F.expr("count(*) AS paying_students")
    )
    cohort_size = F.first("paying_students").over(
        calendar_window("month", [_COHORT_COLUMN])
    )
    return (
        fill_months(monthly_payers, "month", settings.as_of, by=[_COHORT_COLUMN])
        .withColumn("cohort_students", cohort_size)
        .select(
            _COHORT_COLUMN, _months_since_cohort(), "cohort_students", "paying_students"
        )
        .withColumn("retention", F.expr("paying_students / cohort_students"))
    )


def compute_cumulative_revenue(
    cycles_with_usage: DataFrame, settings: Settings
) -> DataFrame:
    """Compute recognised revenue by cohort and close month, with a running total per student."""
    # Open cycles get a null month: they have no recognised revenue but count towards cohort size.
    per_student = (
        cycles_with_usage.withColumn("breakage_hours", F.col("hours_remaining"))
        .withColumns(revenue(settings))
        .groupBy(
            "student_id",
            F.expr(f"IF({IS_CLOSED}, trunc(cycle_end, 'month'), NULL) AS month"),
        )
        .agg(
            F.min("cycle_start").alias("first_start"),
            sum_or_zero("breakage_usd").alias("breakage_usd"),
            sum_or_zero("total_revenue_usd").alias("revenue_usd"),
        )
        .withColumn(
            "first_payment", F.min("first_start").over(Window.partitionBy("student_id"))
        )
    )
    monthly_totals = per_student.groupBy(
        F.trunc("first_payment", "month").alias(_COHORT_COLUMN), "month"
    ).agg(
        F.expr("count_if(first_start = first_payment) AS first_cycles"),
        sum_or_zero("breakage_usd").alias("breakage_usd"),
        sum_or_zero("revenue_usd").alias("revenue_usd"),
    )
    cumulative_revenue = (
        F.sum("revenue_usd")
        .over(calendar_window("month", [_COHORT_COLUMN]))
        .cast("double")
    )
    cohort_size = F.sum("first_cycles").over(Window.partitionBy(_COHORT_COLUMN))
    return (
        monthly_totals.withColumn("cohort_students", cohort_size)
        .filter("month IS NOT NULL")
        .select(
            _COHORT_COLUMN,
            _months_since_cohort(),
            "cohort_students",
            "breakage_usd",
            "revenue_usd",
            (cumulative_revenue / F.col("cohort_students")).alias(
                "cumulative_per_student_usd"
            ),
        )
    )


def compute_conversion(dim_students: DataFrame) -> DataFrame:
    """Compute conversion metrics and established student counts by join month and channel."""
    # The exact median keeps one counter per distinct number of days, not one value per student.
    return dim_students.groupBy("join_cohort", "acquisition_channel").agg(
        F.expr("count(*) AS students"),
        F.expr("count(first_payment_date) AS payers"),
        F.expr("count_if(lifecycle_stage = 'established') AS established"),
        F.expr("count(first_payment_date) / count(*) AS conversion_rate"),
        F.expr("median(days_to_first_payment) AS median_days_to_first_payment"),
    )


def _months_since_cohort() -> Column:
    return F.expr(
        f"12 * (year(month) - year({_COHORT_COLUMN})) + month(month) - month({_COHORT_COLUMN}) AS months_since"
    )
