"""Forecast a cycle's final breakage after its first week.

Extrapolating the first week's burn rate is biased for students who book early or late. This model
instead learns what share of the remaining hours goes unused, mainly from early usage and final
breakage in the student's previous cycles. It is linear, so training is single-pass and
reproducible.
"""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unspent.functions.breakage import HAS_HOURS, IS_CLOSED
from unspent.functions.numbers import from_hundredths, round_to_two_places
from unspent.models.cycles import STUDENT_DAY_KEY
from unspent.settings import Settings
from unspent.sources.scratch import materialise

FORECAST_DAY = 7

# Predictors of the unused share. Each is multiplied by the remaining hours.
_FEATURE_EXPRESSIONS = {
    "constant": "1",
    "early_use": "early_use",
    "early_use_squared": "early_use * early_use",
    "very_early_use": "very_early_use",
    "not_started": "not_started",
    "small_plan": "1 / hours_purchased",
    "small_plan_not_started": "not_started / hours_purchased",
    "no_history": "IF(experience = 0, 1, 0)",
    "experience": "experience",
    "past_breakage": "past_breakage",
    "past_early_use": "past_early_use",
    "past_share_of_rest": "past_breakage / (1 - past_early_use)",
    "early_use_by_experience": "early_use * experience",
    "early_use_by_past_breakage": "early_use * past_breakage",
    "early_use_by_past_early_use": "early_use * past_early_use",
    "not_started_by_experience": "not_started * experience",
    "not_started_by_past_breakage": "not_started * past_breakage",
    "not_started_by_past_early_use": "not_started * past_early_use",
}
_FEATURES = [f"x_{name}" for name in _FEATURE_EXPRESSIONS]


def build_features(cycle_usage: DataFrame, settings: Settings) -> DataFrame:
    """Build point-in-time features for each plan, using no data dated after its forecast day."""
    if settings.last_day <= FORECAST_DAY:
        raise ValueError(f"a cycle must last beyond day {FORECAST_DAY} to be forecast")

    def used_share_sql(day: int) -> str:
        return f"least(hundredths_by_day[{day}] / (hours_purchased * 100), 1)"

    cycles = materialise(
        cycle_usage.filter(HAS_HOURS).selectExpr(
            "payment_id",
            *STUDENT_DAY_KEY,
            "cycle_end",
            "days_elapsed",
            "hours_purchased",
            f"hundredths_by_day[{FORECAST_DAY}] AS booked",
            f"{used_share_sql(FORECAST_DAY // 2)} AS very_early_use",
            f"{used_share_sql(FORECAST_DAY)} AS early_use",
            f"1 - {used_share_sql(settings.last_day)} AS breakage_share",
            f"IF({IS_CLOSED}, hours_remaining, NULL) AS actual_hours",
        )
    )
    return (
        cycles.join(_compute_history_features(cycles, settings), STUDENT_DAY_KEY)
        .selectExpr(
            "*",
            "IF(booked = 0, 1, 0) AS not_started",
            "greatest(hours_purchased * 100 - booked, 0) / 100 AS hours_left",
        )
        .selectExpr(
            "*",
            *[
                f"hours_left * ({expr}) AS x_{name}"
                for name, expr in _FEATURE_EXPRESSIONS.items()
            ],
        )
    )


def train(cycles: DataFrame, cutoff_date: date, model_path: str) -> None:
    """Fit on the :func:`build_features` rows closed by ``cutoff_date`` and save to a new path."""
    training_df = cycles.filter(
        f"actual_hours IS NOT NULL AND cycle_end <= DATE '{cutoff_date}'"
    ).selectExpr("CAST(actual_hours AS DOUBLE) AS label", *_FEATURES)
    # A weak prior (one remaining hour, half of which goes unused) keeps the fit well defined
    # for a market with no history.
    prior_df = cycles.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "id / 2 AS label", "id AS x_constant"
    )
    training_df = training_df.unionByName(prior_df, allowMissingColumns=True).fillna(0)
    regression = LinearRegression(solver="normal", fitIntercept=False, regParam=1e-3)
    regression.fit(_assemble_features(training_df)).save(model_path)


def forecast(cycles: DataFrame, settings: Settings, model_path: str) -> DataFrame:
    """Score cycles that have reached the forecast day, including burn-rate estimates and actuals."""
    scoring_df = _assemble_features(cycles.filter(f"days_elapsed >= {FORECAST_DAY}"))
    projection = (
        f"hours_purchased - booked_hours * {settings.cycle_days} / {FORECAST_DAY}"
    )
    return (
        LinearRegressionModel.load(model_path)
        .transform(scoring_df)
        .withColumn("booked_hours", from_hundredths("booked"))
        .select(
            "payment_id",
            F.expr(
                "least(greatest(round(prediction, 4), 0), hours_left) AS predicted_hours"
            ),
            round_to_two_places(f"greatest({projection}, 0)").alias(
                "burn_estimate_hours"
            ),
            "actual_hours",
        )
    )


def _compute_history_features(cycles: DataFrame, settings: Settings) -> DataFrame:
    """Compute means per student and start date over their cycles closed by the forecast day.

    A pseudocount of one cycle shrinks the means towards 0, so short histories carry less weight.
    """
    history_window = (
        Window.partitionBy("student_id")
        .orderBy(F.unix_date("cycle_start"))
        .rangeBetween(Window.unboundedPreceding, FORECAST_DAY - settings.last_day)
    )
    daily_totals = cycles.groupBy(*STUDENT_DAY_KEY).agg(
        F.expr("count(*) AS experience"),
        F.expr("sum(breakage_share) AS past_breakage"),
        F.expr("sum(early_use) AS past_early_use"),
    )
    measures = ["experience", "past_breakage", "past_early_use"]
    running_totals = daily_totals.withColumns(
        {name: F.zeroifnull(F.sum(name).over(history_window)) for name in measures}
    )
    return running_totals.withColumns(
        {name: F.expr(f"{name} / (experience + 1)") for name in measures}
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(df)
