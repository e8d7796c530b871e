"""Logistic regression model for the probability that a closed cycle is renewed."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unspent.functions.breakage import HAS_HOURS, IS_CLOSED
from unspent.models.cycles import STUDENT_HOUR_KEY
from unspent.settings import Settings
from unspent.sources.scratch import materialise

_FEATURES = ["used_share", "is_first", "is_on_time", "is_top_up"]


def features(cycles: DataFrame, all_cycles: DataFrame, settings: Settings) -> DataFrame:
    """Build features for each closed plan. ``cycles`` must include usage and renewal columns.

    The features are the share of the plan used and the payment type: a first payment, a renewal
    exactly on the due date, or a top-up during another cycle, which is rarely renewed itself.
    """
    student_window = Window.partitionBy("student_id").orderBy(
        F.unix_date("cycle_start")
    )

    def has_payment_between(start_offset: int, end_offset: int) -> Column:
        return (
            F.count("*").over(student_window.rangeBetween(start_offset, end_offset)) > 0
        )

    is_on_time = has_payment_between(-settings.cycle_days, -settings.cycle_days)
    timing_flags = {
        "is_first": F.rank().over(student_window) == 1,
        "is_on_time": is_on_time,
        "is_top_up": has_payment_between(-settings.cycle_days, -1) & ~is_on_time,
    }
    timing_df = (
        all_cycles.select(*STUDENT_HOUR_KEY).distinct().withColumns(timing_flags)
    )
    return materialise(
        cycles.filter(f"{IS_CLOSED} AND {HAS_HOURS}")
        .join(timing_df, STUDENT_HOUR_KEY, "left")
        .selectExpr(
            "payment_id",
            "cycle_start",
            f"date_add(cycle_end, {settings.renewal_days}) AS known_on",
            "renewed",
            "round(least(hundredths / (hours_purchased * 100), 1), 2) AS used_share",
            *timing_flags,
        )
    )


def train(cycles: DataFrame, cutoff_date: date, model_path: str) -> None:
    """Fit on the :func:`features` rows with labels known by ``cutoff_date`` and save to a new path.

    Identical examples are pre-aggregated, so each solver iteration reads a few hundred weighted
    rows regardless of the number of cycles.
    """
    training_df = (
        cycles.filter(f"renewed IS NOT NULL AND known_on <= DATE '{cutoff_date}'")
        .groupBy(F.expr("CAST(renewed AS BIGINT) AS label"), *_FEATURES)
        .count()
    )
    # One pseudo-observation per class keeps the fit well defined for a market with no history.
    prior_df = cycles.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "id AS label", "1 AS count"
    )
    training_df = (
        training_df.unionByName(prior_df, allowMissingColumns=True)
        .fillna(0)
        .fillna(False)
    )
    LogisticRegression(weightCol="count", regParam=1e-3).fit(
        _assemble_features(training_df)
    ).save(model_path)


def score(cycles: DataFrame, model_path: str) -> DataFrame:
    """Return each cycle's renewal probability and its actual outcome, if known."""
    scored_df = LogisticRegressionModel.load(model_path).transform(
        _assemble_features(cycles)
    )
    probability = F.round(vector_to_array(F.col("probability"))[1], 4)
    return scored_df.select(
        "payment_id", probability.alias("renewal_probability"), "renewed"
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(df)
