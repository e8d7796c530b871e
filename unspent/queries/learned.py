"""Machine learning queries. Predictions are made only for cycles paid after the training period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unspent.learning import breakage_forecast, burn_patterns, renewal_risk
from unspent.learning.calibration import fit_calibration_lines
from unspent.models.cycles import with_renewal
from unspent.models.graph import Models
from unspent.settings import DEFAULTS, Settings
from unspent.sources.scratch import materialise, new_scratch_path
from unspent.sources.warehouse import Warehouse

TRAIN_UNTIL = date(2026, 1, 31)


def learned_breakage_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    until: date = TRAIN_UNTIL,
) -> DataFrame:
    """Train and save a breakage model on first-week features, then score holdout cycles with it."""
    models = Models.read(spark, data_dir, settings)
    model_path = new_scratch_path(spark, "model")
    features = breakage_forecast.build_features(models.used(models.cycles), settings)
    breakage_forecast.train(features, until, model_path)
    holdout = features.filter(F.col("cycle_start") > until)
    return breakage_forecast.forecast(holdout, settings, model_path)


def learned_renewal_risk(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    until: date = TRAIN_UNTIL,
) -> DataFrame:
    """Train and save the renewal model, then score closed holdout cycles with it."""
    models = Models.read(spark, data_dir, settings)
    model_path = new_scratch_path(spark, "model")
    cycle_usage = models.used(with_renewal(models.cycles, models.cycles, settings))
    features = renewal_risk.features(cycle_usage, models.cycles, settings)
    renewal_risk.train(features, until, model_path)
    return renewal_risk.score(features.filter(F.col("cycle_start") > until), model_path)


def learned_estimate_calibration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a linear regression of final breakage share on unbooked share for each day in cycle."""
    models = Models.read(spark, data_dir, settings)
    return fit_calibration_lines(models.used(models.cycles), settings)


def learned_burn_patterns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster closed cycles into four booking patterns and write a summary of each cluster."""
    models = Models.read(spark, data_dir, settings)
    weekly_shares = materialise(
        burn_patterns.weekly_shares(models.used(models.cycles), settings)
    )
    labelled_cycles = burn_patterns.label(
        weekly_shares, burn_patterns.fit_centroids(weekly_shares)
    )
    Warehouse.scratch(spark).table("burn_patterns").overwrite(
        burn_patterns.summarise_clusters(labelled_cycles)
    )
    return labelled_cycles
