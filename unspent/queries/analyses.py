"""Analyses of revenue, estimates, cohorts, segments, booking and renewal."""

from pyspark.sql import DataFrame, SparkSession

from unspent.functions.breakage import HAS_HOURS
from unspent.models.cycles import with_payment_history, with_renewal, with_student
from unspent.models.graph import Models
from unspent.reports import (
    approximate,
    booking,
    cohorts,
    estimates,
    finance,
    renewals,
    segments,
    what_if,
)
from unspent.settings import DEFAULTS, Settings


def monthly_recognised_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return commission and breakage by cycle close month."""
    models = Models.read(spark, data_dir, settings)
    return finance.compute_recognised_revenue(models.settled(models.cycles))


def open_plan_value_rollforward(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the monthly roll-forward of the prepaid value of open cycles."""
    return finance.build_open_value_rollforward(
        Models.read(spark, data_dir, settings).cycles, settings
    )


def outstanding_bridge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the daily change in estimated outstanding breakage over the reporting period."""
    opening_date = settings.days_ago(settings.report_days + 1)
    snapshots = Models.read(spark, data_dir, settings).valued_days(opening_date)
    return finance.outstanding_bridge(snapshots, settings)


def expected_breakage_by_close_date(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return estimated outstanding breakage by cycle close date."""
    return finance.forecast_breakage_by_close_date(
        Models.read(spark, data_dir, settings).valued_payments()
    )


def estimate_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a prediction interval for each active cycle's breakage estimate."""
    models = Models.read(spark, data_dir, settings)
    return estimates.compute_prediction_intervals(models.used(models.cycles), settings)


def estimate_accuracy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the error of past daily estimates, by day in cycle and estimation method."""
    return estimates.compute_accuracy(
        Models.read(spark, data_dir, settings).valued_days(), settings
    )


def early_fallback_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the historical rate against the burn-rate projection, by day in cycle."""
    models = Models.read(spark, data_dir, settings)
    return estimates.backtest_fallback(models.used(models.cycles), settings)


def cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the share of each first-payment cohort that pays in each subsequent month."""
    return cohorts.compute_retention(
        Models.read(spark, data_dir, settings).cycles, settings
    )


def cohort_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return cumulative recognised revenue per student for each first-payment cohort."""
    models = Models.read(spark, data_dir, settings)
    return cohorts.compute_cumulative_revenue(models.used(models.cycles), settings)


def conversion_by_channel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return paid conversion and time to first payment, by signup month and channel."""
    return cohorts.compute_conversion(
        Models.read(spark, data_dir, settings).dim_students
    )


def breakage_segment_cube(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return actual breakage for every combination of student attributes, with all subtotals."""
    models = Models.read(spark, data_dir, settings)
    return segments.build_segment_cube(models.settled(models.cycles), models.students)


def breakage_by_historical_segment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return actual breakage by student country and persona as of the time of payment."""
    models = Models.read(spark, data_dir, settings)
    closed_cycles = models.settled(models.cycles)
    return segments.summarise_by_segment_at_payment(
        closed_cycles, models.students, models.stg_student_updates
    )


def burn_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return plan usage over the cycle, by plan size and student type (new or returning)."""
    models = Models.read(spark, data_dir, settings)
    return booking.compute_burn_curve(models.used(with_payment_history(models.cycles)))


def lesson_frequency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return lesson frequency metrics for each student."""
    return booking.compute_lesson_frequency(
        Models.read(spark, data_dir, settings).lesson_days, settings
    )


def booking_nudge_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each persona's top 100 cycles by amount at risk, among those with a week to book."""
    models = Models.read(spark, data_dir, settings)
    cycles = with_student(models.cycles, models.students)
    active_cycles = models.used(cycles, settings.first_start_covering(settings.as_of))
    return booking.build_nudge_list(active_cycles, settings)


def renewal_by_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the renewal rate by share of plan hours used."""
    models = Models.read(spark, data_dir, settings)
    cycles = with_renewal(with_payment_history(models.cycles), models.cycles, settings)
    return renewals.compute_renewal_rate_by_usage(models.used(cycles))


def plan_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return plan upgrades, downgrades and lapses, with the preceding cycle's breakage."""
    models = Models.read(spark, data_dir, settings)
    return renewals.compute_plan_transitions(
        models.used(renewals.with_next_plan(models.cycles))
    )


def plan_lifetime_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the expected discounted lifetime revenue per student, by plan size."""
    models = Models.read(spark, data_dir, settings)
    cycles = models.cycles.filter(HAS_HOURS)
    return renewals.compute_lifetime_value(
        models.settled(with_renewal(cycles, cycles, settings)), settings
    )


def subscription_spells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each student's continuous subscription periods."""
    return renewals.build_subscription_periods(
        Models.read(spark, data_dir, settings).cycles, settings
    )


def allocate_lessons_oldest_first(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each plan's unused hours under FIFO allocation, without double-counting lessons."""
    models = Models.read(spark, data_dir, settings)
    return what_if.allocate_oldest_first(models.cycles, models.lesson_days)


def breakage_with_rollover(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each closed cycle's breakage if unused hours rolled over to an on-time renewal."""
    models = Models.read(spark, data_dir, settings)
    return what_if.with_rollover(models.used(models.cycles), settings)


def approx_active_students(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate daily and trailing four-week active student counts over the reporting period."""
    return approximate.estimate_active_students(
        Models.read(spark, data_dir, settings).stg_lessons, settings
    )


def approx_paying_students(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the distinct count of paying students, by month and plan size and in total."""
    return approximate.estimate_paying_students(
        Models.read(spark, data_dir, settings).cycles
    )


def approx_breakage_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the median and upper quantiles of actual breakage per plan size."""
    models = Models.read(spark, data_dir, settings)
    return approximate.estimate_breakage_quantiles(models.settled(models.cycles))


def audit_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a reproducible, weighted sample of closed cycles per plan size for manual review."""
    models = Models.read(spark, data_dir, settings)
    sample = approximate.stratified_sample(models.cycles)
    return approximate.build_audit_sheet(sample, models.stg_lessons, settings)


def breakage_drivers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the share of breakage variance explained by each plan or student attribute."""
    models = Models.read(spark, data_dir, settings)
    return segments.breakage_drivers(models.used(models.profiled_cycles))
