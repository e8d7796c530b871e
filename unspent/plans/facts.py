"""Build and incrementally update the two fact tables.

``fct_payments`` is upserted: each run reprocesses the payments in the lookback window and updates
only the columns that change during a cycle. ``fct_breakage_daily`` is append-only: each run adds
the dates after its latest snapshot. Both steps are idempotent and safe to restart.
"""

import logging
from collections.abc import Collection, Iterator
from contextlib import ExitStack, contextmanager
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unspent.functions.breakage import booking_state
from unspent.functions.dates import on_or_after
from unspent.models import facts, rates
from unspent.models.cycles import cycle_progress
from unspent.models.graph import Models
from unspent.models.staging import plan_value_columns
from unspent.operators.merge import merge
from unspent.plans.rate_memory import RateTotalsCache
from unspent.plans.sizing import tune_shuffle_for_history
from unspent.session import run_concurrently, small_splits
from unspent.settings import Settings
from unspent.sources.scratch import temporary
from unspent.sources.table import Table
from unspent.sources.warehouse import Warehouse

PAYMENT_FACT = "fct_payments"
DAILY_FACT = "fct_breakage_daily"
SNAPSHOT_KEY = ("payment_id", "snapshot_date")

# Metadata key for the daily fact's retention cutoff: snapshots before this date have been expired.
EXPIRED_BEFORE = "expired_before"
NO_EXPIRY_METADATA = {EXPIRED_BEFORE: str(date.min)}

# Columns that a merge updates on matched rows. All others keep their inserted values: the student's
# segment and lifecycle, the historical rates and the overbooked flag.
SNAPSHOT_UPDATE_COLUMNS = """
    cycle_status hours_booked_so_far hours_remaining daily_burn_rate is_fully_booked
    estimation_method is_estimate breakage_hours actual_breakage_hours estimated_breakage_hours
    breakage_usd actual_breakage_usd estimated_breakage_usd commission_usd total_revenue_usd
    updated_at
""".split()
PAYMENT_UPDATE_COLUMNS = [
    *SNAPSHOT_UPDATE_COLUMNS,
    "days_elapsed",
    "days_remaining",
    "lessons_count",
    "last_booking_date",
]

# Cycle columns that snapshots neither include nor depend on.
_NON_SNAPSHOT_COLUMNS = [
    *(
        name
        for name in facts.PAYMENT_FACT_COLUMNS
        if name not in facts.DAILY_FACT_COLUMNS
    ),
    "first_payment_date",
    "payment_hour",
]

# Each task sorts its snapshots by partition. This many rows take about 200 MB and fit in memory;
# spilling them would write several times the size of the table.
_SNAPSHOTS_PER_TASK = 500_000

# Across this many days, a 4 MB split of cycles expands to about _SNAPSHOTS_PER_TASK rows.
_MAX_DAYS_WITHOUT_SHUFFLE = 3

_log = logging.getLogger(__name__)


def update_facts(
    models: Models,
    warehouse: Warehouse,
    names: Collection[str] = (PAYMENT_FACT, DAILY_FACT),
    *,
    rebuild: bool = False,
    payment_updates: Collection[str] = tuple(PAYMENT_UPDATE_COLUMNS),
) -> None:
    """Update fact tables through the as-of date. Missing tables are built in full.

    Args:
        names: The fact tables to update. Lessons are matched to cycles once for both.
        rebuild: Run a full refresh instead of an incremental update.
        payment_updates: The columns of ``fct_payments`` that a merge may update.
    """
    if not names or not set(names) <= {PAYMENT_FACT, DAILY_FACT}:
        raise ValueError(f"the facts are {PAYMENT_FACT} and {DAILY_FACT}, not {names}")
    settings = models.settings
    start_dates, writers = [], []
    if PAYMENT_FACT in names:
        table = warehouse.table(PAYMENT_FACT)
        since = settings.lookback_start if table.exists and not rebuild else date.min
        if since > date.min:
            validate_run_order(table, settings)
            _warn_if_runs_were_missed(table, settings)
        start_dates.append(since)
        writers.append(
            partial(_write_payments, table, settings, since, payment_updates)
        )
    if DAILY_FACT in names:
        table = warehouse.table(DAILY_FACT)
        latest_date = None if rebuild else table.latest_date()
        first_day = latest_date + timedelta(days=1) if latest_date else date.min
        start_dates.append(settings.first_start_covering(first_day))
        writers.append(partial(_write_snapshots, table, settings, first_day))

    base_options = {"by_day": DAILY_FACT in names, "by_payment": PAYMENT_FACT in names}
    with fact_base(models, warehouse, min(start_dates), **base_options) as base:
        run_concurrently(
            warehouse.spark, *[partial(writer, base) for writer in writers]
        )


@contextmanager
def fact_base(
    models: Models,
    warehouse: Warehouse,
    since: date = date.min,
    *,
    by_day: bool,
    by_payment: bool = True,
    as_reported: bool = False,
) -> Iterator[DataFrame]:
    """Yield the payment cycles from ``since`` onward, with student attributes, usage and rates.

    If no rate totals are cached from an earlier run, all cycles are included. Numbering even recent
    cycles requires each student's full history, so the tasks that build them, and those that read
    them inside the ``with`` block, are always sized for that history.

    Args:
        by_day: Include the daily usage that snapshots need.
        by_payment: Include the columns that only the payment fact needs.
        as_reported: Exclude each lesson from the daily usage until its load date.
    """
    spark = warehouse.spark
    rate_cache = RateTotalsCache(models, warehouse, since)
    unused_cols = [
        "payment_ts",
        "source_line",
        *([] if by_day else ["hundredths_by_day"]),
    ]
    unused_cols += [] if by_payment else _NON_SNAPSHOT_COLUMNS
    derived_cols = _derived_columns(models.settings)
    recent = rate_cache.recent_cycles(as_reported=as_reported).drop(
        *unused_cols, *derived_cols
    )
    with ExitStack() as stack:
        stack.enter_context(
            tune_shuffle_for_history(models, narrowed=rate_cache.since > date.min)
        )
        write_recent = partial(
            stack.enter_context, temporary(recent, compression="zstd")
        )
        cycles, late_cycles = run_concurrently(
            spark, write_recent, rate_cache.late_cycles
        )
        cycles = cycles.withColumns(derived_cols)
        cycles_with_rates, _ = run_concurrently(
            spark,
            partial(
                rates.with_rates,
                cycles,
                rate_cache.current(cycles, late_cycles),
                models.settings,
            ),
            partial(rate_cache.remember, cycles, late_cycles),
        )
        yield cycles_with_rates


def validate_run_order(table: Table, settings: Settings) -> None:
    """Raise if a payments table has a later as-of date, since a merge would revert newer data."""
    if settings.as_of < (table_as_of := table.noted_date("as_of")):
        raise ValueError(
            f"{table.path} is as of {table_as_of} and cannot go back to {settings.as_of};"
            " restate its payments to make up for a missed day, or rebuild it"
        )


def with_run_dates(df: DataFrame, settings: Settings) -> DataFrame:
    """Add the ``first_run`` and ``last_run`` audit columns, both initialised to the as-of date."""
    return df.withColumns(
        dict.fromkeys(["first_run", "last_run"], F.lit(settings.as_of))
    )


def build_run_metadata(settings: Settings) -> dict[str, str]:
    """Return the metadata to store on a payments table after updating all open cycles."""
    return dict.fromkeys(["as_of", "last_run"], str(settings.as_of))


def merge_payments(
    table: Table,
    payments: DataFrame,
    settings: Settings,
    since: date,
    update: Collection[str],
    *,
    clustered: bool = False,
) -> None:
    """Upsert payments dated on or after ``since``, or overwrite the table if it is ``date.min``.

    If the input is already ``clustered`` by date, the overwrite skips the shuffle.
    """
    payments = with_run_dates(payments, settings)
    metadata = build_run_metadata(settings)
    if since == date.min:
        table.overwrite(payments, clustered=clustered, notes=metadata)
    else:
        validate_run_order(table, settings)
        recent_payments = payments.filter(on_or_after("cycle_start", since))
        merge(
            table,
            recent_payments,
            ["payment_id"],
            [*update, "last_run"],
            notes=metadata,
        )


def repartition_by_start_date(
    base: DataFrame, settings: Settings, *, by_day: bool = True
) -> DataFrame:
    """Range-partition cycles by start date so that facts built from them need no further shuffle.

    The partition count is explicit because Spark would derive it from the size of the cycles, which
    is a small fraction of the expanded output. Similar plans are sorted together so that their
    repeated amounts compress well.

    Args:
        by_day: The fact has one row per cycle per day, instead of one row per cycle.
    """
    cores = base.sparkSession.sparkContext.defaultParallelism
    row_count = base.count() * (settings.cycle_days if by_day else 1)
    tasks_per_core = 1 + row_count // (cores * _SNAPSHOTS_PER_TASK)
    sort_cols = "cycle_start", "hours_purchased", "price_per_hour_usd", "payment_id"
    partitioned = base.repartitionByRange(
        tasks_per_core * cores, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return partitioned.withColumns(_derived_columns(settings))


def _derived_columns(settings: Settings) -> dict[str, Column]:
    """Return the cycle columns that can be recomputed instead of being shuffled or stored."""
    return cycle_progress(settings) | plan_value_columns() | booking_state()


def _warn_if_runs_were_missed(table: Table, settings: Settings) -> None:
    last_run = table.noted_date("last_run")
    if (
        settings.first_start_covering(last_run + timedelta(days=1))
        < settings.lookback_start
    ):
        _log.warning(
            "The look-back misses cycles that were still open in the run of %s."
            " They stay open in %s until its payments are restated.",
            last_run,
            PAYMENT_FACT,
        )


def _write_payments(
    table: Table,
    settings: Settings,
    since: date,
    update: Collection[str],
    base: DataFrame,
) -> None:
    if is_full_refresh := since == date.min:
        base = repartition_by_start_date(base, settings, by_day=False)
    payments = facts.build_payment_fact(base, settings)
    merge_payments(table, payments, settings, since, update, clustered=is_full_refresh)


def _write_snapshots(
    table: Table, settings: Settings, first_day: date, base: DataFrame
) -> None:
    if first_day == date.min:
        days = facts.cycle_days(repartition_by_start_date(base, settings), settings)
        table.overwrite(
            facts.build_daily_fact(days, settings),
            clustered=True,
            notes=NO_EXPIRY_METADATA,
        )
    elif first_day <= settings.as_of:
        snapshots = facts.build_daily_fact(
            facts.cycle_days(base, settings, first_day), settings
        )
        skip_shuffle = (settings.as_of - first_day).days < _MAX_DAYS_WITHOUT_SHUFFLE
        options = {"matches_since": first_day, "clustered": skip_shuffle}
        with small_splits(table.spark, "4m"):
            merge(table, snapshots, SNAPSHOT_KEY, SNAPSHOT_UPDATE_COLUMNS, **options)
