"""Finance reports on recognised revenue, outstanding balances and balance movements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unspent.functions.breakage import (
    HAS_HOURS,
    IS_CLOSED,
    IS_OPEN,
    commission_usd,
    unbooked_usd,
)
from unspent.functions.numbers import sum_or_zero, round_to_two_places
from unspent.models.cycles import STUDENT_HOUR_KEY
from unspent.models.usage import lesson_days, aggregate_by_cycle
from unspent.operators.series import calendar_window, fill_days, fill_months
from unspent.settings import Settings

POSTING_CONDITION = (
    "entry_type = 'recognition' OR commission_usd != 0 OR breakage_usd != 0"
)


def compute_recognised_revenue(payments: DataFrame) -> DataFrame:
    """Compute revenue by cycle close month, with a running total. Estimates are excluded."""
    amount_cols = ("commission_usd", "breakage_usd", "total_revenue_usd")
    cumulative_revenue = F.sum("total_revenue_usd").over(calendar_window("close_month"))
    return (
        payments.filter(IS_CLOSED)
        .groupBy(F.trunc("cycle_end", "month").alias("close_month"))
        .agg(
            F.expr("count(*) AS closed_cycles"),
            *[sum_or_zero(name).alias(name) for name in amount_cols],
        )
        .withColumn("cumulative_revenue_usd", cumulative_revenue.cast("decimal(18,2)"))
    )


def build_journal_entries(
    cycles: DataFrame, lessons: DataFrame, settings: Settings
) -> DataFrame:
    """Build revenue journal entries for closed cycles, with adjustments for late-arriving lessons.

    The ``recognition`` entry is posted on the later of the cycle end and the payment's load date.
    Each later load date that changes commission or breakage adds an ``adjustment`` for the delta.
    """
    closed_cycles = cycles.filter(IS_CLOSED)
    bookings = aggregate_by_cycle(
        closed_cycles,
        lesson_days(lessons, "load_date"),
        settings,
        F.expr("sum(IF(load_date <= cycle_end, hundredths, 0)) AS on_time"),
        F.expr(
            "array_agg(IF(load_date > cycle_end, struct(load_date, hundredths), NULL)) AS late"
        ),
        per=STUDENT_HOUR_KEY,
    )
    recognition_date_sql = "greatest(cycle_end, load_date)"
    adjustment_dates_sql = (
        f"array_distinct(filter(late.load_date, day -> day > {recognition_date_sql}))"
    )
    postings = (
        closed_cycles.join(bookings, STUDENT_HOUR_KEY, "left")
        .withColumn("late", F.expr("coalesce(late, array())"))
        .withColumn(
            "posting_date",
            F.expr(
                f"explode(array_append({adjustment_dates_sql}, {recognition_date_sql}))"
            ),
        )
    )

    def compute_amounts_as_of(date_sql: str) -> tuple[Column, Column]:
        accumulate_sql = f"(known, lesson) -> known + IF(lesson.load_date <= {date_sql}, lesson.hundredths, 0)"
        hundredths_sql = f"aggregate(late, coalesce(on_time, 0), {accumulate_sql})"
        return commission_usd(settings, hundredths_sql), unbooked_usd(
            f"{hundredths_sql} * 0.01"
        )

    is_recognition = F.expr(f"posting_date = {recognition_date_sql}")
    commission, breakage = (
        (current - F.when(is_recognition, 0).otherwise(previous)).cast("decimal(18,2)")
        for current, previous in zip(
            compute_amounts_as_of("posting_date"),
            compute_amounts_as_of("date_sub(posting_date, 1)"),
        )
    )
    return postings.select(
        "payment_id",
        "posting_date",
        F.col("cycle_end").alias("close_date"),
        F.when(is_recognition, "recognition")
        .otherwise("adjustment")
        .alias("entry_type"),
        commission.alias("commission_usd"),
        breakage.alias("breakage_usd"),
        "student_id",
    ).filter(POSTING_CONDITION)


def build_open_value_rollforward(cycles: DataFrame, settings: Settings) -> DataFrame:
    """Roll forward the prepaid value of open cycles by month: opening + sold - closed = closing."""
    movements = cycles.selectExpr(
        "total_plan_value_usd",
        "stack(2, cycle_start, 1, cycle_end, -1) AS (moved_on, direction)",
    ).filter(F.col("moved_on") <= settings.as_of)
    monthly_totals = movements.groupBy(
        F.trunc("moved_on", "month").alias("report_month")
    ).agg(
        sum_or_zero("total_plan_value_usd", where="direction = 1").alias("sold_usd"),
        sum_or_zero("total_plan_value_usd", where="direction = -1").alias("closed_usd"),
        F.sum("direction").alias("net_cycles"),
    )
    cumulative_window = calendar_window("report_month")
    balances = {
        "closing_usd": F.sum(F.expr("sold_usd - closed_usd"))
        .over(cumulative_window)
        .cast("decimal(18,2)"),
        "open_cycles": F.sum("net_cycles").over(cumulative_window),
    }
    return (
        fill_months(monthly_totals, "report_month", settings.as_of)
        .withColumns(balances)
        .withColumn(
            "opening_usd", round_to_two_places("closing_usd - sold_usd + closed_usd")
        )
        .select("report_month", "opening_usd", "sold_usd", "closed_usd", *balances)
    )


def outstanding_bridge(snapshots: DataFrame, settings: Settings) -> DataFrame:
    """Break down the daily change in outstanding breakage into new, revised and closed cycles.

    Requires snapshots starting one day before the reporting period.
    """
    grouped_by_date = snapshots.filter(IS_OPEN).groupBy("snapshot_date")
    daily_balances = grouped_by_date.agg(
        sum_or_zero("breakage_usd").alias("closing_usd"),
        sum_or_zero("breakage_usd", where="days_elapsed = 0").alias("added_usd"),
        sum_or_zero("breakage_usd", where="days_remaining = 1").alias(
            "about_to_close_usd"
        ),
    )
    date_window = calendar_window("snapshot_date")
    lagged_cols = {
        "opening_usd": F.lag("closing_usd").over(date_window),
        "released_usd": F.lag("about_to_close_usd").over(date_window),
    }
    lookback_start = settings.days_ago(settings.report_days + 1)
    return (
        fill_days(daily_balances, "snapshot_date", lookback_start, settings.as_of)
        .withColumns(lagged_cols)
        .filter(F.col("snapshot_date") > lookback_start)
        .select(
            "snapshot_date",
            "opening_usd",
            "added_usd",
            round_to_two_places(
                "closing_usd - opening_usd - added_usd + released_usd"
            ).alias("revised_usd"),
            "released_usd",
            "closing_usd",
        )
    )


def forecast_breakage_by_close_date(payments: DataFrame) -> DataFrame:
    """Forecast expected and maximum breakage for in-progress cycles by close date."""
    return (
        payments.filter(f"{IS_OPEN} AND {HAS_HOURS} AND days_elapsed >= 0")
        .withColumn("ceiling_usd", unbooked_usd())
        .groupBy(F.col("cycle_end").alias("close_date"))
        .agg(
            F.expr("count(*) AS open_cycles"),
            sum_or_zero("breakage_usd").alias("expected_usd"),
            sum_or_zero("ceiling_usd").alias("ceiling_usd"),
        )
    )
