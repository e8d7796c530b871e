"""Breakage under alternative business rules.

Each payment's result depends on the previous one, so the lookback is unbounded. A student's
payments are first aggregated to one row per date, and the recurrence is folded over those rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unspent.functions.breakage import HAS_HOURS, IS_CLOSED
from unspent.functions.numbers import from_hundredths, round_to_two_places
from unspent.models.cycles import PAYMENT_ORDER, STUDENT_DAY_KEY, STUDENT_HOUR_KEY
from unspent.operators.ordered import preceding_rows_frame, fold_days
from unspent.settings import Settings
from unspent.sources.scratch import materialise


def allocate_oldest_first(cycles: DataFrame, lesson_days: DataFrame) -> DataFrame:
    """Allocate each lesson hour to the oldest plan that covers its date and has capacity (FIFO).

    Each cycle maps to a range of offsets in the student's cumulative booked hours. A plan consumes
    hours from that range, starting where older plans stopped. Plans bought on the same date share
    a range, so their capacity is pooled and the allocated hours are distributed in payment order.
    """
    plans = materialise(
        cycles.filter(HAS_HOURS).selectExpr(
            *STUDENT_HOUR_KEY,
            *PAYMENT_ORDER,
            "cycle_end",
            "price_per_hour_usd",
            "hours_purchased * 100 AS capacity",
        )
    )

    def advance_offset(offset: Column, pool: Column) -> Column:
        return F.least(
            F.greatest(offset, pool["opens"]) + pool["capacity"], pool["closes"]
        )

    def subtract_prior_capacity(
        partition_cols: list[str], order_cols: list[str]
    ) -> Column:
        prior_rows = preceding_rows_frame(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        return F.col("left_over") - F.zeroifnull(F.sum("capacity").over(prior_rows))

    daily_allocations = fold_days(
        _build_capacity_pools(plans, lesson_days),
        *STUDENT_DAY_KEY,
        F.expr("0L"),
        advance_offset,
    ).selectExpr(*STUDENT_DAY_KEY, "after - greatest(before, opens) AS left_over")
    remaining_by_hour = (
        plans.groupBy(*STUDENT_HOUR_KEY)
        .agg(F.sum("capacity").alias("capacity"))
        .join(daily_allocations, STUDENT_DAY_KEY)
        .select(
            *STUDENT_HOUR_KEY,
            subtract_prior_capacity(STUDENT_DAY_KEY, ["payment_hour"]).alias(
                "left_over"
            ),
        )
    )
    return (
        plans.join(remaining_by_hour, STUDENT_HOUR_KEY)
        .withColumn(
            "left_over", subtract_prior_capacity(STUDENT_HOUR_KEY, PAYMENT_ORDER)
        )
        .withColumn("allocated", F.expr("least(greatest(left_over, 0), capacity)"))
        .withColumn("allocated_hours", from_hundredths("allocated"))
        .withColumn("unused_hours", from_hundredths("capacity - allocated"))
        .withColumn(
            "unused_usd", round_to_two_places("unused_hours * price_per_hour_usd")
        )
        .select(
            "payment_id", "student_id", "allocated_hours", "unused_hours", "unused_usd"
        )
    )


def _build_capacity_pools(plans: DataFrame, lesson_days: DataFrame) -> DataFrame:
    """Return the total ``capacity`` and cumulative-hours range per student and payment date."""
    cycle_boundaries = (
        plans.groupBy(*STUDENT_DAY_KEY, "cycle_end")
        .agg(F.sum("capacity").alias("capacity"))
        .selectExpr(
            *STUDENT_DAY_KEY,
            "capacity",
            "explode(array(date_sub(cycle_start, 1), cycle_end)) AS booking_date",
        )
    )
    cumulative_window = Window.partitionBy("student_id").orderBy("booking_date")
    return (
        cycle_boundaries.unionByName(lesson_days, allowMissingColumns=True)
        .withColumn(
            "position", F.zeroifnull(F.sum("hundredths").over(cumulative_window))
        )
        .filter("cycle_start IS NOT NULL")
        .groupBy(*STUDENT_DAY_KEY, "capacity")
        .agg(F.min("position").alias("opens"), F.max("position").alias("closes"))
    )


def with_rollover(cycle_usage: DataFrame, settings: Settings) -> DataFrame:
    """Compute closed-cycle breakage assuming unused hours roll over into an on-time renewal.

    Rollover is capped at half the plan and requires the next payment to be made on the day after
    the cycle ends. Among a student's payments on the same date, only the first can receive hours
    and only the last can carry them forward.
    """
    sort_key = f"struct({', '.join(PAYMENT_ORDER)})"
    plans = materialise(
        cycle_usage.filter(HAS_HOURS).selectExpr(
            *STUDENT_DAY_KEY,
            *PAYMENT_ORDER,
            "cycle_status",
            "price_per_hour_usd",
            "hours_purchased * 100 - hundredths AS spare",
            "hours_purchased * 50 AS half_plan",
        )
    )
    next_cycle_start = F.lead("cycle_start").over(
        Window.partitionBy("student_id").orderBy("cycle_start")
    )
    payment_days = (
        plans.groupBy(*STUDENT_DAY_KEY)
        .agg(
            F.expr(f"min_by(payment_id, {sort_key}) AS receiver"),
            F.expr(
                f"max_by(struct(payment_id, spare, half_plan), {sort_key}) AS giver"
            ),
        )
        .withColumn(
            "on_time",
            F.datediff(next_cycle_start, "cycle_start") == settings.cycle_days,
        )
    )

    def compute_rollover(carried_in: Column, day: Column) -> Column:
        last_plan = day["giver"]
        received = F.when(
            day["receiver"] == last_plan["payment_id"], carried_in
        ).otherwise(0)
        unused = F.greatest(last_plan["spare"] + received, F.lit(0))
        return F.when(
            day["on_time"], F.least(unused, last_plan["half_plan"])
        ).otherwise(0)

    rollovers = fold_days(
        payment_days, *STUDENT_DAY_KEY, F.expr("0L"), compute_rollover
    )
    return (
        plans.filter(IS_CLOSED)
        .join(rollovers, STUDENT_DAY_KEY)
        .withColumn("received", F.expr("IF(payment_id = receiver, before, 0)"))
        .withColumn("given", F.expr("IF(payment_id = giver.payment_id, after, 0)"))
        .withColumn(
            "breakage_hours", from_hundredths("greatest(spare + received, 0) - given")
        )
        .select(
            "payment_id",
            from_hundredths("received").alias("carried_in"),
            from_hundredths("given").alias("carried_out"),
            "breakage_hours",
            round_to_two_places("breakage_hours * price_per_hour_usd").alias(
                "breakage_usd"
            ),
        )
    )
