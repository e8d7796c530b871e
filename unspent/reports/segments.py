"""Breakage by student attributes. Cycles are aggregated per student before joining attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unspent.functions.breakage import HAS_HOURS, IS_CLOSED
from unspent.functions.numbers import percent, sum_or_zero
from unspent.models.staging import get_latest_updates
from unspent.operators.ordered import previous_value, scan_in_order
from unspent.operators.ranking import first_per_group
from unspent.reports.dashboard import CYCLE_BUCKET
from unspent.sources.raw import STUDENT_ATTRIBUTES
from unspent.sources.scratch import materialise


def summarise_by_attribute(
    closed_cycles: DataFrame, students: DataFrame, attribute: str
) -> DataFrame:
    """Compute closed-cycle breakage as a percentage of plan value, grouped by one attribute."""
    return (
        _aggregate_by_student(closed_cycles)
        .join(students, "student_id", "left")
        .groupBy(attribute)
        .agg(
            F.sum("closed_cycles").alias("closed_cycles"),
            sum_or_zero("breakage_usd").alias("breakage_usd"),
            sum_or_zero("plan_value_usd").alias("plan_value_usd"),
        )
        .withColumn("breakage_rate_pct", percent("breakage_usd", "plan_value_usd"))
    )


def breakage_drivers(cycle_usage: DataFrame) -> DataFrame:
    """Compute the share of variance in closed-cycle breakage rate explained by each dimension.

    Requires numbered cycles joined with student attributes. The share is null if all rates are
    equal. Null dimension values form their own segment.
    """
    dimensions = [
        "hours_purchased",
        "student_type",
        "cycle_bucket",
        *STUDENT_ATTRIBUTES,
    ]
    statistics = ["count", "avg", "var_pop", "min", "max"]
    cycles = cycle_usage.filter(f"{IS_CLOSED} AND {HAS_HOURS}").selectExpr(
        "*", CYCLE_BUCKET
    )
    segment_stats = materialise(
        cycles.selectExpr(
            "greatest(100D * hours_purchased - hundredths, 0) / (100D * hours_purchased) AS rate",
            *(f"CAST({name} AS STRING) AS {name}" for name in dimensions),
        )
        .unpivot("rate", dimensions, "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(*(F.expr(f"{name}(rate) AS {name}") for name in statistics))
    )
    overall_mean = segment_stats.selectExpr(
        "try_divide(sum(count * avg), sum(count))"
    ).scalar()
    return (
        segment_stats.withColumn("deviation", F.col("avg") - overall_mean)
        .groupBy("dimension")
        .agg(
            F.expr("sum(count) AS cycles"),
            F.expr("count(*) AS segments"),
            F.expr(
                "IF(count(*) = 1, 0, sum(count * deviation * deviation)) AS explained"
            ),
            F.expr(
                "IF(min(min) = max(max), NULL, sum(count * var_pop)) AS unexplained"
            ),
        )
        .withColumn(
            "explained_share", F.expr("try_divide(explained, explained + unexplained)")
        )
        .drop("explained", "unexplained")
    )


def build_segment_cube(closed_cycles: DataFrame, students: DataFrame) -> DataFrame:
    """Aggregate closed cycles by every subset of the four student attributes.

    ``rollup_mask`` has one bit per attribute, set when it is rolled up; the first attribute is the
    most significant bit. Each student belongs to one segment at the finest grain, so student counts
    are additive like the other measures and the cube expands only those segments, not every cycle.
    """
    measures = [F.sum(name).alias(name) for name in ("closed_cycles", "students")]
    measures += [
        sum_or_zero(name).alias(name) for name in ("breakage_usd", "plan_value_usd")
    ]
    student_totals = _aggregate_by_student(closed_cycles).join(
        students, "student_id", "left"
    )
    base_segments = student_totals.groupBy(*STUDENT_ATTRIBUTES).agg(*measures)
    return (
        base_segments.cube(*STUDENT_ATTRIBUTES)
        .agg(F.grouping_id().cast("int").alias("rollup_mask"), *measures)
        .select("rollup_mask", *base_segments.columns)
    )


def summarise_by_segment_at_payment(
    closed_cycles: DataFrame, students: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate closed cycles by the student's country and persona as of the payment time.

    ``moved_cycles`` counts cycles whose segment would differ under the current attributes.
    """
    segment = F.struct("country_code", "persona")
    segment_updates = first_per_group(
        updates, ["student_id", "updated_ts"], [F.desc("update_id")]
    ).select("student_id", F.col("updated_ts").alias("at"), segment.alias("segment"))
    previous_segment = previous_value(F.col("segment"))
    # Updates have a null payment_id, so they sort before payments with the same timestamp.
    payments = closed_cycles.selectExpr(
        "student_id", "payment_ts AS at", "payment_id", "breakage_usd"
    )
    timeline = payments.unionByName(segment_updates, allowMissingColumns=True)
    student_totals = (
        scan_in_order(
            timeline, "student_id", "at", ["payment_id"], edited=previous_segment
        )
        .filter("payment_id IS NOT NULL")
        .groupBy("student_id", "edited")
        .agg(
            F.expr("count(*) AS closed_cycles"),
            sum_or_zero("breakage_usd").alias("breakage_usd"),
        )
    )
    profiles = students.select("student_id", segment.alias("registered")).join(
        get_latest_updates(updates).select("student_id", segment.alias("latest")),
        "student_id",
        "left",
    )
    return (
        student_totals.join(profiles, "student_id", "left")
        .selectExpr(
            "*",
            "IF(registered IS NULL, NULL, coalesce(edited, registered)) AS when_paid",
            "coalesce(latest, registered) AS today",
        )
        .groupBy("when_paid.country_code", "when_paid.persona")
        .agg(
            F.sum("closed_cycles").alias("closed_cycles"),
            sum_or_zero("breakage_usd").alias("breakage_usd"),
            F.expr("sum(IF(when_paid <=> today, 0, closed_cycles)) AS moved_cycles"),
        )
    )


def _aggregate_by_student(closed_cycles: DataFrame) -> DataFrame:
    return closed_cycles.groupBy("student_id").agg(
        F.expr("count(*) AS closed_cycles"),
        F.expr("1 AS students"),
        sum_or_zero("breakage_usd").alias("breakage_usd"),
        sum_or_zero("total_plan_value_usd").alias("plan_value_usd"),
    )
