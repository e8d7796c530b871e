"""Tests that sketch and sample estimates stay within their stated error bounds."""

from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.support import day, collect_sorted_rows, run_sql
from unspent import Models
from unspent.queries.sql import load_statements
from unspent.reports import approximate
from unspent.settings import DEFAULTS


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir, samples) -> str:
    return awkward_dir if request.param == "awkward" else str(samples / "sf0.01")


def run_exact_query(data_dir: str, query_name: str) -> list[dict]:
    columns, rows = run_sql(data_dir, load_statements()[query_name])
    return [dict(zip(columns, row)) for row in rows]


def group_closed_cycles_by_plan(data_dir: str) -> dict[int | None, list[dict]]:
    cycles_by_plan = defaultdict(list)
    for row in run_exact_query(data_dir, "fct_payments"):
        if row["cycle_status"] == "closed":
            cycles_by_plan[row["hours_purchased"]].append(row)
    return cycles_by_plan


def test_sketches_are_accurate_at_high_cardinality_and_ignore_duplicates_and_order(
    spark,
):
    lessons_df = spark.range(200_000).select(
        F.col("id").alias("student_id"), F.lit(day(0)).alias("booking_date")
    )
    duplicated_df = lessons_df.union(lessons_df).repartition(3)

    baseline_row, duplicated_row = (
        collect_sorted_rows(approximate.estimate_active_students(df, DEFAULTS))[-1]
        for df in (lessons_df, duplicated_df)
    )

    assert (
        baseline_row[2:]
        == duplicated_row[2:]
        == pytest.approx((200_000, 200_000), rel=0.03)
    )


def test_stratified_sample_depends_on_seed_not_row_order(spark, awkward_dir):
    cycles_df = Models.read(spark, awkward_dir).cycles

    def sample_ids(df, seed: int) -> list[tuple]:
        return collect_sorted_rows(
            approximate.stratified_sample(df, 5, seed), "payment_id"
        )

    assert (
        sample_ids(cycles_df, 0)
        == sample_ids(cycles_df.orderBy(F.rand(1)).repartition(3), 0)
        != sample_ids(cycles_df, 1)
    )
