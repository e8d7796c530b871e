"""Scalability tests: query plan shape, partition sizing and data skew from a shared account."""

import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    day,
    lesson,
    payment,
    collect_sorted_rows,
    make_student,
    write_tables,
)
from unspent import Models
from unspent.models import facts
from unspent.models.cycles import with_renewal, with_student
from unspent.models.lessons import build_lesson_fact
from unspent.plans import build, maintenance
from unspent.plans.facts import DAILY_FACT, PAYMENT_FACT, fact_base, update_facts
from unspent.plans.summary import SUMMARY_TABLE, refresh_summary
from unspent.plans.tables import write_student_dimension
from unspent.quality.cycle_audits import get_lessons_on_days
from unspent.quality.source_audits import find_duplicate_keys
from unspent.queries import audits
from unspent.reports.renewals import with_next_plan
from unspent.reports.segments import summarise_by_attribute
from unspent.reports.what_if import allocate_oldest_first
from unspent.sources.archive import restore_files
from unspent.sources.scratch import materialise
from unspent.sources.table import DatePartitioning, Table

_LARGE_DATA_CONF = {
    "spark.sql.files.minPartitionNum": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(autouse=True)
def planned_as_on_large_data(spark) -> Iterator[None]:
    for name, value in _LARGE_DATA_CONF.items():
        spark.conf.set(name, value)
    yield
    for name in _LARGE_DATA_CONF:
        spark.conf.unset(name)


@pytest.fixture
def plan_of(capsys) -> Callable[[DataFrame], str]:
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def one_busy_day(models_of) -> Models:
    """Return models over skewed data in which one account makes all payments on a single date."""
    return models_of(
        payments=[payment(n, 7, -40 + n / 480) for n in range(480)],
        lessons=[lesson(n, 7, -40 + n / 20) for n in range(480)],
        students=[make_student(7)],
    )


@pytest.fixture
def write_plans(monkeypatch, plan_of) -> dict[str, str]:
    """Capture the query plan of each Parquet write during a test, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_plan(writer: DataFrameWriter, path: str, **options) -> None:
        plans[path] = plan_of(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan)
    return plans


@pytest.fixture
def long_history(spark, models_of, monkeypatch) -> tuple[Models, int]:
    """Return models that need more tasks than the session default, and the expected task count."""
    monkeypatch.setattr("unspent.plans.sizing._LESSONS_PER_TASK", 10)
    num_tasks = max(spark.sparkContext.defaultParallelism, 8) + 3
    lessons = [lesson(n // 2, 7, -35) for n in range(10 * (num_tasks - 1))]
    return models_of([payment(1, 7, -40)], lessons, [make_student(7)]), num_tasks


@pytest.fixture
def many_snapshots(spark, tmp_path_factory, monkeypatch) -> tuple[str, int]:
    """Return a raw data directory and its snapshot task count, which exceeds the session default."""
    monkeypatch.setattr("unspent.plans.sizing._GROUPED_SNAPSHOTS_PER_TASK", 28)
    num_tasks = max(spark.sparkContext.defaultParallelism, 8) + 3
    raw_dir = write_tables(
        tmp_path_factory.mktemp("raw"),
        raw_payments=[
            payment(0, 7, 1),
            *[payment(n, 7, -40) for n in range(1, num_tasks)],
        ],
        raw_lessons=[lesson(1, 7, -35)],
        raw_students=[make_student(7)],
    )
    return raw_dir, num_tasks


def get_shuffle_partition_counts(plan: str) -> set[int]:
    return set(map(int, re.findall(r"hashpartitioning\(.*, (\d+)\), [A-Z]", plan)))


def get_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "model",
    [
        pytest.param(lambda m: m.used(m.profiled_cycles), id="facts"),
        pytest.param(lambda m: with_student(m.cycles, m.students), id="student"),
        pytest.param(
            lambda m: with_renewal(m.cycles, m.cycles, m.settings), id="renewal"
        ),
        pytest.param(lambda m: with_next_plan(m.cycles), id="next plan"),
        pytest.param(
            lambda m: allocate_oldest_first(m.cycles, m.lesson_days), id="allocation"
        ),
    ],
)
def test_shared_account_does_not_skew_partitions(one_busy_day, model):
    partition_ids = (
        model(one_busy_day).withColumn("task", F.spark_partition_id()).toPandas().task
    )

    assert len(partition_ids) == 480
    assert partition_ids.value_counts().max() <= 480 / 3


def test_duplicate_lessons_are_preserved_and_spread_across_partitions(
    spark, one_busy_day
):
    duplicates_df = spark.range(0, 80_000, numPartitions=8).selectExpr(
        "1L AS lesson_id",
        "7L AS student_id",
        f"DATE '{day(-30)}' AS booking_date",
        "1.00 AS hours_booked",
    )

    lesson_fact_df = build_lesson_fact(materialise(duplicates_df), one_busy_day.cycles)
    rows = lesson_fact_df.select(
        "payment_id", F.spark_partition_id().alias("task")
    ).toPandas()

    assert rows.payment_id.value_counts().to_dict() == {479: 80_000}
    assert rows.task.value_counts().max() <= 80_000 / 4


def test_skewed_lessons_are_spread_across_partitions_without_aqe_skew_join(
    spark, one_busy_day
):
    lessons_df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "id AS lesson_id",
        "7L AS student_id",
        f"DATE '{day(-30)}' AS booking_date",
        "1.00 AS hours_booked",
    )
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1t")

    lesson_fact_df = build_lesson_fact(materialise(lessons_df), one_busy_day.cycles)
    rows = lesson_fact_df.select(
        "payment_id", F.spark_partition_id().alias("task")
    ).toPandas()

    assert rows.payment_id.value_counts().to_dict() == {479: 8000}
    assert rows.task.value_counts().max() <= 8000 / 2


def test_audits_shuffle_all_lessons_at_most_once(one_busy_day, plan_of):
    lessons_df = one_busy_day.stg_lessons
    days_df = materialise(lessons_df.select("student_id", "booking_date").limit(1))

    lookup_operators = get_plan_operators(
        plan_of(get_lessons_on_days(lessons_df, days_df))
    )
    key_check_operators = get_plan_operators(
        plan_of(find_duplicate_keys(lessons_df.union(lessons_df.limit(1)), "lesson_id"))
    )

    assert lookup_operators.index("Exchange") < lookup_operators.index("HashAggregate")
    assert key_check_operators.index("BroadcastHashJoin") < key_check_operators.index(
        "HashAggregate"
    )


@pytest.mark.parametrize(
    ("model", "exchanges"),
    [
        pytest.param(lambda m: m.used(m.profiled_cycles), 11, id="facts"),
        pytest.param(
            lambda m: summarise_by_attribute(
                m.settled(m.cycles), m.students, "persona"
            ),
            9,
            id="persona",
        ),
    ],
)
def test_common_plans_do_not_exceed_expected_shuffle_count(
    one_busy_day, plan_of, model, exchanges
):
    assert (
        get_plan_operators(plan_of(model(one_busy_day))).count("Exchange") <= exchanges
    )


def test_lesson_scan_uses_column_pruning_and_predicate_pushdown(one_busy_day, plan_of):
    usage_df = one_busy_day.used(one_busy_day.cycles, since=day(-28))

    scan = re.search(r"raw_lessons.parquet]\n(.*)\n(.*)", plan_of(usage_df))

    assert "GreaterThanOrEqual(booking_ts,2026-03-20T00:00)" in scan[1]
    assert "GreaterThan(hours_booked,0.00)" in scan[1]
    assert "load_date" not in scan[2]


def test_facts_use_only_equi_joins_and_scan_lessons_once(one_busy_day, plan_of):
    plan = plan_of(one_busy_day.used(one_busy_day.profiled_cycles))

    assert plan.count("raw_lessons.parquet") == 1
    assert not re.search("Cartesian|NestedLoop|Python|Broadcast|SinglePartition", plan)


def test_payments_are_deduplicated_before_shuffle(one_busy_day, plan_of):
    operators = get_plan_operators(plan_of(one_busy_day.payments))

    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_snapshots_are_built_without_shuffle_or_join(one_busy_day, warehouse, plan_of):
    settings = one_busy_day.settings
    with fact_base(one_busy_day, warehouse, by_day=True) as base_df:
        plan = plan_of(
            facts.build_daily_fact(facts.cycle_days(base_df, settings), settings)
        )

    assert set(get_plan_operators(plan)) == {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Generate",
        "Project",
    }


@pytest.mark.parametrize("cycle_days", [28, 90])
def test_snapshots_written_per_task_are_bounded(
    models_of, warehouse, monkeypatch, cycle_days
):
    monkeypatch.setattr("unspent.plans.facts._SNAPSHOTS_PER_TASK", 500)
    models = models_of([payment(n, n, -100) for n in range(200)], cycle_days=cycle_days)

    update_facts(models, warehouse, [DAILY_FACT])

    file_names = (
        warehouse.read(DAILY_FACT).select("_metadata.file_name").toPandas().file_name
    )
    assert len(file_names) == 200 * cycle_days
    assert file_names.str.split("-").str[1].value_counts().max() <= 500 + cycle_days
    assert file_names.str.endswith(".zstd.parquet").all()


def test_large_archive_is_restored_to_bounded_files_in_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("unspent.sources.archive._LINES_PER_FILE", 10)
    num_lines = 30 * spark.sparkContext.defaultParallelism
    archive_df = spark.range(num_lines).selectExpr(
        "-id AS line_id", "'a' AS dataset", "string(id) AS line"
    )

    restore_files(archive_df, str(tmp_path), ["a"], keep_order=True)

    file_lines = [
        path.read_text().split() for path in sorted(tmp_path.glob("a/part-*"))
    ]
    assert max(map(len, file_lines)) <= 10
    assert [int(line) for lines in file_lines for line in lines] == list(
        reversed(range(num_lines))
    )


@pytest.mark.parametrize("fact", [PAYMENT_FACT, DAILY_FACT])
def test_full_build_does_not_shuffle_derived_columns(
    one_busy_day, warehouse, write_plans, fact
):
    update_facts(one_busy_day, warehouse, [fact])

    (plan,) = (plan for path, plan in write_plans.items() if f"/{fact}/" in path)
    (shuffle_input,) = re.findall(r"\) Exchange\nInput.*", plan)
    assert "payment_id" in shuffle_input
    assert not re.search(
        "breakage_usd|cycle_end|cycle_status|plan_value|hours_remaining", shuffle_input
    )


def test_lesson_join_and_failure_listing_scale_partitions_with_history(
    spark, long_history, warehouse, write_plans
):
    models, num_tasks = long_history
    original_conf = spark.conf.getAll

    write_student_dimension(models, warehouse)
    update_facts(models, warehouse)
    build.list_failures(models, warehouse)

    join_plan, *_, failures_plan = (
        plan for plan in write_plans.values() if "raw_lessons" in plan
    )
    assert (
        get_shuffle_partition_counts(join_plan)
        == get_shuffle_partition_counts(failures_plan)
        == {num_tasks}
    )
    assert warehouse.read("failing_rows").where(
        "model = 'stg_lessons'"
    ).count() == 5 * (num_tasks - 1)
    assert spark.conf.getAll == original_conf


def test_snapshots_dictionary_encode_low_cardinality_columns(one_busy_day, warehouse):
    update_facts(one_busy_day, warehouse, [DAILY_FACT])

    files = Path(warehouse.table(DAILY_FACT).path).rglob("*.parquet")
    row_groups = [pq.read_metadata(file).row_group(0) for file in files]
    column_chunks = [
        group.column(n) for group in row_groups for n in range(group.num_columns)
    ]
    dictionary_columns = {
        chunk.path_in_schema for chunk in column_chunks if chunk.has_dictionary_page
    }
    assert {"persona", "cycle_status"} <= dictionary_columns
    assert not dictionary_columns & {
        "payment_id",
        "student_id",
        "breakage_usd",
        "total_revenue_usd",
    }


def test_staging_checks_scale_partitions_with_lesson_count(
    long_history, warehouse, write_plans
):
    models, num_tasks = long_history

    report = build.check(models, warehouse, ["staging"])

    assert [get_shuffle_partition_counts(plan) for plan in write_plans.values()] == [
        {num_tasks}
    ]
    assert [row.failures for row in report.failures] == [5 * (num_tasks - 1)]


def test_snapshot_expiry_sorts_retained_rows_in_small_splits(
    spark, models_of, warehouse, monkeypatch
):
    models = models_of([payment(1, 7, -100)])
    update_facts(models, warehouse, [DAILY_FACT])
    split_sizes = []
    original_write = DataFrameWriter.parquet

    def record_split_size(*args, **kwargs) -> None:
        split_sizes.append(spark.conf.get("spark.sql.files.maxPartitionBytes"))
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_split_size)
    maintenance.expire_snapshots(models, warehouse)

    assert split_sizes == ["8m"]
    assert warehouse.read(DAILY_FACT).count() == 18


def test_old_cycles_are_counted_but_filtered_before_student_join(models_of, plan_of):
    models = models_of(
        [payment(n, 7, -30 * n) for n in range(5)], students=[make_student(7)]
    )

    recent_df = models.profiled_since(day(-28))

    nodes = re.split(r"\n(?=\(\d+\) )", plan_of(recent_df))
    window_index = next(
        n for n, node in enumerate(nodes) if re.search(r"Window\n.*\n.*_earlier", node)
    )
    assert re.search(
        rf"Filter\n.*\n.*cycle_start#\d+ >= {day(-28)}", nodes[window_index + 1]
    )
    assert recent_df.select(
        "payment_id", "cycle_number", "total_payments"
    ).collect() == [(0, 5, 5)]


def test_mart_checks_scale_partitions_with_snapshot_count(
    spark, many_snapshots, write_plans
):
    raw_dir, num_tasks = many_snapshots
    original_conf = spark.conf.getAll

    results_df = audits.checks_marts(spark, raw_dir)

    (plan,) = (
        plan for path, plan in write_plans.items() if "/snapshot_checks/" in path
    )
    assert get_shuffle_partition_counts(plan) == {num_tasks}
    assert [row.failures for row in results_df.collect()] == [0] * 20
    assert spark.conf.getAll == original_conf


def test_reconciliation_scales_partitions_with_snapshot_count(
    spark, many_snapshots, write_plans
):
    raw_dir, num_tasks = many_snapshots

    mismatches_df = audits.fact_snapshot_agreement(spark, raw_dir)

    assert [
        get_shuffle_partition_counts(plan)
        for plan in write_plans.values()
        if "max_by" in plan
    ] == [{num_tasks}]
    assert mismatches_df.select("payment_id", "reason").collect() == [
        (0, "no_snapshot")
    ]


def test_fact_base_scales_read_partitions_with_cycle_count(
    spark, models_of, warehouse, monkeypatch
):
    monkeypatch.setattr("unspent.plans.sizing._LESSONS_PER_TASK", 80)
    num_cycles = 80 * max(spark.sparkContext.defaultParallelism, 8)
    models = models_of([payment(n, n, -40) for n in range(num_cycles)])
    original_conf = spark.conf.getAll

    with fact_base(models, warehouse, by_day=True) as base_df:
        partition_ids = (
            base_df.select(F.spark_partition_id().alias("task")).toPandas().task
        )

    assert len(partition_ids) == num_cycles
    assert partition_ids.value_counts().max() <= 60
    assert spark.conf.getAll == original_conf


def test_student_dimension_scales_partitions_independently_of_facts(
    spark, long_history, warehouse, write_plans, monkeypatch
):
    models, num_tasks = long_history
    original_conf = spark.conf.getAll
    monkeypatch.setattr(build, "update_facts", lambda *_, **__: None)

    build.write_marts(models, warehouse, rebuild=False)

    assert [get_shuffle_partition_counts(plan) for plan in write_plans.values()] == [
        {num_tasks}
    ]
    assert warehouse.read("dim_students").select("student_id").collect() == [(7,)]
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(("days", "shuffles"), [(3, 0), (4, 1)])
def test_only_long_backfills_shuffle_snapshots(
    models_of, warehouse, write_plans, days, shuffles
):
    models = models_of([payment(n, n, -10) for n in range(5)])
    update_facts(models.on(day(-days)), warehouse, [DAILY_FACT])

    update_facts(models.on(day(0)), warehouse, [DAILY_FACT])

    _, append_plan = (
        plan for path, plan in write_plans.items() if f"/{DAILY_FACT}/" in path
    )
    assert get_plan_operators(append_plan).count("Exchange") == shuffles
    stored_rows = (
        warehouse.read(DAILY_FACT).select("payment_id", "snapshot_date").collect()
    )
    assert sorted(stored_rows) == [
        (n, day(offset)) for n in range(5) for offset in range(-10, 1)
    ]


def test_summary_refresh_aggregates_snapshots_before_shuffle(
    models_of, warehouse, write_plans
):
    models = models_of([payment(n, n, -10) for n in range(5)])
    refresh_summary(models.on(day(-2)), warehouse)
    write_plans.clear()

    refresh_summary(models.on(day(0)), warehouse)

    shuffle_inputs = re.findall(
        r"\) Exchange\nInput.*snapshot_date.*", "".join(write_plans.values())
    )
    assert shuffle_inputs
    assert not any("payment_id" in columns for columns in shuffle_inputs)
    summary_rows = (
        warehouse.read(SUMMARY_TABLE).select("snapshot_date", "payments").collect()
    )
    assert sorted(summary_rows) == [(day(offset), 5) for offset in range(-10, 1)]


def test_daily_run_scales_lesson_join_partitions_with_history(
    spark, long_history, warehouse, write_plans
):
    models, num_tasks = long_history
    refresh_summary(models.on(day(-30)), warehouse)
    write_plans.clear()
    original_conf = spark.conf.getAll

    refresh_summary(models.on(day(-29)), warehouse)

    join_plans = [plan for plan in write_plans.values() if "raw_lessons" in plan]
    assert [get_shuffle_partition_counts(plan) for plan in join_plans] == [{num_tasks}]
    assert collect_sorted_rows(
        warehouse.read(SUMMARY_TABLE), "snapshot_date", "hours_booked"
    ) == [
        (day(offset), 10 * (num_tasks - 1) if offset >= -35 else 0)
        for offset in range(-40, -28)
    ]
    assert spark.conf.getAll == original_conf


def test_snapshot_only_build_prunes_payment_fact_columns(
    one_busy_day, warehouse, write_plans
):
    update_facts(one_busy_day, warehouse)
    full_build_rows = collect_sorted_rows(warehouse.read(DAILY_FACT).drop("updated_at"))
    write_plans.clear()

    update_facts(one_busy_day, warehouse, [DAILY_FACT], rebuild=True)

    (join_plan,) = (plan for plan in write_plans.values() if "raw_lessons" in plan)
    assert not re.search("lessons#|last_booking_date|total_payments", join_plan)
    assert (
        collect_sorted_rows(warehouse.read(DAILY_FACT).drop("updated_at"))
        == full_build_rows
    )


def test_snapshot_layout_compresses_long_range_repeated_amounts(spark, warehouse):
    snapshots_df = spark.range(0, 100_000, numPartitions=1).selectExpr(
        f"DATE '{day(0)}' AS snapshot_date",
        f"DATE '{day(0)}' AS cycle_start",
        "'open' AS cycle_status",
        "CAST(pmod(hash(id % 20000), 50000) / 100 AS DECIMAL(18, 2)) AS breakage_usd",
    )
    snapshot_table = warehouse.table(DAILY_FACT)
    layout = DatePartitioning(
        "snapshot_date",
        "week",
        snapshot_table.layout.sort_by,
        snapshot_table.layout.plain,
    )
    baseline_table = Table(spark, f"{warehouse.path}/other", layout)

    def write_and_measure_bytes(table: Table) -> int:
        table.overwrite(snapshots_df, clustered=True)
        return sum(file.stat().st_size for file in Path(table.path).rglob("*.parquet"))

    assert (
        write_and_measure_bytes(snapshot_table)
        < write_and_measure_bytes(baseline_table) / 2
    )
    assert snapshot_table.read().toArrow().equals(baseline_table.read().toArrow())
