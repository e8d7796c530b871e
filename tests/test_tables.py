"""Tests for atomic table commits and SQL merge semantics."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from unspent.operators.merge import DuplicateKeyError, merge
from unspent.sources.scratch import materialise, get_shared_folder, temporary
from unspent.sources.table import MicroBatch, DatePartitioning, Table
from unspent.sources.versions import VersioningSpec

JANUARY, FEBRUARY, MARCH = (date(2026, month, 15) for month in (1, 2, 3))


@pytest.fixture
def rows(spark):
    def make_df(*values):
        values_sql = ", ".join(
            "({}, DATE '{}', {}, '{}')".format(*row) for row in values
        )
        df = spark.sql(f"SELECT * FROM VALUES {values_sql} AS t(id, day, amount, note)")
        return df.replace("", None)

    return make_df


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Table(
        spark, str(tmp_path / "a table"), DatePartitioning("day", "month")
    )


@pytest.fixture
def table(reopen, rows) -> Table:
    reopen().overwrite(
        rows((1, JANUARY, 10, "a"), (2, FEBRUARY, 20, ""), (3, FEBRUARY, 30, "c"))
    )
    return reopen()


def test_missing_table_raises_but_empty_table_is_readable(reopen, rows):
    with pytest.raises(FileNotFoundError):
        reopen().read()

    reopen().overwrite(rows((1, JANUARY, 10, "a")).limit(0))

    assert reopen().exists and reopen().latest_date() is None
    assert reopen().read().columns == ["id", "day", "amount", "note"]
    assert reopen().read().isEmpty()


def test_read_between_prunes_partitions(table):
    february_df = table.read_between(FEBRUARY, date.max)

    assert collect_sorted_rows(february_df, "id") == [(2,), (3,)]
    assert all("2026-02-01" in path for path in february_df.inputFiles())
    assert table.read_between(date(2026, 1, 16), date(2026, 2, 14)).isEmpty()
    assert table.latest_date() == FEBRUARY


@pytest.mark.parametrize("period", ["day", "week", "month"])
def test_partition_values_match_for_writing_and_pruning(spark, period):
    partitioning = DatePartitioning("day", period)
    days = spark.sql(
        "SELECT explode(sequence(DATE '2025-12-20', DATE '2026-03-10')) AS day"
    )

    for day, partition in days.selectExpr("day", partitioning.partition).collect():
        assert partitioning.partition_of(day) == str(partition)


def test_partitions_for_returns_only_existing_matching_partitions(table, rows):
    assert table.partitions_for(rows((8, JANUARY, 0, "a"), (9, MARCH, 0, "b"))) == [
        "2026-01-01"
    ]


def test_failed_write_leaves_table_unchanged(table, reopen):
    rows_before = collect_sorted_rows(table.read())

    with pytest.raises(PySparkException):
        table.overwrite(table.read().filter(F.assert_true(F.col("id") < 3).isNull()))
    with pytest.raises(ZeroDivisionError):
        table.overwrite(table.read().limit(1), audit=lambda df: df.count() / 0)

    assert collect_sorted_rows(reopen().read()) == rows_before


def test_overwrite_preserves_reader_snapshot_and_lists_obsolete_folders(table, rows):
    snapshot_df = table.read()

    table.overwrite(rows((9, MARCH, 90, "z")))

    assert snapshot_df.count() == 3 and table.read().count() == 1
    assert [Path(folder).name for folder in table.obsolete_folders()] == [
        "part=2026-01-01",
        "part=2026-02-01",
    ]


def test_conflicting_commit_from_stale_writer_is_rejected(table, reopen, rows):
    reopen().append(rows((4, MARCH, 40, "d")))

    with pytest.raises(FileExistsError):
        table.append(rows((5, MARCH, 50, "e")))

    assert collect_sorted_rows(reopen().read(), "id") == [(1,), (2,), (3,), (4,)]


def test_append_is_idempotent_for_replayed_batches(table, reopen, rows):
    for batch_id in (0, 0, 1, 1):
        reopen().append(
            rows((4 + batch_id, MARCH, 0, "d")), batch=MicroBatch("first", batch_id)
        )

    assert reopen().read().count() == 5


def test_append_rejects_batch_from_another_checkpoint(table, reopen, rows):
    table.append(rows((4, MARCH, 0, "d")), batch=MicroBatch("first", 5))

    with pytest.raises(ValueError, match="another checkpoint"):
        reopen().append(rows((5, MARCH, 0, "e")), batch=MicroBatch("second", 0))


def test_changes_since_returns_only_changes_after_version(table, reopen, rows):
    table.append(rows((4, JANUARY, 0, "d"), (5, MARCH, 0, "e")), notes={"seen": 1})
    merge(table, rows((2, FEBRUARY, 21, "b")), ["id"])

    rewritten, appended, new_rows = reopen().changes_since(1)

    assert (rewritten, appended) == ({"2026-02-01"}, {"2026-01-01", "2026-03-01"})
    assert collect_sorted_rows(new_rows, "id") == [(2,), (3,), (4,), (5,)]
    assert reopen().notes == {"seen": 1}


@pytest.mark.parametrize(("size", "folds_all"), [(100_000, False), (200, True)])
def test_upserts_write_deltas_and_compact_periodically(
    spark, tmp_path, size, folds_all
):
    versioning = VersioningSpec("id", ("edit",))
    table = Table(spark, str(tmp_path), versioning.layout)
    written_counts = []
    versioning.upsert(
        table, spark.range(0, size, numPartitions=1).withColumn("edit", F.lit(0))
    )
    base_files = set(table.read().inputFiles())

    for version in range(1, 16):
        updates = spark.range(0, size, size // 100, numPartitions=1).withColumn(
            "edit", F.lit(version)
        )
        versioning.upsert(
            table, updates, audit=lambda df: written_counts.append(df.count())
        )

    assert written_counts == [100] * 15
    assert base_files.isdisjoint(table.read().inputFiles()) == folds_all
    assert table.read().count() == (size if folds_all else size + 100)
    version_counts = versioning.current(table.read()).groupBy("edit").count()
    assert collect_sorted_rows(version_counts) == [(0, size - 100), (15, 100)]


def test_compaction_rewrites_only_fragmented_partitions_and_keeps_batch_ids(
    table, reopen, rows
):
    for batch_id in range(3):
        table.append(
            rows((4 + batch_id, MARCH, 0, "d")), batch=MicroBatch("first", batch_id)
        )
    rows_before = collect_sorted_rows(table.read())
    older_files = table.read_between(JANUARY, FEBRUARY).inputFiles()

    table.compact(most_writes=2)

    assert collect_sorted_rows(reopen().read()) == rows_before
    assert len(set(reopen().read().inputFiles()) - set(older_files)) == 1
    assert reopen().has_batch(MicroBatch("first", 2))


def test_append_rejects_schema_mismatch(table):
    with pytest.raises(ValueError, match="columns"):
        table.append(table.read().drop("note"))


def test_merge_updates_only_listed_columns_and_matched_partitions(table, rows):
    january_files = table.read_between(JANUARY, JANUARY).inputFiles()

    merge(table, rows((2, MARCH, 21, "new"), (4, JANUARY, 40, "d")), ["id"], ["amount"])

    assert collect_sorted_rows(table.read()) == [
        (1, JANUARY, 10, "a"),
        (2, FEBRUARY, 21, None),
        (3, FEBRUARY, 30, "c"),
        (4, JANUARY, 40, "d"),
    ]
    assert set(january_files) < set(table.read().inputFiles())


@pytest.mark.parametrize("update", [None, ["day", "amount", "note"]])
def test_merge_can_move_row_to_another_partition(table, rows, update):
    merge(table, rows((1, MARCH, 11, "moved")), ["id"], update)

    assert collect_sorted_rows(table.read())[0] == (1, MARCH, 11, "moved")
    assert table.partitions == ["2026-02-01", "2026-03-01"]


def test_sparse_merge_preserves_file_clustering(spark, reopen, rows):
    initial_df = spark.range(0, 3000, numPartitions=3).selectExpr(
        "int(id) AS id", f"DATE '{MARCH}' AS day", "0 AS amount", "'old' AS note"
    )
    reopen().overwrite(initial_df, clustered=True)
    changes_df = rows((5, MARCH, 1, "new"), (3000, MARCH, 2, "new"))

    merge(reopen(), changes_df, ["id"], ["amount"], sparse=True)

    merged_df = reopen().read()
    assert collect_sorted_rows(merged_df.filter("amount > 0")) == [
        (5, MARCH, 1, "old"),
        (3000, MARCH, 2, "new"),
    ]
    assert collect_sorted_rows(merged_df.filter("amount = 0")) == collect_sorted_rows(
        initial_df.filter("id != 5")
    )
    files_df = merged_df.select(
        "amount", F.expr("id DIV 1000"), "_metadata.file_path"
    ).distinct()
    copied_files = [
        file for amount, _, file in collect_sorted_rows(files_df) if amount == 0
    ]
    assert len(copied_files) == 3
    assert not any(
        amount and file in copied_files
        for amount, _, file in collect_sorted_rows(files_df)
    )


def test_failure_rolls_back_all_writes_in_commit(table, reopen, rows):
    with pytest.raises(ValueError, match="columns"), table.one_commit():
        table.append(rows((4, MARCH, 40, "d")))
        table.append(table.read().drop("note"))

    assert table.read().count() == reopen().read().count() == 3


def test_merge_rejects_duplicate_keys(table, reopen, rows):
    with pytest.raises(DuplicateKeyError, match="'id': 7"):
        merge(
            table,
            rows((7, MARCH, 1, "a"), (7, JANUARY, 2, "b"), (1, MARCH, 3, "c")),
            ["id"],
        )

    assert collect_sorted_rows(reopen().read(), "amount") == [(10,), (20,), (30,)]


def test_intermediate_results_are_written_to_shared_folder(spark):
    materialised_df = materialise(spark.range(3))
    with temporary(materialised_df) as temp_df:
        files = [Path(uri.removeprefix("file:")) for uri in temp_df.inputFiles()]
        assert temp_df.count() == 3 and all(file.exists() for file in files)

    assert not any(file.exists() for file in files)
    assert all(
        get_shared_folder(spark).removeprefix("file:") in uri
        for uri in materialised_df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )

    assert get_shared_folder(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
