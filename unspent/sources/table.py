"""Parquet tables with atomic commits.

A job that overwrites Parquet in place loses the table if it fails midway, and cannot read the rows
it replaces. Instead, each write goes to a new folder under ``data``, and a versioned manifest under
``commits`` then lists the folders that make up the table. Files are never modified or deleted.
"""

import json
import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date, timedelta
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from unspent.functions.dates import within
from unspent.sources.files import Folder

_PARTITION_COLUMN = "part"

# Larger pages and a higher zstd level let the compressor find matches that are further apart.
_HIGH_COMPRESSION_OPTIONS = {
    "parquet.page.row.count.limit": 200_000,
    "parquet.compression.codec.zstd.level": 9,
}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DatePartitioning:
    """Partitioning by ``day``, ``week`` or ``month`` of a non-null date column.

    Files are sorted by ``sort_by`` so that readers can skip most row groups. Dictionary encoding
    is disabled for the ``plain`` columns, since it compresses poorly at high cardinality.
    Set ``repetitive`` to use higher compression for tables with repeated sequences of values.
    """

    column: str
    period: str
    sort_by: tuple[str, ...] = ()
    plain: tuple[str, ...] = ()
    repetitive: bool = False

    @property
    def partition(self) -> str:
        """The SQL expression for a row's partition value."""
        return (
            self.column
            if self.period == "day"
            else f"trunc({self.column}, '{self.period}')"
        )

    def partition_of(self, day: date) -> str:
        """Return the partition value for a date."""
        offset_days = {"day": 0, "week": day.weekday(), "month": day.day - 1}[
            self.period
        ]
        return str(day - timedelta(days=offset_days))


@dataclass(frozen=True)
class ValuePartitioning:
    """Partitioning by an integer SQL expression. Defaults to a single partition."""

    partition: str = "0"
    sort_by: tuple[str, ...] = ()
    plain: tuple[str, ...] = ()
    repetitive: bool = False


UNPARTITIONED = ValuePartitioning()


class MicroBatch(NamedTuple):
    """A micro-batch identifier. ``number`` is scoped to the checkpoint of one ``stream``."""

    stream: str
    number: int


class TableChanges(NamedTuple):
    """Changes since a version: rewritten or dropped partitions, append-only ones, and new rows."""

    rewritten: set[str]
    extended: set[str]
    new_rows: DataFrame


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: dict | None = None
    writes_by_partition: dict[str, list[str]] = field(default_factory=dict)
    last_batch_id: int = -1
    stream: str | None = None
    notes: dict[str, object] = field(default_factory=dict)

    @classmethod
    def latest(cls, folder: Folder) -> "_Commit":
        for group in reversed(folder.names("commits")):
            if names := folder.names(f"commits/{group}"):
                return cls(
                    **json.loads(folder.read_text(f"commits/{group}/{names[-1]}"))
                )
        return cls()

    @classmethod
    def at(cls, folder: Folder, version: int) -> "_Commit":
        return (
            cls(**json.loads(folder.read_text(cls._name(version))))
            if version
            else cls()
        )

    def save(self, folder: Folder) -> None:
        folder.create(self._name(self.version), json.dumps(asdict(self)).encode())

    @staticmethod
    def _name(version: int) -> str:
        # Store 1,000 commits per folder so that listing stays fast after years of micro-batches.
        return "commits/{:09}/{:03}.json".format(*divmod(version, 1000))


class Table:
    """A snapshot of a table as of when it was opened, plus writes made through this instance.

    Use a single writer per table. A write raises ``FileExistsError`` and leaves the table unchanged
    if another writer has committed in the meantime. This check is not a lock: on a local disk or
    an object store, one of two concurrent commits can be lost.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: DatePartitioning | ValuePartitioning = UNPARTITIONED,
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self._folder = Folder(spark, path)
        self._commit = _Commit.latest(self._folder)
        self._defers_commits = False

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return self._commit.version > 0

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._commit.version

    @property
    def notes(self) -> Mapping[str, object]:
        """Commit metadata recorded by writers, such as the run date."""
        return self._commit.notes

    def noted_date(self, key: str) -> date:
        """Return the date stored under ``key`` in :attr:`notes`, or ``date.min`` if absent."""
        return date.fromisoformat(self.notes.get(key, date.min.isoformat()))

    @property
    def last_batch_number(self) -> int:
        """The ID of the last committed micro-batch, or -1 if there is none."""
        return self._commit.last_batch_id

    @property
    def partitions(self) -> list[str]:
        """The sorted names of the non-empty partitions."""
        return sorted(self._commit.writes_by_partition)

    def partitions_between(self, start: date, end: date) -> list[str]:
        """Return the partitions of a :class:`DatePartitioning` table that overlap a date range."""
        return [
            p
            for p in self.partitions
            if self.layout.partition_of(start) <= p <= str(end)
        ]

    def partitions_for(self, df: DataFrame) -> list[str]:
        """Return the existing partitions that rows of ``df`` would be written to."""
        if not self.partitions:
            return []
        names_df = df.selectExpr(f"{self.layout.partition} AS name").distinct()
        targets = {
            name for (name,) in names_df.selectExpr("CAST(name AS STRING)").collect()
        }
        return [name for name in self.partitions if name in targets]

    def has_batch(self, batch: MicroBatch) -> bool:
        """Return whether a micro-batch is already committed and must be skipped on replay.

        Raises ``ValueError`` for a stream with a different checkpoint, since there is no way to
        determine which of its rows are new.
        """
        if self._commit.stream not in (None, batch.stream):
            raise ValueError(
                f"{self.path} was written by a stream with another checkpoint;"
                " restore that checkpoint, or start again in a new warehouse"
            )
        return batch.number <= self._commit.last_batch_id

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        names = self.partitions if partitions is None else partitions
        return self._read_folders(self._folders(names))

    def changes_since(self, version: int) -> TableChanges:
        """Return the changes after ``version``. All rows of a rewritten partition count as new."""
        old_writes = _Commit.at(self._folder, version).writes_by_partition
        current_writes = self._commit.writes_by_partition
        rewritten = {
            name
            for name in old_writes
            if not set(old_writes[name]) <= set(current_writes.get(name, []))
        }
        new_writes = [
            (write_id, name)
            for name in current_writes
            for write_id in current_writes[name]
            if name in rewritten or write_id not in old_writes.get(name, [])
        ]
        new_rows = self._read_folders([self._folder_of(*entry) for entry in new_writes])
        return TableChanges(
            rewritten, {name for _, name in new_writes} - rewritten, new_rows
        )

    def read_between(self, start: date, end: date) -> DataFrame:
        """Read a date range from a :class:`DatePartitioning` table, pruning other partitions."""
        df = self.read(self.partitions_between(start, end))
        return df.filter(within(self.layout.column, start, end))

    def latest_date(self) -> date | None:
        """Return a :class:`DatePartitioning` table's latest date; ``None`` if missing or empty."""
        if not self.partitions:
            return None
        return self.read(self.partitions[-1:]).agg(F.max(self.layout.column)).first()[0]

    def overwrite(self, df: DataFrame, **options) -> None:
        """Replace all rows. Accepts the same options as :meth:`replace`."""
        self.replace(self.partitions, df, **options)

    def append(self, df: DataFrame, **options) -> None:
        """Append rows. Accepts the same options as :meth:`replace`."""
        self.replace([], df, **options)

    def replace(
        self,
        partitions: Iterable[str],
        df: DataFrame,
        *,
        clustered: bool = False,
        batch: MicroBatch | None = None,
        notes: Mapping[str, object] | None = None,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Atomically drop ``partitions`` and append ``df``, whose rows may go to any partition.

        Args:
            clustered: Skip the shuffle because each task already holds only a few partitions.
            batch: The micro-batch to record. The write is skipped if it is already committed.
            notes: JSON-serialisable metadata. Each value persists until a later write replaces it.
            audit: Callback that validates the written rows before the commit. Raise to abort.
        """
        if batch and self.has_batch(batch):
            return
        dropped = set(partitions)
        writes = {
            p: w
            for p, w in self._commit.writes_by_partition.items()
            if p not in dropped
        }
        if writes and _get_column_types(df.schema) != _get_column_types(
            StructType.fromJson(self._commit.schema)
        ):
            raise ValueError(
                f"the columns of {self.path} can only change in a full overwrite"
            )

        write_id = uuid4().hex
        written_partitions = self._write_files(df, write_id, clustered)
        if audit:
            folders = [
                self._folder_of(write_id, partition) for partition in written_partitions
            ]
            audit(self.spark.read.schema(df.schema).parquet(*folders))

        commit = _Commit(
            version=self._commit.version + 1,
            schema=df.schema.jsonValue(),
            writes_by_partition=writes
            | {p: [*writes.get(p, []), write_id] for p in written_partitions},
            last_batch_id=batch.number if batch else self._commit.last_batch_id,
            stream=batch.stream if batch else self._commit.stream,
            notes={**self._commit.notes, **(notes or {})},
        )
        if self._defers_commits:
            self._commit = commit
            return
        commit.save(self._folder)
        self._commit = commit
        _log.info(
            "%s: version %d, %d partitions written",
            self.path,
            commit.version,
            len(written_partitions),
        )

    @contextmanager
    def one_commit(self) -> Iterator[None]:
        """Commit all writes in a ``with`` block atomically on exit, or roll back on error."""
        last_commit, self._defers_commits = self._commit, True
        try:
            yield
            commit = replace(self._commit, version=last_commit.version + 1)
            commit.save(self._folder)
            last_commit = commit
            _log.info("%s: version %d", self.path, commit.version)
        finally:
            self._commit, self._defers_commits = last_commit, False

    def compact(self, most_writes: int = 8) -> None:
        """Compact partitions that are fragmented across more than ``most_writes`` folders."""
        writes = self._commit.writes_by_partition
        if fragmented := [name for name in writes if len(writes[name]) > most_writes]:
            self.replace(fragmented, self.read(fragmented))

    def obsolete_folders(self) -> list[str]:
        """List folders left by replaced, expired or uncommitted writes.

        They are safe to delete while no job is running.
        """
        all_folders = {
            self._folder_of(write_id, partition)
            for write_id in self._folder.names("data")
            for partition in self._partitions_of(write_id)
        }
        return sorted(all_folders - set(self._folders(self.partitions)))

    def _read_folders(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(self._commit.schema)).parquet(
            *folders
        )

    def _write_files(self, df: DataFrame, write_id: str, clustered: bool) -> list[str]:
        df = df.withColumn(_PARTITION_COLUMN, F.expr(self.layout.partition))
        if not clustered and self.layout != UNPARTITIONED:
            # Unlike repartition, rebalance splits skewed partitions across multiple tasks.
            df = df.hint("rebalance", _PARTITION_COLUMN)
        if self.layout.sort_by:
            df = df.sortWithinPartitions(_PARTITION_COLUMN, *self.layout.sort_by)
        encoding_options = {
            f"parquet.enable.dictionary#{name}": False for name in self.layout.plain
        }
        compression_options = (
            _HIGH_COMPRESSION_OPTIONS if self.layout.repetitive else {}
        )
        writer = df.write.options(
            **encoding_options, **compression_options
        ).partitionBy(_PARTITION_COLUMN)
        writer.parquet(f"{self.path}/data/{write_id}", compression="zstd")
        return self._partitions_of(write_id)

    def _partitions_of(self, write_id: str) -> list[str]:
        return [
            name.removeprefix(f"{_PARTITION_COLUMN}=")
            for name in self._folder.names(f"data/{write_id}")
        ]

    def _folders(self, partitions: Iterable[str]) -> list[str]:
        writes = self._commit.writes_by_partition
        return [
            self._folder_of(write_id, name)
            for name in partitions
            for write_id in writes[name]
        ]

    def _folder_of(self, write_id: str, partition: str) -> str:
        return f"{self.path}/data/{write_id}/{_PARTITION_COLUMN}={partition}"


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
