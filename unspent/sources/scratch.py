"""Intermediate results, written to shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from unspent.sources.files import TemporaryFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back to avoid recomputation.

    The files persist like a checkpoint. Unlike a checkpoint, they support column pruning and give
    Spark accurate size statistics, so a join only broadcasts the result if it is actually small.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def temporary(rows: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Like :func:`materialise`, but delete the files when the ``with`` block exits.

    ``options`` are passed to Spark's Parquet writer.
    """
    spark = rows.sparkSession
    with TemporaryFolder(spark, get_shared_folder(spark)) as folder:
        yield _write_and_read(rows, folder, **options)


def _write_and_read(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="unspent-")
