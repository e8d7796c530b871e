"""Spark session setup, parallelism tuning and concurrent job submission."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Each task writes snapshots to about five partitions; concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # A run generates more classes than the default cache size of 100, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Avoid the stack trace that Spark logs whenever CSV files are read with a glob pattern.
    "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Job correctness does not depend on these settings."""
    builder = SparkSession.builder.appName("unspent")
    return builder.config(map={**_CONFIG, **(config or {})}).getOrCreate()


@contextmanager
def small_splits(spark: SparkSession, size: str = "8m") -> Iterator[None]:
    """Temporarily limit the session's input splits to ``size`` per task.

    Wide rows can take thirty times their on-disk size during a sort, so sorting a default-sized
    split would spill to disk.
    """
    with _override_config(spark, {"spark.sql.files.maxPartitionBytes": size}):
        yield


@contextmanager
def in_tasks(
    spark: SparkSession, tasks: int, *, narrowed: bool = False
) -> Iterator[None]:
    """Temporarily raise the session's scan and shuffle parallelism to at least ``tasks``.

    Spark sizes tasks by compressed bytes and caps shuffle partitions at the configured count.
    Rows per task would otherwise grow with the input until sorts and aggregations spill.

    Args:
        narrowed: Whether the scan applies a filter of unknown selectivity. If so, small shuffle
            partitions are still coalesced, but only to a size that can be sorted in memory.
    """
    config = {}
    if tasks > spark.sparkContext.defaultParallelism:
        shuffle_partitions_key = "spark.sql.shuffle.partitions"
        config = {
            shuffle_partitions_key: max(
                tasks, int(spark.conf.get(shuffle_partitions_key))
            ),
            "spark.sql.files.minPartitionNum": tasks,
        }
        if narrowed:
            config["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = "8m"
        else:
            config["spark.sql.adaptive.coalescePartitions.enabled"] = False
    with _override_config(spark, config):
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    Waits for all actions to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def _override_config(
    spark: SparkSession, config: Mapping[str, object]
) -> Iterator[None]:
    original_config = {name: spark.conf.get(name, None) for name in config}
    try:
        for name, value in config.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_config.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
