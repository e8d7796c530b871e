"""Backfill streaming jobs by replaying historical data."""

from collections.abc import Callable, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unspent.sources.scratch import new_scratch_path
from unspent.streaming.batches import StreamingJob


def replay(
    job_factory: Callable[..., StreamingJob],
    tables: Sequence[DataFrame],
    batch_filters: Sequence[Column],
) -> None:
    """Write historical rows to landing directories in batches, running the job after each batch.

    The job stops between batches and resumes from its checkpoint.

    Args:
        job_factory: Builds the job from one stream per table.
        tables: The historical data to replay.
        batch_filters: One filter per batch. Every row should match exactly one.
    """
    spark = tables[0].sparkSession
    tables_by_path = {new_scratch_path(spark, "landing"): df for df in tables}
    for batch_filter in batch_filters:
        streams = []
        for landing_path, df in tables_by_path.items():
            df.filter(batch_filter).write.parquet(landing_path, mode="append")
            streams.append(spark.readStream.schema(df.schema).parquet(landing_path))
        job_factory(*streams).start().awaitTermination()


def split_by_load_date(*cutoffs: date) -> list[Column]:
    """Return one batch filter per cutoff (ascending, inclusive), plus one for later load dates."""
    load_date = F.col("load_date")
    range_filters = [
        (load_date > lower) & (load_date <= upper) for lower, upper in pairwise(cutoffs)
    ]
    return [load_date <= cutoffs[0], *range_filters, load_date > cutoffs[-1]]


def split_by_hash(num_batches: int, *columns: str) -> list[Column]:
    """Return filters that hash-partition rows by ``columns`` into batches of similar size."""
    return [
        F.pmod(F.xxhash64(*columns), num_batches) == bucket
        for bucket in range(num_batches)
    ]
