"""Helpers for running this package's Python code in Spark tasks, in batches of a few megabytes."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from unspent.sources.files import Folder
from unspent.sources.scratch import get_shared_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_SLICE_SIZE = 1 << 21
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that executors can import it without having it installed."""
    _ship_once(spark.sparkContext, get_shared_folder(spark))


@cache
def _ship_once(context: SparkContext, folder: str) -> None:
    if not _PACKAGE_DIR.is_dir():
        return  # Imported from an archive, which spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                path.relative_to(_PACKAGE_DIR.parent).as_posix(), path.read_bytes()
            )
    name = f"{_PACKAGE_DIR.name}-{uuid4().hex}.zip"
    Folder(SparkSession.active(), folder).create(name, buffer.getvalue())
    context.addPyFile(f"{folder}/{name}")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up each query's shuffle files as soon as it ends, rather than at garbage collection.

    Use this for steps that each materialise their result, and so never reuse an earlier shuffle.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def slice_by_size(sizes: np.ndarray, limit: int = _SLICE_SIZE) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is at most ``limit``."""
    offsets = np.cumsum(sizes) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list; 0 for null."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return sizes.fill_null(0).to_numpy().astype(np.int64)


def map_column(
    column: Column | str,
    make_batch_fn: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: DataType | str,
) -> Column:
    """Apply a function to small batches of a text or list column, using an Arrow UDF.

    ``make_batch_fn`` runs once per task to create that function, so it may load a model or a cache.
    """
    ship_package(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for row_slice in slice_by_size(get_lengths(batch)):
                yield batch_fn(batch[row_slice])

    return F.arrow_udf(apply, result_type)(column)


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(text, F.lit(""))
