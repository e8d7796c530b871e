"""Exact substring deduplication by merging Burrows-Wheeler transforms.

A *window* is a 100-byte substring. The transforms of a whole corpus cannot be merged on one
machine, so Spark first partitions the text into buckets of bounded size, identified by the
``route`` column, such that equal windows always share a bucket:

1. Equal windows have the same minimiser. Windows whose minimiser occurs once cannot repeat.
2. The others go to the bucket of one of the chunks that contain their minimiser. A copied range is
   therefore shuffled as a single passage, to the same bucket as its original.
3. A frequent minimiser gets a dedicated bucket, and a heavily skewed one is salted across several.
   The first occurrence of a window in one salted bucket may still repeat a window in another. Those
   few are repartitioned, now by the hash of the whole window, until no bucket has to be split.

Within a bucket, :mod:`unspent.llm.bwt` transforms shards of the passages, merges the transforms,
and finds repeated windows from the intervals with a common prefix of 100 bytes. Minimisers only
determine partitioning, so a collision between them costs time but does not affect the result.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from unspent.llm.bwt import classify_windows
from unspent.llm.groups import get_shuffle_partitions
from unspent.llm.minimisers import minimiser_runs
from unspent.llm.tasks import null_to_empty, releasing_shuffles, ship_package
from unspent.sources.scratch import materialise, temporary

MIN_REPEAT_BYTES = 100

_WINDOWS_PER_CHUNK = 4096
_BYTES_PER_MERGE = 1 << 18
# Passages of a single minimiser are short, so a dedicated bucket holds this multiple of `crowd`.
_ROUTE_SIZE_FACTOR = 8
_CHUNK_KEY = ["doc_id", "start"]
_FINDING_TYPE = pa.struct(
    {**dict.fromkeys([*_CHUNK_KEY, "end"], pa.int64()), "data": pa.binary()}
)


def remove_repeats(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    *,
    minimiser_bytes: int = 40,
    crowd: int = 128
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier.

    An earlier occurrence is in a document with a smaller id, or at a smaller offset in the same
    document. Texts are read as UTF-8, and null is treated as empty. Substrings never cross
    documents, may overlap, and are matched against the original input. Each input row produces one
    output row. Rows with a null id are excluded from matching and left intact. Rows that share an
    id are expected to have the same text, and count as one document.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        length: Minimum length of a repeat in bytes. Must be at least 8.
        minimiser_bytes: Length of the substrings that partition windows. Does not affect results.
        crowd: Occurrences above which a minimiser gets its own bucket. Does not affect results.

    Returns:
        ``doc_id``; ``n_bytes``; ``spans``, the maximal removed ranges as ``start`` and ``end``; and
        the ``kept`` bytes, which may be invalid UTF-8 because a span can split a character.
    """
    ship_package(docs.sparkSession)
    doc_bytes = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").cast("binary").alias("data")
    )
    with releasing_shuffles(docs.sparkSession):
        chunks, repeats = _split_into_overlapping_chunks(doc_bytes, length), []
        while not repeats or not chunks.isEmpty():
            substring_length = length if repeats else min(minimiser_bytes, length)
            runs = minimiser_runs(chunks, length, substring_length, seed=len(repeats))
            findings = _merge_routes(
                _route_passages(chunks, runs, length, crowd), length
            )
            repeats.append(findings.where("data IS NULL").drop("data"))
            chunks = findings.where("data IS NOT NULL").drop("end")
        spans = materialise(_merge_ranges(reduce(DataFrame.unionByName, repeats)))

    return (
        doc_bytes.join(spans.hint("shuffle_hash"), "doc_id", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .select(
            "doc_id",
            F.octet_length("data").cast("long").alias("n_bytes"),
            "spans",
            _remove_spans(F.col("data"), F.col("spans")).alias("kept"),
        )
    )


def _split_into_overlapping_chunks(docs: DataFrame, length: int) -> DataFrame:
    """Split documents into chunks of bounded size, so that each window lies in exactly one."""
    last_window_start = F.octet_length("data").cast("long") - length
    starts = F.sequence(F.lit(0), last_window_start, F.lit(_WINDOWS_PER_CHUNK))
    size = F.lit(_WINDOWS_PER_CHUNK + length - 1)
    chunks = F.transform(
        starts,
        lambda pos: F.struct(
            pos.alias("start"), F.substr("data", pos + 1, size).alias("data")
        ),
    )
    return docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.inline(F.when(last_window_start >= 0, chunks))
    )


def _route_passages(
    chunks: DataFrame, runs: DataFrame, length: int, crowd: int
) -> DataFrame:
    """Return the passages that may repeat, with their bucket's ``route`` and ``is_split`` flag."""
    occurrences = F.sum(1 + F.col("recurs").cast("int"))
    base_key = F.when(occurrences > crowd, F.col("key")).otherwise(
        F.min(F.xxhash64(*_CHUNK_KEY))
    )
    num_salts = F.ceil(occurrences / (crowd * _ROUTE_SIZE_FACTOR))
    bucket_key = F.xxhash64("home", F.pmod(F.xxhash64(*_CHUNK_KEY), "parts"))
    window_spec = Window.partitionBy(*_CHUNK_KEY, "route").orderBy("first")
    # Gaps and islands: contiguous runs have the same number of skipped windows before them.
    island_id = F.col("first") + F.col("windows") - F.sum("windows").over(window_spec)

    with temporary(runs) as stored_runs:
        repeated_keys = materialise(
            stored_runs.groupBy("key")
            .agg(
                base_key.alias("home"),
                num_salts.alias("parts"),
                occurrences.alias("occurrences"),
            )
            .where("occurrences > 1")
        )
        ranges = materialise(
            stored_runs.join(repeated_keys.hint("shuffle_hash"), "key")
            .withColumns({"route": bucket_key, "is_split": F.col("parts") > 1})
            .select(*_CHUNK_KEY, "route", "is_split", "first", "windows")
            .repartition(*_CHUNK_KEY)
            .distinct()
            .withColumn("skipped", island_id)
            .groupBy(*_CHUNK_KEY, "route", "is_split", "skipped")
            .agg(F.min("first").alias("first"), F.sum("windows").alias("windows"))
        )
    return chunks.join(ranges.hint("shuffle_hash"), _CHUNK_KEY).select(
        "doc_id",
        (F.col("start") + F.col("first")).alias("start"),
        F.substr("data", F.col("first") + 1, F.col("windows") + length - 1).alias(
            "data"
        ),
        "is_split",
        "route",
    )


def _merge_routes(passages: DataFrame, length: int) -> DataFrame:
    """Return each bucket's repeated (null ``data``) and unresolved (non-null) byte ranges."""
    # Merging is expensive relative to its input size, so Spark must not coalesce the partitions.
    return materialise(
        passages.repartition(get_shuffle_partitions(passages), "route")
        .sortWithinPartitions("route")
        .mapInArrow(
            partial(_find_repeats, length=length), from_arrow_type(_FINDING_TYPE)
        )
    )


class _Passage(NamedTuple):
    doc_id: int
    start: int
    data: bytes
    is_split: bool
    route: int

    def finding(
        self, start: int, end: int, unresolved_data: bytes | None = None
    ) -> tuple:
        return self.doc_id, self.start + start, self.start + end, unresolved_data


def _find_repeats(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for passage_batch in _batch_by_route(batches, length):
        # Deduplicate identical passages first, as later copies would add only repeats to the merge.
        first_by_data = {
            passage.data: passage for passage in sorted(passage_batch, reverse=True)
        }
        passages = sorted(first_by_data.values())
        findings = [
            dup.finding(0, len(dup.data)) for dup in passage_batch.difference(passages)
        ]

        ends = np.cumsum([len(passage.data) for passage in passages])
        text = np.frombuffer(b"".join(passage.data for passage in passages), np.uint8)
        is_repeat, is_first = classify_windows(text, ends, length)
        for passage, start, end in _iter_marked_ranges(
            is_repeat, passages, ends, length
        ):
            findings.append(passage.finding(start, end))
        is_first &= np.repeat(
            [passage.is_split for passage in passages], np.diff(ends, prepend=0)
        )
        for passage, start, end in _iter_marked_ranges(
            is_first, passages, ends, length
        ):
            findings.append(passage.finding(start, end, passage.data[start:end]))
        yield pa.RecordBatch.from_struct_array(pa.array(findings, _FINDING_TYPE))


def _iter_marked_ranges(
    window_mask: np.ndarray, passages: list[_Passage], ends: np.ndarray, length: int
) -> Iterator[tuple[_Passage, int, int]]:
    """Yield the passage and passage-relative byte range of each run of marked windows."""
    bounds = np.flatnonzero(np.diff(window_mask, prepend=False, append=False)).reshape(
        -1, 2
    )
    indices = np.searchsorted(ends, bounds[:, 0], side="right")
    starts, stops = (
        bounds - np.append(0, ends)[indices, None] + [0, length - 1]
    ).T.tolist()
    return zip([passages[index] for index in indices], starts, stops)


def _batch_by_route(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[set[_Passage]]:
    """Group passages into one batch per merge. The input must be sorted by ``route``."""
    passages, size, last_route = set(), 0, None
    for batch in batches:
        for passage in map(_Passage, *(column.to_pylist() for column in batch.columns)):
            if size >= _BYTES_PER_MERGE and passage.route != last_route:
                yield passages
                passages, size = set(), 0
            if len(passage.data) >= length:
                passages.add(passage)
                size = size + len(passage.data)
                last_route = passage.route
    if passages:
        yield passages


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's adjacent or overlapping ranges into a sorted array of spans."""
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return ``data`` with the given sorted spans removed."""
    kept_starts = F.array_prepend(spans["end"], 0)
    kept_ends = F.array_append(spans["start"], F.octet_length(data))
    segments = F.zip_with(
        kept_starts,
        kept_ends,
        lambda start, end: F.substr(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "").cast("binary")
