"""Pack documents into training sequences using the minimum bin slack heuristic.

Each document is split into full windows and one shorter remainder. Planning needs only a histogram
of piece lengths, whose size is bounded by the window length regardless of corpus size. The
histogram is turned into *patterns*: multisets of lengths that fill a window as tightly as possible,
each with a repeat count. Spark then numbers the pieces of each length to assign each one a sequence
and an offset.

Remainders are kept intact where possible. Only lengths that cannot be packed tightly are split
further, for example when most documents fill just over half a window.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from itertools import accumulate
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unspent.llm.groups import get_shuffle_partitions
from unspent.llm.token_ids import ID_BYTES, pack_ids
from unspent.sources.scratch import materialise

CONTEXT_LENGTH = 2048


class PackingPattern(NamedTuple):
    """The piece lengths in a sequence, and the number of sequences that use this layout."""

    lengths: list[int]
    times: int


def pack(
    tokenised_df: DataFrame,
    window: int = CONTEXT_LENGTH,
    *,
    max_padding_ratio: float = 0.01,
    payload: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Split documents into pieces and assign each a position in a sequence of ``window`` tokens.

    Every row is packed, including duplicates and rows with a null ``doc_id``. Rows with null or
    empty ``ids`` produce no pieces. Assignments do not depend on how the input is partitioned.

    Args:
        tokenised_df: DataFrame with ``doc_id`` and packed ``ids`` columns.
        max_padding_ratio: Remainders are split further if padding would exceed this fraction of the
            token count, which requires a second pass over ``tokenised_df``.
        payload: Transformation applied to each piece's ids. Defaults to the identity.

    Returns:
        ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids``, ``doc_tokens``,
        ``sequence_id`` (zero-based) and the ``offset`` within that sequence.
    """
    # Salt pieces of the same length so that they are not all numbered in a single task.
    salt = F.pmod(
        F.xxhash64("doc_id", "start"), F.lit(get_shuffle_partitions(tokenised_df))
    )

    def materialise_pieces(pieces: DataFrame) -> tuple[DataFrame, dict[int, int]]:
        ids = F.substr("ids", F.col("start") * ID_BYTES + 1, F.col("length") * ID_BYTES)
        materialised_df = materialise(
            pieces.withColumns({"ids": payload(ids), "run": salt})
        )
        return materialised_df, dict(
            materialised_df.groupBy("length").count().collect()
        )

    initial_pieces = _split_into_pieces(tokenised_df, window)
    pieces, histogram = materialise_pieces(initial_pieces)
    splits = plan_splits(histogram, window, max_padding_ratio)
    if any(len(parts) > 1 for parts in splits.values()):
        pieces, histogram = materialise_pieces(_apply_splits(initial_pieces, splits))
    return _assign_to_sequences(pieces, plan_patterns(histogram, window))


def _split_into_pieces(tokenised_df: DataFrame, window: int) -> DataFrame:
    """Return one row per piece, each still holding its document's full ``ids``."""
    num_tokens = (F.octet_length("ids") / ID_BYTES).cast("long")
    starts = F.when(num_tokens > 0, F.sequence(F.lit(0), num_tokens - 1, F.lit(window)))
    length = F.least(num_tokens - F.col("start"), F.lit(window))
    pieces = tokenised_df.select("doc_id", "ids", F.explode(starts).alias("start"))
    return pieces.withColumns({"length": length, "doc_tokens": num_tokens})


def _apply_splits(pieces: DataFrame, splits: Mapping[int, list[int]]) -> DataFrame:
    rows = [
        {"length": length, "skipped": offset, "part": part}
        for length, parts in splits.items()
        for offset, part in zip(accumulate(parts, initial=0), parts)
    ]
    parts = pieces.sparkSession.createDataFrame(pa.Table.from_pylist(rows))
    return pieces.join(F.broadcast(parts), "length").selectExpr(
        "doc_id", "ids", "start + skipped AS start", "part AS length", "doc_tokens"
    )


def _assign_to_sequences(
    pieces: DataFrame, patterns: Iterator[PackingPattern]
) -> DataFrame:
    run_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("run")
    ) - F.col("count")
    runs = pieces.groupBy("length", "run").count().withColumn("earlier", run_offset)
    run_window = Window.partitionBy("length", "run").orderBy("doc_id", "start")
    slots = pieces.sparkSession.createDataFrame(_build_slot_table(patterns))
    return (
        pieces.join(runs, ["length", "run"])
        .withColumn("number", F.col("earlier") + F.row_number().over(run_window) - 1)
        .join(F.broadcast(slots), "length")
        .withColumn("nth", F.col("number") - F.col("first_number"))
        .filter("nth >= 0 AND nth < per_sequence * times")
        .selectExpr(
            *("doc_id", "start", "length", "ids", "doc_tokens"),
            "first_sequence + nth div per_sequence AS sequence_id",
            "first_offset + nth % per_sequence * length AS offset",
        )
    )


def build_sequences(
    pieces: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate each sequence's ``ids``, padding to ``window`` unless its length is a power of 2.

    Returns:
        ``sequence_id``, ``n_tokens`` (excluding padding), the packed ``ids``, and the start
        ``offsets`` of the pieces, for masking attention between documents.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            ids, (padded_length * ID_BYTES).cast("int"), F.lit(pack_ids([pad_id]))
        ).alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def plan_splits(
    histogram: Mapping[int, int], window: int, max_padding_ratio: float
) -> dict[int, list[int]]:
    """Map each piece length to the part lengths it should be split into to limit padding.

    Lengths in underfilled patterns have their largest power of two split off, since powers of two
    pack well into any window.
    """
    num_tokens = sum(length * count for length, count in histogram.items())
    splits = {length: [length] for length in histogram}
    while True:
        counts = Counter()
        for length, parts in splits.items():
            for part in parts:
                counts[part] += histogram[length]
        patterns = list(plan_patterns(counts, window))
        lengths_to_split = {
            length
            for lengths, _ in patterns
            if sum(lengths) * (1 + max_padding_ratio) < window
            for length in lengths
            if length.bit_count() > 1
        }
        num_sequences = sum(repeats for _, repeats in patterns)
        if not lengths_to_split or num_sequences <= ceil(
            num_tokens * (1 + max_padding_ratio) / window
        ):
            return splits
        for parts in splits.values():
            if parts[-1] in lengths_to_split:
                power_of_two = 1 << parts[-1].bit_length() - 1
                parts[-1:] = power_of_two, parts[-1] - power_of_two


def plan_patterns(
    histogram: Mapping[int, int], window: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns that together cover a histogram of piece lengths.

    Each pattern starts with the longest remaining piece and repeats as often as the counts allow.
    This at least halves the count of one length, so the number of patterns scales with the window
    size rather than the number of pieces.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        selected = solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, window - longest
        )
        selected[longest] += 1
        repeats = min(remaining[length] // count for length, count in selected.items())
        for length, count in selected.items():
            remaining[length] -= repeats * count
            if not remaining[length]:
                del remaining[length]
        yield PackingPattern(sorted(selected.elements(), reverse=True), repeats)


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the piece counts per length that best fill ``capacity``, preferring earlier lengths.

    Bit ``s`` of ``sums`` is set if a subset of the pieces seen so far sums to ``s``. Pieces of each
    length are added in groups of 1, 2, 4 and so on (binary splitting), which can form any count.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        count = min(count, capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            steps.append((length, group_size, sums))
            sums |= (sums << group_size * length) & capacity_mask
            count = count - group_size
            group_size = 2 * group_size
        if sums >> capacity:
            break

    selected, total = Counter(), sums.bit_length() - 1
    for length, group_size, prev_sums in reversed(steps):
        if not prev_sums >> total & 1:
            selected[length] += group_size
            total -= group_size * length
    return selected


def _build_slot_table(patterns: Iterator[PackingPattern]) -> pa.Table:
    """Map piece number ranges to sequence positions, with one row per pattern and length."""
    columns = (
        "length",
        "first_number",
        "per_sequence",
        "times",
        "first_sequence",
        "first_offset",
    )
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for lengths, repeats in patterns:
        offset = 0
        for length, count in Counter(lengths).items():
            slot = length, assigned_counts[length], count, repeats, sequence_id, offset
            rows.append(dict(zip(columns, slot)))
            assigned_counts[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    return pa.Table.from_pylist(rows, pa.schema(dict.fromkeys(columns, pa.int64())))
