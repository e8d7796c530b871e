"""Minimisers: keys for the sliding windows of a text, usually shared by adjacent windows.

A window's key is the minimum hash of its fixed-length substrings. It depends only on the window's
bytes, so identical windows have the same key regardless of position.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from unspent.llm.tasks import slice_by_size, get_lengths

_WORD_BYTES = 8
_BYTES_PER_CHUNK = 1 << 16
_BYTES_PER_BATCH = 1 << 20
# Odd 64-bit mixing constants with well-distributed bits, from the golden ratio and SplitMix64.
_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def minimiser_runs(
    texts: DataFrame, window_size: int, ngram_size: int, seed: int = 0
) -> DataFrame:
    """Group the sliding windows of each text into consecutive runs with the same minimiser.

    ``texts`` must have ``doc_id``, ``start`` and a binary ``data`` column.

    Returns:
        ``doc_id`` and ``start``; the run's ``key``, ``first`` window and number of ``windows``; and
        ``recurs``, which is true if the minimiser substring repeats within the run. If it is false,
        all windows in the run are distinct.
    """
    if not _WORD_BYTES <= ngram_size <= window_size:
        raise ValueError(
            f"substrings must have between {_WORD_BYTES} and {window_size} bytes"
        )

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_by_size(
                get_lengths(batch["data"]), _BYTES_PER_BATCH
            ):
                rows = batch[batch_slice]
                chunks = slice_by_size(get_lengths(rows["data"]), _BYTES_PER_CHUNK)
                yield pa.concat_batches(
                    [
                        _compute_runs(rows[chunk], window_size, ngram_size, seed)
                        for chunk in chunks
                    ]
                )

    return texts.select("doc_id", "start", "data").mapInArrow(
        find_runs,
        "doc_id long, start long, key long, first int, windows int, recurs boolean",
    )


def _compute_runs(
    texts: pa.RecordBatch, window_size: int, ngram_size: int, seed: int
) -> pa.RecordBatch:
    sizes = get_lengths(texts["data"])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    window_ends = np.maximum(ends - window_size + 1, ends - sizes)

    data = b"".join([*texts["data"].to_pylist(), bytes(window_size)])
    words = np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=1)
    hashes = _widen_windows(
        _combine_hashes(words, np.uint64(seed)),
        _WORD_BYTES,
        ngram_size,
        _combine_hashes,
    )
    keys = _widen_windows(hashes, 1, window_size - ngram_size + 1, np.minimum)

    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    is_run_start[starts] = is_run_start[window_ends] = True
    run_starts = np.flatnonzero(is_run_start)
    repeat_positions = np.flatnonzero(
        (hashes[window_size - ngram_size :] == keys) & ~is_run_start
    )
    has_repeat = np.zeros(len(run_starts), bool)
    has_repeat[np.searchsorted(run_starts, repeat_positions) - 1] = True

    text_idx = np.searchsorted(starts, run_starts, side="right") - 1
    runs = {
        "doc_id": texts["doc_id"].take(text_idx),
        "start": texts["start"].take(text_idx),
        "key": keys[run_starts].view(np.int64),
        "first": (run_starts - starts[text_idx]).astype(np.int32),
        "windows": np.diff(run_starts, append=len(keys)).astype(np.int32),
        "recurs": has_repeat,
    }
    return pa.record_batch(runs).filter(run_starts < window_ends[text_idx])


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` items by doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * _MULTIPLIERS[0]
    combined += right
    combined ^= combined >> np.uint64(32)
    combined *= _MULTIPLIERS[1]
    return combined
