"""Per-shard Burrows-Wheeler transforms (BWTs), merged by iterative interleave refinement.

Each shard's suffixes are sorted once, independently. The merge uses only the BWTs and never
compares suffixes. It maintains an *interleave* of the shards' rows that is sorted by their first
``h`` bytes. Stably sorting those rows by their preceding bytes and applying each shard's
last-to-first (LF) mapping extends the order to a longer prefix. The pass in which a block boundary
appears between two rows gives their longest common prefix (LCP) length. Only blocks that have just
split can cause further splits, so later passes touch few rows.

This follows Holt and McMillan (2014), with the LCP computation of Egidi and Manzini (2017).
"""

from collections.abc import Sequence
from math import gcd
from typing import NamedTuple

import numpy as np

SHARD_BYTES = 1 << 16

_INDEX_BITS = 21
_FIRST_SORT_BYTES = 5
_MAX_BYTES_PER_PASS = 4
_LOW_32_BITS_MASK = (1 << 32) - 1


class Shard(NamedTuple):
    """The start offset and preceding byte of each rotation of a text, in sorted order."""

    starts: np.ndarray
    transform: np.ndarray


def transform(text: np.ndarray, depth: int) -> Shard:
    """Sort the rotations of a text by their first ``depth`` bytes using prefix doubling."""
    if len(text) >> _INDEX_BITS:
        raise ValueError(f"a shard must have fewer than {1 << _INDEX_BITS} bytes")
    indexes = np.arange(len(text))
    keys = np.zeros(len(text), np.int64)
    sorted_bytes = min(depth, _FIRST_SORT_BYTES)
    for offset in range(sorted_bytes):
        keys = keys << 8 | np.roll(text, -offset)
    while True:
        keys = np.sort(keys << _INDEX_BITS | indexes)
        starts = keys & (1 << _INDEX_BITS) - 1
        keys = keys >> _INDEX_BITS
        key_changed = keys[1:] != keys[:-1]
        if sorted_bytes >= depth or key_changed.all():
            return Shard(starts, text[starts - 1])
        ranks = np.zeros(len(text), np.int64)
        ranks[starts[1:]] = np.cumsum(key_changed)
        keys = ranks << _INDEX_BITS | np.roll(ranks, -sorted_bytes)
        sorted_bytes *= 2


def merge(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs so that they are sorted by their first ``depth`` bytes.

    Returns:
        The row indexes in merged order, numbered consecutively across shards, and each row's LCP
        length with the previous row, capped at ``depth`` and rounded down to a multiple of the
        bytes processed per pass.
    """
    stride = gcd(depth, _MAX_BYTES_PER_PASS)
    preceding_keys, lf_mapping = _apply_lf_mapping(transforms, stride)
    interleave = np.arange(len(preceding_keys))
    position_by_row = interleave.astype(np.int32)
    lcp = np.full(len(preceding_keys), depth, np.int32)

    # Track the rows of the blocks that split in the previous pass, and each row's sub-block.
    rows = interleave
    subblock_ids = np.zeros(len(preceding_keys), np.int32)
    for matched_bytes in range(0, depth, stride):
        keys = np.sort(preceding_keys[rows] | np.arange(len(rows)))
        order = keys & _LOW_32_BITS_MASK
        rows = lf_mapping[rows[order]]
        subblock_ids = subblock_ids[order]
        positions = np.sort(position_by_row[rows]).astype(np.int64)
        interleave[positions], position_by_row[rows] = rows, positions

        was_boundary = lcp[positions] < depth
        was_boundary[:1] = matched_bytes > 0
        is_boundary = _mark_run_starts(keys >> 32) | _mark_run_starts(subblock_ids)
        new_boundaries = np.flatnonzero(is_boundary & ~was_boundary)
        if not len(new_boundaries):
            break
        lcp[positions[new_boundaries]] = matched_bytes

        block_ids = np.cumsum(was_boundary)
        has_split = np.zeros(block_ids[-1] + 1, bool)
        has_split[block_ids[new_boundaries]] = True
        active = np.flatnonzero(has_split[block_ids])
        rows = rows[active]
        subblock_ids = np.cumsum(is_boundary[active], dtype=np.int32)
    return interleave, lcp


def _apply_lf_mapping(
    transforms: Sequence[np.ndarray], steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the LF mapping ``steps`` times to every row.

    Returns:
        Each row's preceding bytes, packed into the high 32 bits of a sort key, and the index of
        the row that starts with those bytes.
    """
    all_keys, all_rows, offset = [], [], 0
    for last_column in transforms:
        last_to_first = np.empty(len(last_column), np.int64)
        last_to_first[np.argsort(last_column, kind="stable")] = rows = np.arange(
            len(last_column)
        )
        preceding_bytes = np.zeros(len(last_column), np.int64)
        for step in range(steps):
            preceding_bytes |= last_column[rows].astype(np.int64) << 8 * step
            rows = last_to_first[rows]
        all_keys.append(preceding_bytes - (1 << 31) << 32)
        all_rows.append(rows + offset)
        offset += len(last_column)
    return np.concatenate(all_keys), np.concatenate(all_rows)


def classify_windows(
    text: np.ndarray, ends: np.ndarray, length: int, shard_bytes: int = SHARD_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Classify each window of ``length`` bytes as a duplicate or a first occurrence.

    ``text`` holds concatenated passages and ``ends`` holds their end offsets. Windows never span
    passages, and shards are split at passage boundaries.

    Returns:
        Two boolean masks over window start offsets: duplicates and first occurrences.
    """
    shard_ends = ends[np.diff(ends // shard_bytes, append=-1) != 0]
    shard_starts = np.append(0, shard_ends[:-1])
    shards = [
        transform(text[start:end], length)
        for start, end in zip(shard_starts, shard_ends)
    ]
    interleave, lcp = merge([shard.transform for shard in shards], length)

    starts = np.concatenate(
        [shard.starts + offset for shard, offset in zip(shards, shard_starts)]
    )
    in_bounds = np.arange(len(text)) + length <= np.repeat(
        ends, np.diff(ends, prepend=0)
    )
    starts = starts[interleave]
    interval_ids = np.cumsum(lcp < length)
    valid_rows = np.flatnonzero(in_bounds[starts])
    first_starts = np.minimum.reduceat(
        starts[valid_rows], np.flatnonzero(_mark_run_starts(interval_ids[valid_rows]))
    )
    is_first = np.zeros(len(text), bool)
    is_first[first_starts] = True
    return in_bounds & ~is_first, is_first


def _mark_run_starts(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
