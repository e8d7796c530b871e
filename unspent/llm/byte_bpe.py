"""Byte-level BPE as a tree reduction over a monoid.

Encoded byte strings form a monoid: the empty sequence is the identity, and :meth:`Encoder.join`
returns the encoding of two concatenated strings. The halves of a string can therefore be encoded
independently and joined bottom-up, which usually affects only the tokens at the boundary.

Why a join can stop early: a token sequence is the BPE encoding of its bytes if and only if every
adjacent pair is the encoding of its own bytes, because the first merge across a boundary would also
happen for that pair in isolation. Once re-encoding a window leaves its first and last tokens
unchanged, every adjacent pair lies within the window or within one half, and is known to be valid.
"""

import base64
from collections.abc import Callable, Mapping
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession

from unspent.llm.tasks import map_column, null_to_empty
from unspent.llm.token_ids import to_list_array, pack_ids

# The pre-tokenisation pattern that the public rank files expect.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_LEAF_BYTES = 4
_LEAF_TOKENS = 1024
_MAX_CACHED_PIECES = 450_000
_MAX_CACHED_PIECE_BYTES = 48

Tokens = tuple[bytes, ...]


class ByteBpe:
    """Encodes and decodes columns using a broadcast table of merge ranks.

    Nulls are treated as empty strings or empty lists. There are no special tokens.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self._ranks = spark.sparkContext.broadcast(dict(ranks))
        self._pattern = pattern

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Each match of the split pattern is encoded independently."""
        ranks, pattern = self._ranks, self._pattern
        text = null_to_empty(text)
        return map_column(
            text, lambda: _get_worker_encoder(ranks, pattern).encode_all, "array<int>"
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes, skipping out-of-vocabulary ids."""
        ranks = self._ranks
        return map_column(ids, lambda: Decoder(ranks.value).decode, "binary")

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one Python worker, returning a struct of ``ids`` and ``decoded``."""
        ranks, pattern = self._ranks, self._pattern

        def build_batch_fn() -> Callable[[pa.Array], pa.Array]:
            encoder = _get_worker_encoder(ranks, pattern)
            decoder = Decoder(ranks.value)

            def round_trip_batch(texts: pa.Array) -> pa.Array:
                ids = encoder.encode_all(texts)
                return pa.StructArray.from_arrays(
                    [ids, decoder.decode(ids)], ["ids", "decoded"]
                )

            return round_trip_batch

        return map_column(
            null_to_empty(text), build_batch_fn, "struct<ids:array<int>,decoded:binary>"
        )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a base64 token and its rank, which is also its id."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class _BoundedCache(dict):
    """Caches a function's results for short keys.

    When full, it evicts the newest entries, since frequent keys tend to appear early.
    """

    def __init__(self, function: Callable, size: int) -> None:
        self._function, self._size = function, size

    def __missing__(self, key: str | bytes) -> object:
        value = self._function(key)
        if len(key) <= _MAX_CACHED_PIECE_BYTES:
            if len(self) >= self._size:
                for _ in range(self._size // 3):
                    self.popitem()
            self[key] = value
        return value


class Encoder:
    """Encodes text, caching the results for pre-tokenised pieces, halves and boundary windows."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._ranks = ranks
        self._split = regex.compile(pattern).findall
        self._pieces = _BoundedCache(self._encode_piece, _MAX_CACHED_PIECES)
        self._halves = _BoundedCache(self.reduce, _MAX_CACHED_PIECES // 2)
        self._windows = _BoundedCache(self._merge, _MAX_CACHED_PIECES // 2)

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text in a batch."""
        return to_list_array([self.encode(text) for text in texts.to_pylist()])

    def encode(self, text: str) -> bytes:
        """Return the token ids of a text, packed as bytes."""
        return b"".join(
            map(self._pieces.__getitem__, self._split(text, concurrent=False))
        )

    def reduce(self, data: bytes) -> Tokens:
        """Tokenise a byte string by recursively encoding and joining its halves."""
        if len(data) <= _LEAF_BYTES:
            return self._merge(data)
        middle = len(data) // 2
        if len(data) > _MAX_CACHED_PIECE_BYTES:
            # Split at a power of two so that long runs of one byte are split on token boundaries.
            middle = 1 << (len(data) - 1).bit_length() - 1
        return self.join(self._halves[data[:middle]], self._halves[data[middle:]])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Concatenate two token sequences, re-encoding the tokens around the boundary."""
        if not left or not right:
            return left or right
        start, end = len(left) - 1, 1
        while True:
            window = self._windows[b"".join(left[start:] + right[:end])]
            left_stable = start == 0 or window[0] == left[start]
            right_stable = end == len(right) or window[-1] == right[end - 1]
            if left_stable and right_stable:
                return left[:start] + window + right[end:]
            if not left_stable:
                start = max(0, 2 * start - len(left))
            if not right_stable:
                end = min(len(right), 2 * end)

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        tokens = (data,) if data in self._ranks else self.reduce(data)
        return pack_ids([self._ranks[token] for token in tokens])

    def _merge(self, data: bytes) -> Tokens:
        """Apply standard BPE to a leaf or window: merge the lowest rank first, leftmost on ties."""
        # A token spans ``start`` to ``ends[start]``, which is 0 once merged into its predecessor.
        size = len(data)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := ends[start]) < size:
                if (rank := self._ranks.get(data[start : ends[middle]])) is not None:
                    heappush(heap, (rank, start, middle, ends[middle]))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, middle, end = heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return tuple([data[start:end] for start, end in enumerate(ends) if end])


@lru_cache(maxsize=1)
def _get_worker_encoder(ranks: Broadcast, pattern: str) -> Encoder:
    """Return a cached encoder that is reused across the tasks of a Python worker."""
    return Encoder(ranks.value, pattern)


class Decoder:
    """Per-task decoder that looks up tokens in bulk and concatenates them by tree reduction."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        token_by_id = {rank: token for token, rank in ranks.items()}
        self._unknown = max(token_by_id) + 1
        vocabulary = [token_by_id.get(rank, b"") for rank in range(self._unknown + 1)]
        self._vocabulary = pa.array(vocabulary, pa.large_binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < self._unknown)
        _, offsets, data = self._vocabulary.take(
            np.where(in_vocab, ids, self._unknown)
        ).buffers()
        offsets, data = np.frombuffer(offsets, np.int64), data.to_pybytes()

        def concatenate(start: int, end: int) -> bytes:
            if end - start <= _LEAF_TOKENS:
                return data[offsets[start] : offsets[end]]
            middle = (start + end) // 2
            return concatenate(start, middle) + concatenate(middle, end)

        bounds = id_lists.offsets.to_numpy()
        return pa.array(
            [concatenate(*span) for span in pairwise(bounds - bounds[0])], pa.binary()
        )
