"""Tokenisation with a ``tokenizers`` file, using a cache to avoid re-encoding repeated words."""

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import batched, filterfalse, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from unspent.llm.tasks import map_column, null_to_empty
from unspent.llm.token_ids import ID_BYTES, pack_ids

# The cache is an Arrow table, which uses a fifth of the memory per word that a dict would.
_CACHE_SCHEMA = pa.schema({"part": pa.string(), "ids": pa.binary()})
_CACHE_BYTES = 28 << 20
_WORDS_PER_CALL = 2048
_WORDS_PER_TEXT = 64
_TRAILING_PUNCTUATION = '!"#$%&)*,.:;?'
# Matches trailing punctuation after a Latin-1 letter, which no normalisation can alter.
_TRAILING_PUNCTUATION_PATTERN = f"([A-Za-zÀ-ÖØ-öø-ÿ])([{_TRAILING_PUNCTUATION}]+)$"
_PROBE_TEXT = " One  two,\nthree\t4\x0b5\x0c6\r\n" + " ".join(
    f"a{mark}" for mark in _TRAILING_PUNCTUATION
)


def token_ids(text: Column | str, tokenizer_file: str, end_id: int) -> Column:
    """Encode a text as packed token ids, without adding special tokens, and append ``end_id``.

    Null is treated as empty, and so produces only ``end_id``.
    """
    definition = SparkSession.active().sparkContext.broadcast(
        Path(tokenizer_file).read_bytes()
    )

    def make_batch_fn() -> Callable[[pa.Array], pa.Array]:
        encoder = _get_worker_cache(definition.value)
        suffix = pack_ids([end_id])
        return lambda texts: pa.array(
            [ids + suffix for ids in encoder.encode(texts)], pa.binary()
        )

    return map_column(null_to_empty(text), make_batch_fn, "binary")


class WordCache:
    """Caching word-level encoder that falls back to whole texts if a probe text's ids differ.

    Word-level encoding gives the same ids for tokenizers that drop whitespace, split letters from
    punctuation, and mark end-of-word tokens.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._known = _CACHE_SCHEMA.empty_table()
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
        self._by_words = self._encode_words(pa.array([_PROBE_TEXT])) == [
            self._encode_whole(_PROBE_TEXT)
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text."""
        if self._by_words:
            return self._encode_words(texts)
        return [self._encode_whole(text) for text in texts.to_pylist()]

    def _encode_whole(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_words(self, texts: pa.Array) -> list[bytes]:
        def split_punctuation_and_encode(words: pa.Array) -> pa.Array:
            separated = pc.replace_substring_regex(
                words, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2"
            )
            return _encode_distinct_words(separated, self._look_up)

        return _encode_distinct_words(texts, split_punctuation_and_encode).to_pylist()

    def _look_up(self, distinct_parts: pa.Array) -> pa.Array:
        hits = self._known.filter(pc.is_in(self._known["part"], distinct_parts))
        misses = distinct_parts.filter(
            pc.invert(pc.is_in(distinct_parts, hits["part"]))
        )
        ids = self._learn(misses.to_numpy(zero_copy_only=False).tolist())
        new_entries = pa.table([list(ids), list(ids.values())], schema=_CACHE_SCHEMA)

        if ids:
            self._known = pa.concat_tables([self._known, new_entries])
        while self._known.nbytes > _CACHE_BYTES:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._known = self._known.slice(
                0, len(self._known) * 2 // 3
            ).combine_chunks()
        entries = pa.concat_tables([hits, new_entries])
        return (
            entries["ids"]
            .take(pc.index_in(distinct_parts, entries["part"]))
            .combine_chunks()
        )

    def _learn(self, parts: list[str]) -> dict[str, bytes]:
        """Encode alphabetic parts in batches, which halves their cost, and the rest one by one."""
        ids_by_part, remaining = {}, list(filterfalse(str.isalpha, parts))
        for words in batched(filter(str.isalpha, parts), _WORDS_PER_CALL):
            texts = [" ".join(group) for group in batched(words, _WORDS_PER_TEXT)]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            packed = b"".join(pack_ids(encoding.ids) for encoding in encodings)
            ends = (
                1 + np.flatnonzero(self._ends_word[np.frombuffer(packed, "<u4")])
            ) * ID_BYTES
            if len(ends) == len(words):
                ids = [
                    packed[start:end] for start, end in pairwise([0, *ends.tolist()])
                ]
                ids_by_part.update(zip(words, ids))
            else:
                remaining += words
        return ids_by_part | {part: self._encode_whole(part) for part in remaining}


@lru_cache(maxsize=1)
def _get_worker_cache(definition: bytes) -> WordCache:
    """Return the cache shared by successive tasks on this Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark allocates one core per task.
    return WordCache(Tokenizer.from_buffer(definition))


def _encode_distinct_words(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Split texts on whitespace, encode each distinct word once, and concatenate ids per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values.dictionary_encode()
    ids = encode(words.dictionary).take(words.indices)
    return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")
