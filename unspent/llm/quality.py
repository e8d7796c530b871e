"""Document quality scoring with a line-level conditional random field (CRF).

Each non-blank line is classified as good or bad from its own surface features and those of its
neighbours. A document's score is the mean probability of "good", weighted by line length, which is
the expected fraction of good text. The text is the only input.
"""

import string
from dataclasses import dataclass
from math import log2, sqrt
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unspent.llm.crf import FEATURE_LEVELS, Chains, Crf
from unspent.llm.tasks import map_column, null_to_empty

THRESHOLD = 0.3

_NUM_FEATURES = 11
_TRAINING_CHAIN_LINES = 64
_REGULARISATION_STRENGTH = 0.05

_SENTENCE_PUNCTUATION = ".,;:!?'\"()-"
_CHAR_CLASSES = {
    **dict.fromkeys(string.punctuation, "#"),
    **dict.fromkeys(_SENTENCE_PUNCTUATION, "."),
    **dict.fromkeys(string.ascii_uppercase, "A"),
    **dict.fromkeys(string.digits, "0"),
}
_BYTE_CLASS_TABLE = bytes(ord(_CHAR_CLASSES.get(chr(byte), "a")) for byte in range(256))


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier with a few hundred parameters, serialised with the tasks that use it."""

    crf: Crf

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, sample_size: int = 10_000
    ) -> "QualityModel":
        """Train a model on labelled documents.

        Each line inherits its document's label, except that lines classified as good in isolation
        are labelled good even in a bad document. Otherwise the CRF would learn that labels never
        change within a document, and one outlier line could mark the whole document as bad.

        Labels other than 0 and 1 are ignored, and a document with both is treated as 0. With no
        labels, every line gets probability 0.5.

        Args:
            docs: DataFrame with ``doc_id`` and ``text`` columns.
            labels: DataFrame with ``doc_id`` and ``quality`` columns.
            sample_size: Maximum number of training documents, and of 64-line chains taken from
                them. Both are sampled by a hash of the ids.
        """
        sampled_labels = (
            labels.filter(F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("quality").alias("quality"))
            .join(docs.select("doc_id"), "doc_id", "left_semi")
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(sample_size)
        )
        features_df = (
            docs.select("doc_id", null_to_empty("text").cast("binary").alias("text"))
            .join(F.broadcast(sampled_labels), "doc_id")
            .withColumn(
                "levels",
                map_column(
                    F.col("text"), lambda: _build_training_chains, "array<binary>"
                ),
            )
            .select(
                "doc_id",
                "quality",
                F.posexplode_outer("levels").alias("stretch", "levels"),
            )
        )
        shuffled_df = features_df.orderBy(F.xxhash64("doc_id", "stretch"), "levels")
        sample = shuffled_df.limit(sample_size).collect()

        chains = [row.levels or b"" for row in sample]
        lengths = np.array(
            [len(levels) // _NUM_FEATURES for levels in chains], np.int64
        )
        levels = np.frombuffer(b"".join(chains), np.uint8).reshape(-1, _NUM_FEATURES)
        line_labels = np.repeat([float(row.quality) for row in sample], lengths)
        single_line_chains = Chains(levels, np.ones(len(levels), np.int64))
        line_labels[
            Crf.fit(single_line_chains, line_labels).marginals(single_line_chains) > 0.5
        ] = 1
        return cls(
            Crf.fit(Chains(levels, lengths), line_labels, _REGULARISATION_STRENGTH)
        )

    def score(self, text: Column | str) -> Column:
        """Return the expected fraction of good text, from 0 to 1. Null and blank texts score 0."""

        def score_batch(texts: pa.Array) -> pa.Array:
            lines = _Lines(texts)
            text_idx = np.repeat(np.arange(len(texts)), lines.per_text)
            good_bytes = np.bincount(
                text_idx, lines.sizes * self._marginals(lines), len(texts)
            )
            return pa.array(
                good_bytes / np.bincount(text_idx, lines.sizes, len(texts)).clip(1)
            )

        return map_column(
            null_to_empty(text).cast("binary"), lambda: score_batch, "double"
        )

    def line_scores(self, text: Column | str) -> Column:
        """Return the probability that each non-blank line is good, in line order."""

        def score_batch(texts: pa.Array) -> pa.Array:
            lines = _Lines(texts)
            offsets = np.cumsum([0, *lines.per_text], dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, self._marginals(lines))

        return map_column(
            null_to_empty(text).cast("binary"), lambda: score_batch, "array<double>"
        )

    def _marginals(self, lines: "_Lines") -> np.ndarray:
        return self.crf.marginals(Chains(lines.levels, lines.per_text))


def is_held_out() -> Column:
    """Return a predicate selecting the 20% of documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


class _Lines:
    """Line counts, line sizes and quantised line features for a batch of UTF-8 texts."""

    def __init__(self, texts: pa.Array) -> None:
        line_counts, sizes, features = [], [], []
        for text in texts.to_pylist():
            lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
            seen = set()
            for line in lines:
                features.append(_extract_line_features(line, repeated=line in seen))
                seen.add(line)
            line_counts.append(len(lines))
            sizes += map(len, lines)
        self.per_text = np.array(line_counts, np.int64)
        self.sizes = np.array(sizes, np.int64)
        scaled = np.reshape(features, (-1, _NUM_FEATURES)) * FEATURE_LEVELS
        self.levels = scaled.clip(0, FEATURE_LEVELS - 1).astype(np.uint8)


def _extract_line_features(line: bytes, repeated: bool) -> tuple[float, ...]:
    """Return a line's surface features, each scaled to roughly 0 to 1."""
    words = line.split()
    classes = line.translate(_BYTE_CLASS_TABLE)
    return (
        log2(len(line)) / 12,
        *(sqrt(classes.count(char_class) / len(line)) for char_class in b"A0.#"),
        len(line) / len(words) / 18,
        1 - len(set(words)) / len(words),
        sqrt(sum(map(eq, words, words[1:])) / len(words)),
        not line.endswith((b".", b"?", b"!", b'"')),
        line[:1].islower(),
        repeated,
    )


def _build_training_chains(texts: pa.Array) -> pa.Array:
    """Split each text's quantised line features into chains short enough for training."""
    lines = _Lines(texts)
    max_lines = _TRAINING_CHAIN_LINES
    chains = [
        [
            levels[start : start + max_lines].tobytes()
            for start in range(0, len(levels), max_lines)
        ]
        for levels in np.split(lines.levels, np.cumsum(lines.per_text)[:-1])
    ]
    return pa.array(chains, pa.list_(pa.binary()))
