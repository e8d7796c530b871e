"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

Each stage considers only the duplicate candidates left by the previous stage, and only the last one
hashes the full text. Text is never shuffled: candidate groups are passed to the next scan as a
bitmap of bounded size. Only built-in Spark functions are used.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unspent.llm.groups import join_group_columns
from unspent.llm.tasks import null_to_empty
from unspent.sources.scratch import materialise


def find_exact_duplicates(
    docs: DataFrame,
    *,
    carry: Mapping[str, Column] | None = None,
    prefix_chars: int = 256,
    bitmap_words: int = 1 << 20,
) -> DataFrame:
    """Group identical texts and mark the document with the largest ``doc_id`` in each as kept.

    Texts are compared without normalisation, and null is treated as empty. Each input row produces
    one output row and counts towards ``group_size``; rows with the same id and text get the same
    result. A row with a null id is kept only if no row with a non-null id has the same text.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        carry: Extra columns computed from ``docs`` and passed through to avoid a later join.
        prefix_chars: Number of leading characters hashed in the second stage.
        bitmap_words: Maximum number of 64-bit words broadcast per stage. A value too small for the
            corpus is slower, because more texts are hashed, but never changes the result.

    Returns:
        ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns.
    """
    length = F.octet_length("text")
    prefix_hash = F.xxhash64(length, F.substring("text", 1, prefix_chars))

    extra_cols = [column.alias(name) for name, column in (carry or {}).items()]
    df = docs.select(
        F.struct("doc_id", *extra_cols).alias("doc"),
        null_to_empty("text").alias("text"),
        F.lit(True).alias("survives"),
    )
    df = prune_unique_candidates(df, length, bitmap_words)
    df = prune_unique_candidates(df, prefix_hash, bitmap_words)
    digest = F.when(F.col("survives"), F.unhex(F.sha2("text", 256)))
    hashed_df = materialise(df.select("doc", digest.alias("digest")))
    hashed_df = hashed_df.withColumn("doc_id", F.col("doc.doc_id"))

    candidates = hashed_df.filter(F.col("digest").isNotNull())
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    unique_df = hashed_df.filter(F.col("digest").isNull()).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    unpacked_cols = [F.col("doc")[name].alias(name) for name in carry or {}]
    return (
        join_group_columns(candidates, groups, "digest", "doc_id")
        .unionByName(unique_df)
        .select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), *unpacked_cols
        )
    )


def prune_unique_candidates(df: DataFrame, key: Column, bitmap_words: int) -> DataFrame:
    """Set ``survives`` to false for rows whose integer key is unique among the candidates.

    Only duplicate keys are hashed into the bitmap, so its load depends on the number of duplicate
    groups, not the number of unique rows. Equal keys map to the same slot, so there are no false
    negatives.
    """
    df = df.withColumn("key", F.when(F.col("survives"), key.cast("long")))
    slot = f"pmod(key, {64 * bitmap_words}L)"
    word = F.expr(f"shiftright({slot}, 6)")
    bit = F.expr(f"shiftleft(1L, int({slot} % 64))")

    duplicates = df.filter("survives").groupBy("key").count().filter(F.col("count") > 1)
    bitmap = materialise(
        duplicates.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    )

    joined_df = df.withColumn("word", word).join(F.broadcast(bitmap), "word", "left")
    is_candidate = F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))
    return joined_df.withColumn("survives", is_candidate).drop("key", "word", "bits")
