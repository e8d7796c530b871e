"""Tests for exact deduplication."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, run_sql
from tests.support import assert_same_rows, collect_sorted_rows
from unspent.llm import queries, sql
from unspent.llm.exact_dedup import find_exact_duplicates, prune_unique_candidates

LONG_TEXT = "x" * 300_000


def test_sample_matches_reference_sql(spark, sample_dir):
    actual = queries.exact_duplicates(spark, sample_dir).collect()

    assert_same_rows(actual, run_sql(sample_dir, sql.EXACT_DUPLICATES))
    assert not all(row.kept for row in actual)


@pytest.mark.parametrize("bitmap_words", [1, 1 << 20])
def test_distinguishes_texts_with_same_length_or_prefix(
    frame_of, folder_of, bitmap_words
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "b",
        "A",
        "a ",
        "é",
        "é",
        *(LONG_TEXT + suffix for suffix in "aab"),
    ]
    rows = list(enumerate(texts, start=-5))

    result_df = find_exact_duplicates(
        frame_of(documents=rows), bitmap_words=bitmap_words
    )

    expected = run_sql(folder_of(documents=rows), sql.EXACT_DUPLICATES)
    assert_same_rows(result_df.collect(), [row[:4] for row in expected])


def test_handles_duplicate_rows_and_null_ids(frame_of):
    docs = frame_of(documents=[(1, "a"), (1, "a"), (None, "a"), (None, "bb")])

    assert collect_sorted_rows(find_exact_duplicates(docs)) == [
        (None, None, 1, True),
        (None, 1, 3, False),
        (1, 1, 3, True),
        (1, 1, 3, True),
    ]


def test_unique_rows_do_not_saturate_bitmap(spark):
    df = spark.range(6400).union(spark.range(5, 6)).withColumn("survives", F.lit(True))

    candidates = prune_unique_candidates(df, F.col("id"), bitmap_words=1).filter(
        "survives"
    )

    assert collect_sorted_rows(candidates, "id") == [
        (5,),
        *((n,) for n in range(5, 6400, 64)),
    ]
