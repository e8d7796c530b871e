"""Tests for the corpus pipeline and queries on empty tables. Spam and credentials are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import prose
from tests.support import collect_sorted_rows
from unspent.llm import queries
from unspent.sources.scratch import materialise


def test_each_stage_removes_only_its_target_defects(spark, frame_of, folder_of):
    long_text = prose(99, 3000)
    clean_rows = [(n, prose(n, 60 + 20 * n)) for n in range(20)]
    spam_rows = [(n, "BUY!!! " * n) for n in range(20, 40)]
    dirty_rows = [
        (40, None),
        (41, " "),
        (42, clean_rows[0][1]),
        clean_rows[1],
        (43, long_text),
        (44, f"{long_text} More."),
    ]
    secret_and_null_id_rows = [
        (45, f"{prose(45, 90)} password=notarealone {prose(46, 9)}"),
        (None, prose(47, 90)),
    ]
    labels_dir = folder_of(labels=[(n, int(n < 20)) for n in range(40)])
    docs = frame_of(
        documents=[*clean_rows, *spam_rows, *dirty_rows, *secret_and_null_id_rows]
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    removed_ids_by_stage = []

    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialise(stage(spark, docs, labels_dir))
        assert result_df.dtypes == docs.dtypes
        removed_df = docs.select("doc_id").exceptAll(result_df.select("doc_id"))
        removed_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(removed_df)]
        )
        docs = result_df
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, labels_dir)

    assert removed_ids_by_stage == [list(range(20, 42)), [0, 1], [44], []]
    masked = f"{prose(45, 90)} [REDACTED] {prose(46, 9)}"
    assert collect_sorted_rows(docs.filter("doc_id = 45"), "text", "n_chars") == [
        (masked, len(masked))
    ]
    assert collect_sorted_rows(
        chunks.filter("start = 0"), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.page_texts,
        queries.repeated_text,
        queries.bpe_round_trip,
        queries.secret_findings,
        queries.near_embeddings,
    ],
)
def test_empty_tables_return_no_rows(spark, folder_of, query):
    assert (
        query(
            spark, folder_of(documents=[], labels=[], pages=[], embeddings=[])
        ).collect()
        == []
    )
