"""Tests for byte-level BPE, using tiktoken as the reference."""

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, digest, prose, read_rows
from tests.support import collect_sorted_rows
from unspent.llm import queries
from unspent.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, Encoder, read_ranks
from unspent.llm.token_ids import tokenizer_path, unpack_ids

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoders() -> tuple[Encoder, tiktoken.Encoding]:
    ranks = read_ranks(tokenizer_path(queries.RANK_FILE))
    return Encoder(ranks), make_tiktoken_encoding(ranks)


def test_encoded_documents_match_tiktoken_and_round_trip(
    spark, sample_dir, folder_of, encoders
):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        prose(1, 100_000),
        prose(2, 3000).replace(" ", "").replace(".", ""),
    ]
    rows = [
        *read_rows(sample_dir, "documents", "doc_id", "text"),
        *enumerate(edge_cases, start=-50),
    ]
    rows += rows[:2]
    expected = []
    for doc_id, text in rows:
        ids = encoders[1].encode_ordinary(text or "")
        expected.append(
            (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(text or ""))
        )

    assert collect_sorted_rows(
        queries.bpe_round_trip(spark, folder_of(documents=rows))
    ) == sorted(expected)


@settings(deadline=None, database=None, max_examples=300)
@given(
    text=st.text(
        st.characters(exclude_categories=["Cs", "Cn"]) | st.sampled_from(" \n'se1")
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(encoders, text):
    encoder, reference = encoders

    assert unpack_ids(encoder.encode(text)) == reference.encode_ordinary(text)


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.text("ab", min_size=2, max_size=7), unique=True),
    st.text("ab", max_size=200),
)
def test_encoding_matches_tiktoken_for_any_merge_order(tokens, text):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, start=256)
    }

    assert unpack_ids(Encoder(ranks).encode(text)) == make_tiktoken_encoding(
        ranks
    ).encode_ordinary(text)


@pytest.mark.parametrize("unit", ["a", "=", " ", "0", "ha ", "xyz", "é"])
def test_encoding_matches_tiktoken_for_long_runs(encoders, unit):
    encoder, reference = encoders
    text = " " + unit * 50_001

    assert unpack_ids(encoder.encode(text)) == reference.encode_ordinary(text)


def test_boundary_merge_can_cascade_through_entire_right_half():
    letters = b"abcdefghijklmnopq"
    encoder = Encoder(
        SINGLE_BYTE_RANKS | {letters[i : i + 2]: 256 + i for i in range(16)}
    )

    assert encoder.reduce(letters[1:])[-1] == b"pq"
    assert encoder.join((b"a",), encoder.reduce(letters[1:]))[-2:] == (b"op", b"q")


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = spark.sql(
        "VALUES (array(104, NULL, -1, 999, 105)), (array()), (NULL)"
    ).coalesce(1)

    decoded = ids_df.select(ByteBpe(spark, SINGLE_BYTE_RANKS).decode(F.col("col1")))

    assert collect_sorted_rows(decoded) == [(b"",), (b"",), (b"hi",)]
