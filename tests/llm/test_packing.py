"""Tests for sequence packing: correct token ids, each placed exactly once, with little padding."""

import zlib
from collections import Counter
from itertools import accumulate, groupby, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, prose, read_rows
from tests.support import collect_sorted_rows
from unspent.llm import packing, queries
from unspent.llm.token_ids import pack_ids, tokenizer_path, unpack_ids
from unspent.llm.tokenising import WordCache

HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 6), max_size=4)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))


@pytest.fixture(scope="module", params=[queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def cached(request) -> tuple[WordCache, Tokenizer]:
    tokenizer = Tokenizer.from_file(tokenizer_path(request.param))
    return WordCache(tokenizer), tokenizer


@settings(deadline=None, database=None, max_examples=300)
@given(
    text=st.text(
        st.characters(exclude_categories=["Cs"]) | st.sampled_from(" .,!'saİ́")
    )
)
def test_word_cache_matches_tokenizer(cached, text):
    cache, tokenizer = cached

    (ids,) = cache.encode(pa.array([text]))

    assert unpack_ids(ids) == tokenizer.encode(text, add_special_tokens=False).ids


@settings(deadline=None, database=None)
@given(HISTOGRAMS, st.integers(0, 60))
def test_subset_sum_solution_is_optimal(available, capacity):
    choices = product(
        *(range(0, (n + 1) * length, length) for length, n in available.items())
    )

    used = packing.solve_subset_sum(available, capacity)

    assert used <= Counter(available)
    assert sum(used.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )


def test_pattern_count_stays_bounded_for_billions_of_chunks():
    histogram = {length: 10**9 // length + length for length in range(1, 513)}

    patterns = list(packing.plan_patterns(histogram, 512))
    used = Counter()

    for lengths, repeat_count in patterns:
        assert sum(lengths) <= 512
        used.update(
            {length: count * repeat_count for length, count in Counter(lengths).items()}
        )
    assert used == histogram and len(patterns) < 3 * 512


def test_each_token_is_packed_once_and_sequences_are_nearly_full(
    spark, sample_dir, folder_of, tokenizer
):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        *("a " * n_words for n_words in (2046, 2047, 2048)),
        prose(1, 30_000),
    ]
    rows = [
        *read_rows(sample_dir, "documents", "doc_id", "text"),
        *enumerate(edge_cases, start=-50),
    ]
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            expected.append(
                (doc_id, start, len(chunk), zlib.crc32(pack_ids(chunk)), len(ids))
            )

    packed_df = queries.packed_pieces(spark, folder_of(documents=rows))

    actual = packed_df.sort("sequence_id", "offset").collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)
    sequences = [
        list(group) for _, group in groupby(actual, lambda row: row.sequence_id)
    ]
    for chunks in sequences:
        *offsets, size = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets and size <= 2048
    assert actual[-1].sequence_id == len(sequences) - 1
    assert sum(row.length for row in actual) > 0.995 * 2048 * len(sequences)


def test_builds_padded_sequences_with_duplicate_rows_and_null_ids(frame_of, tokenizer):
    docs = frame_of(
        documents=[(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "a " * 6)]
    )
    abc_ids = tokenizer.encode("a b c").ids
    a_ids = tokenizer.encode("a").ids
    chunks = packing.pack(queries.tokenise(docs), window=8)

    sequences = packing.build_sequences(chunks, window=8, pad_id=9)

    assert [
        (n, unpack_ids(ids), offsets)
        for _, n, ids, offsets in collect_sorted_rows(sequences)
    ] == [
        (7, [*a_ids * 6, 1, 9], [0]),
        (8, [*abc_ids, 1, *abc_ids, 1], [0, 4]),
        (4, [*abc_ids, 1], [0]),
    ]


def test_documents_just_over_half_window_are_split_instead_of_padded(spark):
    documents = {doc_id: list(range(doc_id, doc_id + 1100)) for doc_id in range(100)}
    table = pa.table(
        {"doc_id": list(documents), "ids": [*map(pack_ids, documents.values())]}
    )

    chunks = (
        packing.pack(spark.createDataFrame(table)).sort("doc_id", "start").collect()
    )

    for doc_id, doc_chunks in groupby(chunks, lambda chunk: chunk.doc_id):
        assert unpack_ids(b"".join(chunk.ids for chunk in doc_chunks)) == documents.pop(
            doc_id
        )
    positions = {(c.sequence_id, c.offset + n) for c in chunks for n in range(c.length)}
    assert not documents and len(positions) == 110_000
    assert max(positions)[0] < 55 and max(offset for _, offset in positions) < 2048
