"""Tests for repeated passage removal, using a brute-force sliding window as the reference."""

import random
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, digest, prose, read_rows
from tests.support import collect_sorted_rows
from unspent.llm import bwt, queries
from unspent.llm.repeated_passages import remove_repeats

SHORT_TEXT = st.lists(st.sampled_from(b"ab\x00\xff"), min_size=1, max_size=40).map(
    bytes
)


def remove_repeats_brute_force(rows: list[tuple], length: int = 100) -> list[tuple]:
    """Return each document's id, size in bytes, removed spans and remaining bytes."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], remaining)
        )
    return results


@settings(deadline=None, database=None)
@given(st.lists(SHORT_TEXT, min_size=1, max_size=6), st.sampled_from([1, 3, 6, 12]))
def test_bwt_merge_sorts_rotations_and_computes_common_prefix_lengths(texts, depth):
    shards = [bwt.transform(np.frombuffer(text, np.uint8), depth) for text in texts]
    rotations = [
        (t * (depth + 1))[start : start + depth]
        for t, s in zip(texts, shards)
        for start in s.starts
    ]
    stride = {1: 1, 3: 1, 6: 2, 12: 4}[depth]

    interleave, lcp = bwt.merge([shard.transform for shard in shards], depth)

    assert [rotations[i] for i in interleave] == sorted(rotations)
    expected_lcp = [
        len(commonprefix(pair)) // stride * stride
        for pair in pairwise(sorted(rotations))
    ]
    assert lcp.tolist() == [0, *expected_lcp]


def test_sample_matches_brute_force(spark, samples):
    input_dir = str(samples / "sf0.001")
    expected = remove_repeats_brute_force(
        read_rows(input_dir, "documents", "doc_id", "text")
    )

    assert collect_sorted_rows(queries.repeated_text(spark, input_dir)) == [
        (doc_id, size, size - len(remaining), len(spans), digest(remaining))
        for doc_id, size, spans, remaining in expected
    ]


@pytest.mark.parametrize(("length", "crowd"), [(100, 128), (100, 1), (21, 5)])
def test_edge_case_repeats_match_brute_force(frame_of, length, crowd):
    passage, long_text = prose(1, 60), prose(2, 8000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"<{size}>{prose(size, 30)[:size]}|{n}"
            for size in (99, 100, 101)
            for n in "12"
        ),
        *(f"{n}{prose(7, 30)[:99]}{n}" for n in range(9)),
        *(f"{prose(n, n)} {passage} {prose(-n - 99, 9)}" for n in range(10, 160)),
        *[passage] * 20,
        *(passage[:60], passage[60:120]),
        *(long_text, long_text[3000:9000] + "é" + long_text[9000:30_000]),
        *("è" + passage + "é", "é" + passage + "è"),
        *("a" * size for size in (99, 100, 101, 5000, 9000)),
    ]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))

    result_df = remove_repeats(frame_of(documents=rows), length, crowd=crowd)

    assert collect_sorted_rows(result_df) == remove_repeats_brute_force(rows, length)


def test_duplicate_rows_count_as_one_document_and_null_id_rows_are_unchanged(frame_of):
    text = prose(1, 40)
    docs = frame_of(documents=[(None, text), (1, text), (1, text), (2, text)])

    actual = collect_sorted_rows(remove_repeats(docs), "doc_id", "kept")

    assert actual == [
        (None, text.encode()),
        (1, text.encode()),
        (1, text.encode()),
        (2, b""),
    ]
