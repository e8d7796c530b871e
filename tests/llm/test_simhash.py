"""Tests comparing SimHash clustering and connected components with brute-force references."""

import random
import re
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    read_rows,
    reference_connected_components,
)
from tests.support import collect_sorted_rows
from unspent.llm import queries
from unspent.llm.components import connected_components
from unspent.llm.simhash import find_near_duplicates, link_fingerprints


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def group_by_hamming_distance(
    max_distance: int, fingerprints: dict[int, int]
) -> dict[int, int]:
    pairs = combinations(fingerprints.items(), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance]
    return reference_connected_components(fingerprints, edges)


def test_near_duplicate_clusters_match_all_pairs_comparison(
    spark, sample_dir, folder_of
):
    long_text = prose(1, 40_000)
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO",
        "one two three four",
        long_text,
        f"{long_text} more",
    ]
    rows = [
        *read_rows(sample_dir, "documents", "doc_id", "text"),
        *enumerate(edge_cases, start=-50),
    ]
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    components = group_by_hamming_distance(4, fingerprints)

    actual = collect_sorted_rows(
        queries.near_duplicates(spark, folder_of(documents=rows))
    )

    assert actual == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in components
    )
    assert any(
        fingerprints[doc_id] != fingerprints[components[doc_id]]
        for doc_id in components
    )


@pytest.mark.parametrize(
    ("distance", "residents_per_tile"), [(4, 256), (4, 2), (1, 256), (5, 256)]
)
def test_links_similar_fingerprints_regardless_of_which_bits_differ(
    spark, distance, residents_per_tile
):
    rng, values = random.Random(distance), []
    for n_low, n_high in [
        (n_low, n_high) for n_low in range(7) for n_high in range(7 - n_low)
    ] * 40:
        flipped_bits = [
            *rng.sample(range(32), n_low),
            *rng.sample(range(32, 64), n_high),
        ]
        values += [
            base := rng.getrandbits(64),
            base ^ sum(1 << bit for bit in flipped_bits),
        ]
    values += [
        sum(1 << bit for bit in rng.sample(range(32, 64), 6)) for _ in range(300)
    ]
    fingerprints = dict(enumerate(set(values)))
    signed_values = pa.array(fingerprints.values(), pa.uint64()).view(pa.int64())
    fingerprints_df = spark.createDataFrame(
        pa.table({"node": list(fingerprints), "fingerprint": signed_values})
    )

    edges = link_fingerprints(fingerprints_df, distance, residents_per_tile).collect()

    assert reference_connected_components(
        fingerprints, edges
    ) == group_by_hamming_distance(distance, fingerprints)


def test_near_duplicates_handles_duplicate_rows_and_null_ids(frame_of):
    docs_df = frame_of(
        documents=[(2, "a"), (2, "a"), (None, "A"), (None, "b"), (1, "c")]
    )

    actual = collect_sorted_rows(
        find_near_duplicates(docs_df), "doc_id", "component_id"
    )

    assert actual == [(None, None), (None, 2), (1, 1), (2, 2), (2, 2)]


@pytest.mark.parametrize("links_per_task", [1_000_000, 150])
def test_connected_components_match_reference_with_and_without_contraction(
    spark, links_per_task
):
    node_ids = random.Random(0).sample(range(-(2**61), 2**61), 400)
    edges = [
        *pairwise(node_ids[:200]),
        *((node_ids[200], leaf) for leaf in node_ids[200:300]),
    ]
    edges += zip(node_ids[300:350], node_ids[350:])
    edge_table = pa.table(dict(zip(("node", "other"), zip(*edges))))

    components_df = connected_components(
        spark.createDataFrame(edge_table), links_per_task
    )

    expected = reference_connected_components(node_ids, edges).items()
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in expected if node != root
    )
