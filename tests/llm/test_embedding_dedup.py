"""Tests for embedding near-deduplication, using all-pairs cosine similarity as the reference."""

import numpy as np
import pytest

from tests.llm.support import reference_connected_components
from tests.support import collect_sorted_rows
from unspent.llm.embedding_dedup import (
    SearchConfig,
    tune_beam_width,
    find_near_duplicate_vectors,
)
from unspent.llm.hnsw import NO_NODE, Graph


def normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalise(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


@pytest.mark.parametrize(
    "sharding", [{"least_shards": 1}, {}, {"shard_values": 13_000, "rounds_at_once": 3}]
)
def test_pairs_chains_and_dense_clusters_match_brute_force(frame_of, sharding):
    rng = np.random.default_rng(0)
    base_vectors = normalise(rng.standard_normal((1500, 32)))
    chain = [base_vectors[0]]
    for _ in range(30):
        chain.append(rotate_vectors(chain[-1], 0.96, rng))
    vectors = np.vstack(
        [
            base_vectors,
            chain,
            rotate_vectors(base_vectors[100:300], 0.95001, rng),
            rotate_vectors(base_vectors[300:500], 0.94999, rng),
            rotate_vectors(base_vectors[[1] * 700], 0.976, rng),
            base_vectors[[2] * 50],
            7 * base_vectors[3:9],
        ]
    ).astype(np.float32)
    ids = rng.permutation(len(vectors)).tolist()
    unit_vectors = normalise(vectors.astype(float))
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = reference_connected_components(
        ids, ((ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency)))
    )

    embeddings = frame_of(embeddings=zip(ids, vectors.tolist()))
    actual = collect_sorted_rows(find_near_duplicate_vectors(embeddings, **sharding))

    degrees = adjacency.sum(axis=1) - 1
    assert actual == sorted(
        (n, degree, components[n], n == components[n])
        for n, degree in zip(ids, degrees)
    )


def test_invalid_vectors_have_no_neighbours(frame_of):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, float("nan")],
        [1, float("inf")],
    ] * 2
    valid_rows = [
        *[(20, [1, 0])] * 2,
        (21, [3e38, 1]),
        (22, [1, 0, 0]),
        (23, [2]),
        (24, [1e-40]),
    ]

    result_df = find_near_duplicate_vectors(
        frame_of(embeddings=[(None, [1, 0]), *enumerate(invalid_vectors), *valid_rows])
    )

    assert collect_sorted_rows(result_df) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(12)),
        *[(20, 2, 20, True)] * 2,
        (21, 2, 20, False),
        (22, 0, 22, True),
        (23, 1, 23, True),
        (24, 1, 23, False),
    ]


def test_tuning_widens_narrow_beam_and_returns_none_for_disconnected_graph():
    vectors = normalise(np.random.default_rng(1).standard_normal((3000, 64))).astype(
        np.float32
    )
    graph = Graph.build(vectors)
    config = SearchConfig(threshold=0.6, first_beam=1)
    disconnected_graph = Graph(
        vectors[:64], [np.full_like(graph.layers[0][:64], NO_NODE)]
    )

    assert len(graph.layers) > 1
    assert 1 < tune_beam_width(graph, vectors, config) < len(vectors) / 10
    assert tune_beam_width(disconnected_graph, vectors, SearchConfig()) is None
