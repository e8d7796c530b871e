"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

Identical vectors are deduplicated, the distinct vectors are hash-partitioned into shards, and each
shard is indexed. Every vector then queries every shard, with one task per shard pair. Before
searching, a task measures recall against brute force and increases the beam width until it meets
the target. Candidates are verified in double precision, and the task outputs only link counts and a
spanning forest.

Because all shard pairs are compared, the work scales with the number of vectors times the number of
shards. Shuffle storage does not: pairs are scheduled round-robin, a few rounds at a time.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from unspent.llm.components import connected_components, union
from unspent.llm.groups import get_shuffle_partitions, join_group_columns
from unspent.llm.hnsw import DEGREE, Graph, layer_sizes
from unspent.llm.tasks import releasing_shuffles, ship_package
from unspent.operators.lookup import broadcast_if_small
from unspent.sources.scratch import materialise, new_scratch_path

# Graph search uses single precision, so accept candidates up to this far below the threshold.
_COSINE_TOLERANCE = 1e-4
_COSINES_PER_BATCH = 1 << 20
_MATCH_SCHEMA = "node long, other long, links long"


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and tuning parameters for the nearest-neighbour search.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to be linked.
        recall: Target recall for beam width tuning. A link can be found from either endpoint, so
            it has two chances of being detected.
        audit_size: Number of queries of each type (synthetic and sampled) used to measure recall.
            Only affects beam width tuning; all rows are still searched.
        first_beam: Initial beam width.
        crowd: A vector with at least this many links in one shard may overflow the beam, so it
            falls back to a full scan of that shard.
    """

    threshold: float = 0.95
    recall: float = 0.995
    audit_size: int = 400
    first_beam: int = 32
    crowd: int = 8


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    config: SearchConfig = SearchConfig(),
    *,
    shard_values: int = 1 << 22,
    least_shards: int = 4,
    rounds_at_once: int = 2,
) -> DataFrame:
    """Link vectors by cosine similarity and group them into connected components.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are never
    linked, and neither are rows with a null id. Vectors of different dimensions are never linked to
    each other. Each input row produces one output row, and duplicate rows count as linked.

    Args:
        embeddings: DataFrame with ``vec_id`` and ``embedding`` columns.
        shard_values: Maximum average number of vector elements per shard. Bounds task memory.
        least_shards: Minimum number of shards, so that a small table still uses several cores.
        rounds_at_once: Number of shards each shard is paired with per job, which is also the number
            of index copies on executor disks at a time. Does not affect the result.

    Returns:
        ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and ``kept``.
    """
    ship_package(embeddings.sparkSession)
    rows = _prepare_vectors(embeddings)
    with releasing_shuffles(embeddings.sparkSession):
        distinct_df = materialise(
            rows.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("vec_id").alias("node"),
                F.count("*").alias("copies"),
                F.any_value("vector").alias("vector"),
            )
        )
        matches = _query_shards(
            _build_index(distinct_df, shard_values, least_shards),
            config,
            rounds_at_once,
        )

    groups = (
        distinct_df.join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(matches), "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(component, node) AS component",
        )
    )
    return join_group_columns(
        rows.drop("vector"), groups, "digest", "vec_id"
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "vec_id <=> coalesce(component, vec_id) AS kept",
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return each row's ``vector`` and its 128-bit ``digest``, which is null for invalid rows."""
    rows = embeddings.selectExpr("CAST(vec_id AS BIGINT)", "embedding AS vector")
    is_valid = F.expr("""vec_id IS NOT NULL AND exists(vector, x -> x != 0)
        AND forall(vector, x -> abs(x) < double('inf'))""")
    digest = F.array(F.xxhash64("vector"), F.xxhash64(F.size("vector"), "vector"))
    return rows.withColumn("digest", F.when(is_valid, digest))


def _build_index(
    distinct_df: DataFrame, shard_values: int, least_shards: int
) -> DataFrame:
    """Shard the vectors of each dimension and materialise them with their graph neighbours."""
    rows = distinct_df.select(
        "node", "copies", "vector", F.size("vector").alias("length")
    )
    num_shards = F.greatest(F.ceil(F.sum("length") / shard_values), F.lit(least_shards))
    sharded_df = (
        rows.join(
            broadcast_if_small(rows.groupBy("length").agg(num_shards.alias("shards"))),
            "length",
        )
        .withColumn("shard", F.pmod(F.xxhash64("node"), "shards"))
        .withColumn("turn", F.xxhash64("node", "shards"))
    )
    schema = sharded_df.withColumn("neighbours", F.lit(None).cast("binary")).schema
    return materialise(
        _apply_per_group(sharded_df, ["length", "shard"], _build_graph, schema)
    )


def _query_shards(
    index: DataFrame, config: SearchConfig, rounds_at_once: int
) -> DataFrame:
    """Return each linked ``node``, its ``links`` count and its root (``other``), per shard pair."""
    spark = index.sparkSession
    keys = ["length", "low", "high"]
    output_path = new_scratch_path(spark, "links")
    for first_round in range(
        0, index.agg(F.max("shards")).first()[0] or 1, rounds_at_once
    ):
        shard_pairs = _pair_shards(index, first_round, first_round + rounds_at_once - 1)
        matches = _apply_per_group(
            shard_pairs, keys, lambda rows: _link_shards(rows, config), _MATCH_SCHEMA
        )
        matches.write.parquet(output_path, mode="append")
    return spark.read.schema(_MATCH_SCHEMA).parquet(output_path)


def _pair_shards(index: DataFrame, first_round: int, last_round: int) -> DataFrame:
    """Replicate the index once per round, adding each row's shard pair as ``low`` and ``high``.

    Two shards are paired in the round given by the sum of their ids modulo the number of shards.
    Each shard therefore has one partner per round, and is paired with itself exactly once.
    """
    partner = F.pmod(F.col("round") - F.col("shard"), "shards")
    return (
        index.withColumn(
            "round", F.explode(F.sequence(F.lit(first_round), F.lit(last_round)))
        )
        .filter("round < shards")
        .withColumns(
            {"low": F.least("shard", partner), "high": F.greatest("shard", partner)}
        )
        .drop("round", "shards")
    )


def _apply_per_group(
    rows: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    # Groups are compute-heavy for their size, so repartition explicitly to prevent AQE coalescing.
    repartitioned_df = rows.repartition(get_shuffle_partitions(rows), *keys)
    return repartitioned_df.groupBy(*keys).applyInArrow(func, schema)


def _sort_in_graph_order(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the rows in graph node order, along with their double-precision unit vectors."""
    rows = rows.sort_by([("shard", "ascending"), ("turn", "ascending")])
    vectors = (
        pc.list_flatten(rows["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return rows, vectors


def _build_graph(rows: pa.Table) -> pa.Table:
    rows, vectors = _sort_in_graph_order(rows)
    layers = Graph.build(vectors.astype(np.float32)).layers
    neighbours = [
        b"".join(layer[node].tobytes() for layer in layers if node < len(layer))
        for node in range(len(rows))
    ]
    rows = rows.set_column(
        rows.column_names.index("turn"), "turn", [np.arange(len(rows))]
    )
    return rows.append_column("neighbours", pa.array(neighbours, pa.binary()))


def _load_graph(vectors: np.ndarray, neighbours: list[bytes]) -> Graph:
    stride = DEGREE * np.dtype(np.int32).itemsize
    layers = []
    for level, size in enumerate(layer_sizes(len(vectors))):
        packed = b"".join(
            buf[level * stride : (level + 1) * stride] for buf in neighbours[:size]
        )
        layers.append(np.frombuffer(packed, np.int32).reshape(size, DEGREE))
    return Graph(vectors.astype(np.float32), layers)


def _link_shards(rows: pa.Table, config: SearchConfig) -> pa.Table:
    rows, vectors = _sort_in_graph_order(rows)
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    roots = np.arange(len(rows))
    link_counts = np.zeros(len(rows), np.int64)
    for src, dst in _find_edges(rows, vectors, config):
        roots = union(roots, src, dst)
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
    return pa.table(
        {"node": nodes, "other": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _find_edges(
    rows: pa.Table, vectors: np.ndarray, config: SearchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct edges between two shards, or within one, as batches of row indices."""
    boundary = pc.sum(pc.equal(rows["shard"], rows["low"])).as_py()
    low = slice(0, boundary)
    high = slice(boundary, len(rows))
    if rows["low"][0] == rows["high"][0]:
        directions = [(low, low)]
    elif 0 < boundary < len(rows):
        directions = [(low, high), (high, low)]
    else:
        return

    needs_scan = np.zeros(len(rows), bool)
    candidates = []
    for query_shard, target_shard in directions:
        graph = _load_graph(
            vectors[target_shard], rows["neighbours"][target_shard].to_pylist()
        )
        queries = vectors[query_shard].astype(np.float32)
        beam_width = tune_beam_width(graph, queries, config)
        pairs, needs_scan[query_shard] = _find_candidates(
            graph, queries, beam_width, config
        )
        candidates.append(pairs + [query_shard.start, target_shard.start])

    pairs = np.unique(np.sort(np.vstack(candidates), axis=1), axis=0)
    pairs = pairs[(pairs[:, 0] != pairs[:, 1]) & ~needs_scan[pairs].any(axis=1)]
    for block in _blocks(pairs, vectors.shape[1]):
        cosines = np.einsum("ij,ij->i", vectors[block[:, 0]], vectors[block[:, 1]])
        yield tuple(block[cosines >= config.threshold].T)

    for query_shard, target_shard in directions:
        scan_indices = query_shard.start + np.flatnonzero(needs_scan[query_shard])
        for block in _blocks(scan_indices, target_shard.stop - target_shard.start):
            src, dst = np.nonzero(
                vectors[block] @ vectors[target_shard].T >= config.threshold
            )
            src, dst = block[src], target_shard.start + dst
            dedup_mask = ~needs_scan[dst] | (src < dst)
            yield src[dedup_mask], dst[dedup_mask]


def _find_candidates(
    graph: Graph, queries: np.ndarray, beam_width: int | None, config: SearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate (query, node) pairs and a mask of the queries that need a full scan."""
    pairs = [np.empty((0, 2), np.int64)]
    needs_scan = np.ones(len(queries), bool)
    for start, nodes, cosines in (
        graph.search(queries, beam_width) if beam_width else ()
    ):
        is_candidate = cosines >= config.threshold - _COSINE_TOLERANCE
        is_saturated = is_candidate.sum(axis=1) >= min(config.crowd, beam_width)
        needs_scan[start : start + len(nodes)] = is_saturated
        query_idx, rank = np.nonzero(is_candidate & ~is_saturated[:, None])
        pairs.append(np.column_stack([start + query_idx, nodes[query_idx, rank]]))
    return np.vstack(pairs), needs_scan


def tune_beam_width(
    graph: Graph, queries: np.ndarray, config: SearchConfig
) -> int | None:
    """Double the beam width until recall meets the target; return ``None`` if a scan is needed.

    True links can be too rare to measure recall on sampled queries alone, so it is also measured on
    synthetic ones: the shard's own vectors, rotated until their similarity to the originals is just
    above the threshold.
    """
    rng = np.random.default_rng(len(graph.vectors))
    originals = rng.choice(graph.vectors, config.audit_size)
    orthogonal = rng.standard_normal(originals.shape, np.float32)
    orthogonal -= originals * np.einsum("ij,ij->i", orthogonal, originals)[:, None]
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(1e-6)
    cosine = min(1.0, config.threshold + _COSINE_TOLERANCE)
    samples = (
        cosine * originals + (1 - cosine**2) ** 0.5 * orthogonal,
        rng.choice(queries, config.audit_size),
    )

    width = config.first_beam
    while any(
        _measure_recall(graph, sample, width, config) < config.recall
        for sample in samples
    ):
        if width >= len(graph.vectors):
            return None
        width *= 2
    return width


def _measure_recall(
    graph: Graph, queries: np.ndarray, beam_width: int, config: SearchConfig
) -> float:
    """Return the mean per-query recall against brute force, or 1 if no query has any links."""
    true_counts = np.concatenate(
        [
            (block @ graph.vectors.T >= config.threshold).sum(axis=1)
            for block in _blocks(queries, len(graph.vectors))
        ]
    )
    queries, true_counts = queries[true_counts > 0], true_counts[true_counts > 0]
    if not len(queries):
        return 1.0
    pairs, needs_scan = _find_candidates(graph, queries, beam_width, config)
    retrieved_counts = np.bincount(pairs[:, 0], minlength=len(queries))
    return np.where(needs_scan, 1, np.minimum(retrieved_counts / true_counts, 1)).mean()


def _blocks(items: np.ndarray, values_per_item: int) -> Iterator[np.ndarray]:
    block_size = max(1, _COSINES_PER_BATCH // values_per_item)
    return (
        items[start : start + block_size] for start in range(0, len(items), block_size)
    )
