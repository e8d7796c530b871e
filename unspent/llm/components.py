"""Connected components of the near-duplicate graph."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unspent.llm.groups import join_group_columns
from unspent.llm.tasks import ship_package
from unspent.sources.scratch import materialise

EDGE_SCHEMA = "node long, other long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable id, omitting self-mappings.

    ``edges_df`` has the id columns ``node`` and ``other``. Randomised star contraction shrinks the
    graph until the remaining edges fit in one task: a seeded hash selects about half the nodes as
    hubs, and each non-hub merges into an adjacent hub if it has one. On average, each round removes
    at least a quarter of the nodes, regardless of the graph's shape.
    """
    ship_package(edges_df.sparkSession)
    edges_df = materialise(edges_df.select("node", "other").filter("node != other"))
    if edges_df.count() <= edges_per_task:
        return materialise(
            edges_df.repartition(1).mapInArrow(
                _compute_local_components, "node long, component long"
            )
        )

    def is_hub(column: str) -> Column:
        return F.xxhash64(column, F.lit(seed)) >= 0

    symmetric_edges_df = edges_df.unionByName(edges_df.toDF("other", "node"))
    spokes_df = materialise(
        symmetric_edges_df.filter(~is_hub("node") & is_hub("other"))
        .groupBy("node")
        .agg(F.min("other").alias("hub"))
    )
    stars_df = spokes_df.groupBy("hub").agg(
        F.least("hub", F.min("node")).alias("component")
    )
    node_mapping_df = materialise(
        join_group_columns(spokes_df, stars_df, "hub", "node")
        .select("node", "component")
        .union(stars_df)
        .filter("node != component")
    )

    relabelled_df = _relabel_nodes(
        _relabel_nodes(edges_df, "node", node_mapping_df, "other"),
        "other",
        node_mapping_df,
        "node",
    )
    contracted_df = relabelled_df.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    components_df = connected_components(
        contracted_df.distinct(), edges_per_task, seed + 1
    )
    return materialise(
        components_df.unionByName(
            _relabel_nodes(node_mapping_df, "component", components_df, "node")
        )
    )


def _relabel_nodes(
    df: DataFrame, column: str, components_df: DataFrame, salt_column: str
) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids, keeping unmatched ids."""
    joined_df = join_group_columns(
        df, components_df.toDF(column, "name"), column, salt_column
    )
    return joined_df.withColumn(column, F.coalesce("name", column)).drop("name")


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_blocks = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if edge_blocks:
        yield pa.record_batch(
            list(_to_star_edges(np.hstack(edge_blocks))), ["node", "component"]
        )


def sparsify_edges(edge_blocks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce edge arrays of shape ``(2, n)`` to a sparse edge set with the same connectivity."""
    buffer = np.empty((2, 0), np.int64)
    for block in edge_blocks:
        buffer = np.hstack([buffer, block])
        if buffer.shape[1] > EDGES_PER_TASK:
            buffer = _to_star_edges(buffer)
            if buffer.shape[1] > EDGES_PER_TASK // 2:
                yield pa.record_batch(list(buffer), ["node", "other"])
                buffer = buffer[:, :0]
    yield pa.record_batch(list(_to_star_edges(buffer)), ["node", "other"])


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return one edge from each non-root node to the smallest id in its component."""
    node_ids, endpoints = np.unique(edges.ravel(), return_inverse=True)
    root_ids = node_ids[
        union(np.arange(len(node_ids)), *endpoints.reshape(edges.shape))
    ]
    return np.stack([node_ids, root_ids])[:, node_ids != root_ids]


def union(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest where ``roots[i]`` is the smallest index in ``i``'s set."""
    while True:
        src, dst = roots[src], roots[dst]
        roots_differ = src != dst
        if not roots_differ.any():
            return roots
        src, dst = src[roots_differ], dst[roots_differ]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
