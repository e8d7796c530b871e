"""Near-duplicate detection with SimHash, using anchor points to find similar fingerprints.

The anchors are the codewords of a Hamming code, whose covering radius is 1: every bit string is at
most one bit from its nearest anchor (the ``home`` column). A string within ``t`` bits of another is
therefore within ``1 + t`` bits of the other's anchor. So each fingerprint is indexed under its
nearest anchor, probes the anchors within that distance, and is compared with their fingerprints.

Over all 64 bits, a distance of 4 would mean 130,000 probes per fingerprint. The code therefore
covers each half separately: if two fingerprints differ in 4 bits or fewer, either their low halves
differ in at most 2 or their high halves in at most 1. That leaves 188 anchors, and half of the
probes can be skipped because a pair only has to be found in one direction. No pair is missed.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from unspent.llm.components import EDGE_SCHEMA, connected_components, sparsify_edges
from unspent.llm.groups import get_shuffle_partitions, join_group_columns
from unspent.llm.tasks import (
    slice_by_size,
    map_column,
    null_to_empty,
    ship_package,
    get_lengths,
)
from unspent.operators.lookup import broadcast_if_small
from unspent.sources.scratch import materialise

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_HALF_BITS = 32
_COVERING_RADIUS = 1
_HASHES_PER_BATCH = 1 << 15
_EDGES_PER_BATCH = 1 << 19


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Transitively group documents whose fingerprints differ in at most ``max_distance`` bits.

    ``docs`` must have ``doc_id`` and ``text``. Null and blank texts have fingerprint 0 and are
    matched like any other. Each input row produces one output row. Rows that share an id are
    expected to have the same text. A row with a null id adds no edges, but joins the group of any
    rows with the same fingerprint.

    Returns:
        ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the group.
    """
    doc_fingerprints = materialise(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    nodes = materialise(
        doc_fingerprints.filter("doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").cast("long").alias("node"))
    )
    components = connected_components(link_fingerprints(nodes, max_distance))
    component_ids = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return join_group_columns(
        doc_fingerprints, component_ids, "fingerprint", "doc_id"
    ).select("doc_id", "fingerprint", "component_id")


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of a text's word shingle hashes.

    Words are split on ASCII whitespace and A-Z is lower-cased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """

    def hash_text(data: bytes) -> bytes:
        words = data.lower().split()
        ngrams = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        shingles = map(b" ".join, ngrams)
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASHES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _HASHES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(hash_text, texts.to_pylist())), "<i8")
        )

    return map_column(null_to_empty(text).cast("binary"), lambda: hash_batch, "long")


def link_fingerprints(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, bucket_size: int = 256
) -> DataFrame:
    """Return edges connecting the ``node`` ids of all similar, distinct ``fingerprint`` values.

    Skewed anchors are salted into buckets (the ``tile`` column) that are compared in different
    tasks. Each task emits only a spanning forest of the edges that it finds.
    """
    ship_package(nodes.sparkSession)
    halves = _halves(nodes)
    skewed_anchors = broadcast_if_small(
        halves.groupBy(F.col("home").alias("anchor"))
        .agg(F.ceil(F.count("*") / bucket_size).alias("tiles"))
        .filter("tiles > 1")
    )
    num_salts = F.coalesce("tiles", F.lit(1))

    buckets = (
        halves.withColumnRenamed("home", "anchor")
        .join(skewed_anchors, "anchor", "left")
        .groupBy("anchor", F.pmod(F.xxhash64("fingerprint"), num_salts).alias("tile"))
        .agg(F.collect_list(F.struct("node", "fingerprint")).alias("residents"))
    )
    flip_masks = nodes.sparkSession.createDataFrame(
        _build_anchor_flip_masks(max_distance)
    )
    # Repartition first, or Spark would size the tasks by their input and ignore the 100x fan-out.
    probes = (
        _halves(nodes.repartition(get_shuffle_partitions(nodes), "fingerprint"))
        .join(F.broadcast(flip_masks), ["side", "syndrome"])
        .withColumn("anchor", F.col("half").bitwiseXOR(F.col("step")))
        .filter("anchor <= home")
        .join(skewed_anchors, "anchor", "left")
        .select(
            "node",
            "fingerprint",
            "anchor",
            F.explode(F.sequence(F.lit(0), num_salts - 1)),
        )
        .withColumnRenamed("col", "tile")
    )

    def is_within_distance(candidate: Column) -> Column:
        differing_bits = candidate.fingerprint.bitwiseXOR(F.col("fingerprint"))
        return F.bit_count(differing_bits).between(1, max_distance)

    return (
        probes.join(buckets.hint("shuffle_hash"), ["anchor", "tile"])
        .select(
            "node", F.filter("residents", is_within_distance)["node"].alias("others")
        )
        .filter(F.size("others") > 0)
        .mapInArrow(
            lambda batches: sparsify_edges(_iter_edge_batches(batches)), EDGE_SCHEMA
        )
    )


def _halves(fingerprints: DataFrame) -> DataFrame:
    """Split fingerprints into halves, tagged with their side above bit 31, and find their anchors.

    The syndrome is the XOR of the positions of the set bits. Anchors have syndrome 0. For any other
    value, flipping the bit at the syndrome's position gives the nearest anchor.
    """
    df = fingerprints.withColumn("side", F.explode(F.array(F.lit(0), F.lit(1))))
    bits = F.expr(
        f"shiftrightunsigned(fingerprint, side * {_HALF_BITS}) & {2**_HALF_BITS - 1}"
    )
    df = df.withColumn("half", bits + F.col("side") * 2**_HALF_BITS)

    def parity(weight: int) -> Column:
        mask = sum(1 << position for position in range(_HALF_BITS) if position & weight)
        return F.bit_count(F.col("half").bitwiseAND(mask)) % 2

    df = df.withColumn(
        "syndrome", sum(weight * parity(weight) for weight in (1, 2, 4, 8, 16))
    )
    return df.withColumn(
        "home", F.expr("if(syndrome = 0, half, half ^ shiftleft(1L, syndrome))")
    )


def _build_anchor_flip_masks(max_distance: int) -> pa.Table:
    """Build the XOR masks that map a half to each anchor it must probe, by side and syndrome."""
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be between 0 and 7")
    thresholds = (max_distance // 2, (max_distance - 1) // 2)
    rows = [
        {
            "side": side,
            "syndrome": reduce(xor, flips, 0),
            "step": sum(1 << bit for bit in flips),
        }
        for side, threshold in enumerate(thresholds)
        for count in range(_COVERING_RADIUS + threshold + 1)
        for flips in combinations(range(_HALF_BITS), count)
    ]
    return pa.Table.from_pylist(rows)


def _iter_edge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for row_slice in slice_by_size(get_lengths(batch["others"]), _EDGES_PER_BATCH):
            nodes, neighbours = batch[row_slice].columns
            yield np.stack(
                [nodes.take(pc.list_parent_indices(neighbours)), neighbours.flatten()]
            )
