"""Keyed upserts into stored tables, with the semantics of SQL ``MERGE``."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unspent.operators.lookup import split_by_keys
from unspent.sources.table import Table


class DuplicateKeyError(ValueError):
    """The merge source has duplicate keys, which would make the result non-deterministic."""


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Collection[str] | None = None,
) -> DataFrame:
    """Return ``target`` with new ``source`` rows inserted and matched rows updated.

    Only the ``update`` columns of matched rows are updated, or all columns if it is ``None``. As
    in SQL, null keys never match.
    """
    keys = list(keys)
    flagged_target = target.withColumn("_is_stored", F.lit(True)).alias("stored")
    flagged_source = source.withColumn("_is_given", F.lit(True)).alias("given")

    def build_merge_expr(name: str) -> str:
        if name in keys:
            return name
        if update is None or name in update:
            return f"IF(_is_given, given.{name}, stored.{name}) AS {name}"
        return f"IF(_is_stored, stored.{name}, given.{name}) AS {name}"

    return flagged_target.join(flagged_source, keys, "full").selectExpr(
        *map(build_merge_expr, target.columns)
    )


def merge(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    update: Collection[str] | None = None,
    *,
    matches_since: date | None = None,
    matches_until: date = date.max,
    sparse: bool = False,
    **options,
) -> None:
    """Apply :func:`upsert` to a table in a single commit, creating the table if needed.

    A key-only join finds the partitions containing matches, and only those are rewritten. The
    keys of ``source`` are read more than once, so materialise an expensive source first.

    Args:
        matches_since: Lower bound for partition pruning. The caller guarantees that no earlier
            target row can match.
        matches_until: The corresponding upper bound. Only used with ``matches_since``.
        sparse: Set when few rows per partition match. The rest are copied without a shuffle.
        options: Passed to :meth:`Table.replace`.
    """
    target = None
    if table.exists:
        target = (
            table.read_between(matches_since, matches_until)
            if matches_since
            else table.read()
        )
        if sparse:
            target, _ = split_by_keys(target, source.select(*keys))
    matched_partitions = _find_matched_partitions(table, target, source, list(keys))
    if matched_partitions and sparse:
        candidates, unmatched = split_by_keys(
            table.read(matched_partitions), source.select(*keys)
        )
        merged = upsert(candidates, source, keys, update).unionByName(unmatched)
        table.replace(matched_partitions, merged, **options | {"clustered": True})
    else:
        merged = (
            upsert(table.read(matched_partitions), source, keys, update)
            if matched_partitions
            else source
        )
        table.replace(matched_partitions, merged, **options)


def _find_matched_partitions(
    table: Table, target: DataFrame | None, source: DataFrame, keys: list[str]
) -> list[str]:
    key_counts = source.groupBy(*keys).count()
    if target is not None:
        key_partitions = target.selectExpr(
            *keys, f"{table.layout.partition} AS _partition"
        )
        key_counts = key_counts.join(key_partitions, keys, "left")
    else:
        key_counts = key_counts.withColumn("_partition", F.lit(None))
    max_rows_per_key, partitions = key_counts.agg(
        F.max("count"), F.collect_set(F.col("_partition").cast("string"))
    ).first()
    if (max_rows_per_key or 0) > 1:
        duplicate_key = key_counts.filter("count > 1").select(*keys).first().asDict()
        raise DuplicateKeyError(
            f"cannot merge into {table.path}: the source repeats {duplicate_key}"
        )
    return partitions
