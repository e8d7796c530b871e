"""Skew-tolerant helpers for joining group-level results back to individual rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unspent.operators.lookup import look_up
from unspent.sources.scratch import materialise


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_group_columns(
    members: DataFrame, groups: DataFrame, key: str, id_col: str
) -> DataFrame:
    """Join each group's columns to its members, salting to spread large groups across tasks."""
    salt = F.pmod(F.xxhash64(id_col), F.lit(get_shuffle_partitions(members)))
    return look_up(members.withColumn("salt", salt), groups, key, ["salt"]).drop("salt")


def exclude_ids(
    df: DataFrame, excluded_df: DataFrame, key: str, max_broadcast_words: int = 1 << 21
) -> DataFrame:
    """Return the rows whose integer ``key`` is not in ``excluded_df``. Null keys are always kept.

    Excluded keys are encoded as an exact bitmap, with one 64-bit word per non-empty block of 64
    keys. A bitmap of up to ``max_broadcast_words`` words is broadcast to avoid shuffling ``df``.
    Above that limit, rows are shuffled by block.
    """
    block = F.shiftright(F.col(key).cast("long"), 6)
    bit = F.expr(f"shiftleft(1L, int({key} & 63))")
    bitmap = materialise(
        excluded_df.groupBy(block.alias("block")).agg(F.bit_or(bit).alias("bits"))
    )
    bitmap = bitmap.hint(
        "broadcast" if bitmap.count() <= max_broadcast_words else "shuffle_hash"
    )
    is_excluded = (block == bitmap["block"]) & (bitmap["bits"].bitwiseAND(bit) != 0)
    return df.join(bitmap, is_excluded, "left_anti")
