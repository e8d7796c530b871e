"""Skew-resistant lookups using salting or size-checked broadcasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unspent.sources.scratch import materialise

_MAX_SKEWED_KEYS = 1000


def look_up(
    df: DataFrame, dimension: DataFrame, key: str, salt: Sequence[str]
) -> DataFrame:
    """Left-join a dimension that has one row per ``key``, salting the join key with ``salt``.

    Adaptive execution cannot split a skewed join whose other side was just grouped by the join
    key, such as a deduplicated dimension. Each dimension row is therefore replicated for every
    combination of ``salt`` values that occurs with its key. The ``salt`` columns must not be null.
    """
    salted_dimension = df.select(key, *salt).distinct().join(dimension, key)
    return df.join(salted_dimension, [key, *salt], "left")


def broadcast_if_small(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """Eagerly evaluate a DataFrame of a few fixed-width columns and mark it for broadcast if small.

    A DataFrame with more than ``most_rows`` rows is materialised to storage instead. Joining it
    then requires a shuffle, in which adaptive execution splits skewed partitions.
    """
    head = df.limit(most_rows + 1).toArrow()
    if head.num_rows > most_rows:
        return materialise(df)
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, max_words: int = 1 << 22
) -> DataFrame:
    """Filter out nearly all rows with no match in ``keys``, without shuffling ``df``.

    The keys are hashed into a broadcast bitmap of at most ``max_words`` 64-bit words. There are no
    false negatives, and rows with the same key are kept or dropped together. The false positive
    rate increases as the bitmap fills.
    """
    bit_index = f"pmod(xxhash64({', '.join(keys.columns)}), {64 * max_words}L)"
    word_index = f"shiftright({bit_index}, 6)"
    mask = f"shiftleft(1L, int({bit_index} % 64))"
    bitmap = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    might_match = F.expr(f"{word_index} = _word AND (_bits & {mask}) != 0")
    return df.join(F.broadcast(bitmap), might_match, "left_semi")


def split_by_keys(
    df: DataFrame, keys: DataFrame, num_words: int = 1 << 19
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that cannot.

    Uses a broadcast Bloom filter in which each key sets three bits in one of ``num_words`` 64-bit
    words. At eight keys per word, the false positive rate is about 4%.
    """
    keys = keys.select(
        *[F.col(name).cast(df.schema[name].dataType) for name in keys.columns]
    )
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = f"pmod(shiftright({key_hash}, 18), {num_words})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bitmap = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    might_match = F.expr(f"{word_index} = _word AND (~_bits & ({mask})) = 0")
    return (
        df.join(F.broadcast(bitmap), might_match, "left_semi"),
        df.join(F.broadcast(bitmap), might_match, "left_anti"),
    )


def salt_skewed_keys(
    skewed_df: DataFrame, other_df: DataFrame, key: str, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides of a join so no salted key exceeds the average partition size.

    A top-k sketch over all of ``skewed_df`` finds the hot keys. Their rows are salted by a hash of
    ``spread_by``, and their rows in ``other_df`` are replicated for each salt value. All other
    keys get salt 0.
    """
    num_partitions = skewed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    hot_keys = broadcast_if_small(
        skewed_df.selectExpr(
            f"approx_top_k({key}, {_MAX_SKEWED_KEYS}) AS top", "count(*) AS total"
        )
        .selectExpr("inline(top)", "total")
        .selectExpr(
            f"item AS {key}", f"ceil(count / total * {num_partitions}) AS _salts"
        )
        .filter("_salts > 1")
    )

    def add_salt(df: DataFrame, salt: str) -> DataFrame:
        with_salt_counts = df.join(hot_keys, key, "left").fillna(1, ["_salts"])
        return with_salt_counts.withColumn("_salt", F.expr(salt)).drop("_salts")

    return (
        add_salt(skewed_df, f"pmod(xxhash64({spread_by}), _salts)"),
        add_salt(other_df, "explode(sequence(0, _salts - 1))"),
    )
