"""Range joins between dated rows and date ranges with the same key.

Joining on the key alone and filtering by date would produce a Cartesian product within each key.
Instead, dates are bucketed and the bucket is added to the join key, so each row is compared only
with nearby ranges and the cost grows linearly with the length of the history.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unspent.operators.lookup import salt_skewed_keys

# With buckets eight ranges wide, one point in eight is also shuffled to the previous bucket.
_RANGES_PER_BLOCK = 8


@dataclass(frozen=True)
class RangeJoin:
    """Joins points to ranges on ``key`` where ``first <= day <= last``."""

    key: str
    day: str
    first: str
    last: str

    def aggregate(
        self, ranges: DataFrame, points: DataFrame, *measures: Column, longest_days: int
    ) -> DataFrame:
        """Aggregate the points in each distinct row of ``ranges``, omitting unmatched ranges.

        Each range is assigned to the bucket it starts in, so all its points reach one task and are
        aggregated without another shuffle. Both sides must have few distinct rows per key and day.
        A range longer than ``longest_days`` fails the job.
        """
        block_days = _RANGES_PER_BLOCK * longest_days
        start_bucket = F.expr(
            f"IF(datediff({self.last}, {self.first}) >= {longest_days},"
            f" raise_error('a range is longer than {longest_days} days'),"
            f" {_date_bucket_sql(self.first, block_days)})"
        )
        candidate_buckets = _blocks(
            f"date_sub({self.day}, {longest_days - 1})", self.day, block_days
        )
        # collect_set deduplicates each bucket before the shuffle, which the join then reuses.
        range_struct = F.struct(*(name for name in ranges.columns if name != self.key))
        distinct_ranges = (
            ranges.groupBy(self.key, start_bucket.alias("_block"))
            .agg(F.collect_set(range_struct).alias("_ranges"))
            .select(self.key, "_block", F.inline("_ranges"))
        )
        # Use a sort-merge join: both sides grow with the data, and after a broadcast join the
        # aggregation would need its own shuffle.
        return (
            points.withColumn("_block", candidate_buckets)
            .hint("merge")
            .join(distinct_ranges, [self.key, "_block"])
            .filter(self._contains)
            .groupBy(*ranges.columns, "_block")
            .agg(*measures)
            .drop("_block")
        )

    def look_up(
        self,
        points: DataFrame,
        ranges: DataFrame,
        *,
        block_days: int,
        spread_by: str | None = None,
    ) -> DataFrame:
        """Left-join each point to the range containing it. A key's ranges must not overlap.

        Each range is replicated to every bucket it spans. If the number of points per key and day
        is unbounded, set ``spread_by`` to a column to salt on.
        """
        join_condition = (
            f"{self.key} = _key AND {_date_bucket_sql(self.day, block_days)} = _block"
        )
        if spread_by:
            points, ranges = salt_skewed_keys(points, ranges, self.key, spread_by)
            join_condition += " AND _salt = _copy"
        bucketed_ranges = ranges.withColumnsRenamed(
            {self.key: "_key", "_salt": "_copy"}
        ).withColumn("_block", _blocks(self.first, self.last, block_days))
        joined = points.join(
            bucketed_ranges, F.expr(f"{join_condition} AND {self._contains}"), "left"
        )
        return joined.drop("_key", "_block", "_salt", "_copy")

    @property
    def _contains(self) -> str:
        return f"{self.day} >= {self.first} AND {self.day} <= {self.last}"


def _date_bucket_sql(date_expr: str, block_days: int) -> str:
    return f"unix_date({date_expr}) DIV {block_days}"


def _blocks(start: str, end: str, block_days: int) -> Column:
    return F.expr(
        f"explode(sequence({_date_bucket_sql(start, block_days)}, {_date_bucket_sql(end, block_days)}))"
    )
