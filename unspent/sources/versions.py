"""Merge-on-read tables for frequent, small upserts spread across the key space.

Rewriting every partition that such a batch touches would rewrite the whole table. Instead, new row
versions are appended, readers select the latest per key, and versions are compacted periodically.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unspent.operators.ranking import first_per_group
from unspent.sources.table import ValuePartitioning, Table

_FOLDED, _RECENT = "0", "1"
_COMPACTION_INTERVAL = 16
# Run a full compaction once the ratio of compacted rows to recent versions is at most this value.
_COMPACTION_SIZE_RATIO = 4


@dataclass(frozen=True)
class VersioningSpec:
    """Deduplication rule that keeps the row with the highest ``newest_by`` values per ``key``."""

    key: str
    newest_by: tuple[str, ...]
    sort_by: tuple[str, ...] = ()

    @property
    def layout(self) -> ValuePartitioning:
        """The table layout: one partition for compacted rows and one for recent versions."""
        return ValuePartitioning("_tier", self.sort_by)

    def current(self, versions: DataFrame) -> DataFrame:
        """Return the latest row for each key."""
        latest_first = [F.desc(name) for name in self.newest_by]
        return first_per_group(versions, [self.key], latest_first).drop("_tier")

    def upsert(self, table: Table, df: DataFrame, **options) -> None:
        """Append versions and compact periodically. Amortised write amplification is constant."""
        tier = _RECENT if table.partitions else _FOLDED
        table.append(_with_tier(df, tier), clustered=True, **options)
        if table.version % _COMPACTION_INTERVAL == 0 and _RECENT in table.partitions:
            compacted_count, recent_count = (
                table.read([name]).count() for name in (_FOLDED, _RECENT)
            )
            tiers = (
                [_FOLDED, _RECENT]
                if recent_count * _COMPACTION_SIZE_RATIO >= compacted_count
                else [_RECENT]
            )
            latest_df = self.current(table.read(tiers))
            table.replace(tiers, _with_tier(latest_df, tiers[0]), clustered=True)


def _with_tier(df: DataFrame, tier: str) -> DataFrame:
    return df.withColumn("_tier", F.lit(int(tier)))
