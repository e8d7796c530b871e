"""Shared micro-batch utilities for the streaming jobs."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from unspent.sources.files import Folder
from unspent.sources.table import MicroBatch, Table
from unspent.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamingJob:
    """A streaming DataFrame and its micro-batch handler, checkpointed in the warehouse."""

    name: str
    warehouse: Warehouse
    rows: DataFrame
    apply_batch: Callable[[DataFrame, MicroBatch], None]

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists.

        Args:
            trigger_interval: A processing-time interval such as ``"5 minutes"``. If omitted, the
                job processes all available data and then stops.
        """
        checkpoint = f"{self.warehouse.path}/_progress/{self.name}"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark assigns a unique query ID to each new checkpoint.
            metadata = json.loads(
                Folder(self.warehouse.spark, checkpoint).read_text("metadata")
            )
            self.apply_batch(batch_df, MicroBatch(metadata["id"], batch_id))

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.rows.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )


def get_date_range(df: DataFrame, date_column: str) -> tuple[date, date]:
    """Return the min and max of a date column, or an empty range if it has no values."""
    min_date, max_date = df.selectExpr(
        f"min({date_column})", f"max({date_column})"
    ).first()
    return min_date or date.max, max_date or date.min


def add_to_totals(
    table: Table, deltas: DataFrame, keys: list[str], batch: MicroBatch
) -> None:
    """Add a batch's deltas to a small table of running totals, overwriting the table."""
    if table.exists:
        sums = [
            F.sum(name).cast(dtype).alias(name)
            for name, dtype in deltas.drop(*keys).dtypes
        ]
        deltas = table.read().unionByName(deltas).groupBy(*keys).agg(*sums)
    table.overwrite(deltas, batch=batch)
