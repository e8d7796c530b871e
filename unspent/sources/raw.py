"""Schemas and readers for raw source tables, which are typed but have no key or range checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

STUDENT_ATTRIBUTES = ("country_code", "acquisition_channel", "persona", "first_subject")

# Source column names and types, in CSV export field order.
COLUMNS = {
    "raw_students": {
        "student_id": "bigint",
        "join_ts": "timestamp_ntz",
        **dict.fromkeys(STUDENT_ATTRIBUTES, "string"),
    },
    "raw_payments": {
        "payment_id": "bigint",
        "student_id": "bigint",
        "payment_ts": "timestamp_ntz",
        "hours": "bigint",
        "price_per_hour_usd": "decimal(10,2)",
    },
    "raw_lessons": {
        "lesson_id": "bigint",
        "student_id": "bigint",
        "booking_ts": "timestamp_ntz",
        "hours_booked": "decimal(10,2)",
    },
    "raw_student_updates": {
        "update_id": "bigint",
        "student_id": "bigint",
        "updated_ts": "timestamp_ntz",
        **dict.fromkeys(STUDENT_ATTRIBUTES, "string"),
    },
}


def get_raw_schema(table: str) -> str:
    """Return a raw table's DDL schema, with ``load_date`` (the row's delivery date) appended."""
    columns = {**COLUMNS[table], "load_date": "date"}
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet``, which may be a single file or a folder."""
    return spark.read.schema(get_raw_schema(table)).parquet(f"{folder}/{table}.parquet")


def stream_raw(
    spark: SparkSession, folder: str, table: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream files as they arrive in the folder ``<folder>/<table>.parquet``."""
    reader = create_stream_reader(spark, batch_bytes)
    return reader.schema(get_raw_schema(table)).parquet(f"{folder}/{table}.parquet")


def create_stream_reader(
    spark: SparkSession, batch_bytes: int | None
) -> DataStreamReader:
    """Create a stream reader that limits micro-batches to about ``batch_bytes``, if set."""
    return spark.readStream.options(
        **({"maxBytesPerTrigger": batch_bytes} if batch_bytes else {})
    )
