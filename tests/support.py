"""Test helpers for building small raw tables and comparing results."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from unspent.settings import DEFAULTS
from unspent.sources.raw import COLUMNS

TODAY = DEFAULTS.as_of

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}
_TABLES = {
    name: {**columns, "load_date": "date"} for name, columns in COLUMNS.items()
} | {
    "csv_lines": {
        "line_id": "bigint",
        "dataset": "string",
        "file_name": "string",
        "line": "string",
    }
}


def day(offset_days: int) -> date:
    """Return the as-of date plus ``offset_days``; negative offsets give earlier dates."""
    return TODAY + timedelta(days=offset_days)


def timestamp_at(offset_days: float) -> datetime:
    """Return the timestamp ``offset_days`` days from the start of the as-of date."""
    return datetime.combine(TODAY, datetime.min.time()) + timedelta(days=offset_days)


def make_student(
    student_id, joined=-400, country="US", persona="relocator", loaded=-400
) -> tuple:
    """Build a ``raw_students`` row."""
    return (
        student_id,
        _optional_timestamp(joined),
        country,
        "Paid",
        persona,
        "english",
        day(loaded),
    )


def update(
    update_id, student_id, at, country="US", persona="relocator", loaded=None
) -> tuple:
    """Build a ``raw_student_updates`` row; ``loaded`` defaults to the day of the update."""
    attributes = country, "Paid", persona, "english"
    return (
        update_id,
        student_id,
        _optional_timestamp(at),
        *attributes,
        _resolve_load_date(at, loaded),
    )


def payment(payment_id, student_id, at, hours=8, price="10", loaded=None) -> tuple:
    """Build a ``raw_payments`` row; ``loaded`` defaults to the day of the payment."""
    return (
        payment_id,
        student_id,
        _optional_timestamp(at),
        hours,
        _optional_decimal(price),
        _resolve_load_date(at, loaded),
    )


def lesson(lesson_id, student_id, at, hours="1", loaded=None) -> tuple:
    """Build a ``raw_lessons`` row; ``loaded`` defaults to the day of the booking."""
    return (
        lesson_id,
        student_id,
        _optional_timestamp(at),
        _optional_decimal(hours),
        _resolve_load_date(at, loaded),
    )


def write_rows(path: Path, table: str, rows: Iterable[tuple]) -> None:
    """Write rows of a raw table to one Parquet file."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in _TABLES[table].items()}
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write all input tables to ``data_dir``; omitted tables are written empty."""
    for table in _TABLES:
        write_rows(data_dir / f"{table}.parquet", table, rows_by_table.pop(table, []))
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for table in _TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match, ignoring order and allowing a tolerance for floats only."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 5) if isinstance(v, float) else v) for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted


def _optional_timestamp(offset_days: float | None) -> datetime | None:
    return None if offset_days is None else timestamp_at(offset_days)


def _optional_decimal(value: str | None) -> Decimal | None:
    return None if value is None else Decimal(value)


def _resolve_load_date(at: float | None, loaded: int | None) -> date:
    return timestamp_at(at or 0).date() if loaded is None else day(loaded)
