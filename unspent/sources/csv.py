"""Strict parsing of the source's CSV exports.

Spark's CSV reader is permissive: it accepts unescaped quotes, ``1e3`` as a price and a date as a
timestamp. Truncated or misaligned lines could then load as plausible amounts. Files are therefore
read as text, and each line is validated against its dataset's declared column types before casting.

In an input folder, every file or subfolder whose name contains ``students``, ``payments`` or
``lessons`` belongs to that dataset. Path order is assumed to match delivery order.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from unspent.sources.raw import COLUMNS, create_stream_reader

DATASETS = ("students", "payments", "lessons")

_VALUE_PATTERNS = {
    "bigint": r"-?\d++",
    "decimal(10,2)": r"-?\d++(?:\.\d++)?",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?",
}
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_ANY_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def read_lines(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Read each ``line`` of a ``dataset`` with its ``file_name`` and split offset, ``position``."""
    return _load_lines(spark.read, folder, dataset)


def stream_lines(
    spark: SparkSession, folder: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream lines from all datasets as files arrive, with the schema of :func:`read_lines`."""
    streams = (
        _load_lines(create_stream_reader(spark, batch_bytes), folder, name)
        for name in DATASETS
    )
    return reduce(DataFrame.union, streams)


def parse_lines(lines: DataFrame, dataset: str) -> DataFrame:
    """Add a dataset's typed columns and an ``outcome``: ``loaded``, ``malformed`` or ``skipped``.

    Empty lines and headers are skipped anywhere in a file. A field must contain no quotes or be
    fully quoted with inner quotes doubled. Empty fields become null and text is kept verbatim.
    The typed columns are only meaningful for loaded lines. ``source_line`` sorts in delivery order.
    """
    columns = COLUMNS[f"raw_{dataset}"]
    line = F.col("line")
    typed_columns = {
        name: F.expr(f"try_cast(nullif(get(_fields, {index}), '') AS {kind})")
        for index, (name, kind) in enumerate(columns.items())
    }
    is_well_formed = line.rlike(
        rf"\A{','.join(map(_field_pattern, columns.values()))}\z"
    )
    # A well-formed value can still be an invalid date or overflow its type.
    all_casts_succeeded = " AND ".join(
        f"({name} IS NOT NULL OR get(_fields, {index}) = '')"
        for index, name in enumerate(columns)
    )
    outcome = (
        F.when(line.isin("", ",".join(columns)), "skipped")
        .when(is_well_formed & F.expr(all_casts_succeeded), "loaded")
        .otherwise("malformed")
    )
    source_line = F.expr(
        "struct(file_name, position, monotonically_increasing_id() AS sequence)"
    )
    parsed = lines.withColumn("_fields", _split_fields(line)).withColumns(typed_columns)
    return parsed.withColumn("outcome", outcome).select(
        *columns,
        "dataset",
        "outcome",
        source_line.alias("source_line"),
        F.expr("IF(outcome = 'malformed', line, NULL) AS line"),
    )


def get_valid_rows(parsed: DataFrame, dataset: str, load_date: Column) -> DataFrame:
    """Return a dataset's valid lines as rows of its raw table."""
    valid_lines = parsed.filter(f"dataset = '{dataset}' AND outcome = 'loaded'")
    return valid_lines.select(
        *COLUMNS[f"raw_{dataset}"], load_date.alias("load_date"), "source_line"
    )


def get_malformed_lines(parsed: DataFrame, dataset: str) -> DataFrame:
    """Return the raw text and source location of a dataset's malformed lines for quarantine."""
    malformed_lines = parsed.filter(f"dataset = '{dataset}' AND outcome = 'malformed'")
    return malformed_lines.select("source_line", "line")


def _load_lines(
    reader: DataFrameReader | DataStreamReader, folder: str, dataset: str
) -> DataFrame:
    raw_lines = reader.text(
        f"{folder}/*{dataset}*", lineSep="\n", recursiveFileLookup=True
    )
    return raw_lines.selectExpr(
        f"'{dataset}' AS dataset",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS position",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )


def _field_pattern(kind: str) -> str:
    if kind == "string":
        return f"(?:{_ANY_FIELD_PATTERN})"
    value_pattern = _VALUE_PATTERNS[kind]
    return f'(?:{value_pattern}|"(?:{value_pattern})?"|)'


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Most lines have no quotes and need only a comma split."""

    def unquote(field: Column) -> Column:
        stripped = F.regexp_replace(field, r'\A"|"\z', "")
        return F.replace(stripped, F.lit('""'), F.lit('"'))

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_ANY_FIELD_PATTERN})")
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )
