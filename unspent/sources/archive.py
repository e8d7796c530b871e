"""Archive of historical CSV exports, with one row per line, numbered in delivery order."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unspent.session import run_concurrently

# Spark numbers output files with five digits; more files than this would sort out of order.
_MAX_ORDERED_FILES = 100_000

# Limit the file size because each file is sorted by a single task.
_LINES_PER_FILE = 1_000_000

# Readers strip a BOM (U+FEFF) at the start of a file, so prepend a newline to preserve it.
_BOM_SAFE_LINE_SQL = r"IF(startswith(line, '\uFEFF'), concat('\n', line), line)"


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/csv_lines.parquet``."""
    schema = "line_id bigint, dataset string, file_name string, line string"
    return spark.read.schema(schema).parquet(f"{folder}/csv_lines.parquet")


def restore_files(
    archive: DataFrame, folder: str, datasets: Sequence[str], *, keep_order: bool
) -> None:
    """Write archived lines back as CSV files, in one new subfolder per dataset.

    With ``keep_order``, reading the files in name order yields the lines in delivery order.
    """
    spark = archive.sparkSession
    parallelism = spark.sparkContext.defaultParallelism

    def restore_dataset(dataset: str) -> None:
        lines = archive.filter(F.col("dataset") == dataset)
        if keep_order:
            num_files = min(
                max(parallelism, 1 + lines.count() // _LINES_PER_FILE),
                _MAX_ORDERED_FILES,
            )
            lines = lines.repartitionByRange(num_files, "line_id").sortWithinPartitions(
                "line_id"
            )
        lines.selectExpr(_BOM_SAFE_LINE_SQL).write.text(f"{folder}/{dataset}")

    run_concurrently(
        spark, *[partial(restore_dataset, dataset) for dataset in datasets]
    )
