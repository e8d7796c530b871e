"""CSV load queries. The input files are restored from the archive of past exports."""

from pyspark.sql import DataFrame, SparkSession

from unspent.models.graph import Models
from unspent.plans import build
from unspent.plans.load import load_csv
from unspent.settings import DEFAULTS, Settings
from unspent.sources.archive import read_archive, restore_files
from unspent.sources.csv import DATASETS
from unspent.sources.raw import COLUMNS
from unspent.sources.scratch import new_scratch_path
from unspent.sources.warehouse import Warehouse


def load_students_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the student CSV files into a typed table, quarantining malformed rows."""
    return _load_and_read_dataset("students", spark, data_dir, settings)


def load_payments_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the payment CSV files into a typed table, quarantining malformed rows."""
    return _load_and_read_dataset("payments", spark, data_dir, settings)


def load_lessons_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the lesson CSV files into a typed table, quarantining malformed rows."""
    return _load_and_read_dataset("lessons", spark, data_dir, settings)


def build_from_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load all CSV files, build and validate every model, and return their row counts."""
    csv_dir = new_scratch_path(spark, "csv")
    warehouse = Warehouse.scratch(spark)
    restore_files(read_archive(spark, data_dir), csv_dir, DATASETS, keep_order=True)
    build.build_from_csv(spark, csv_dir, warehouse.path, settings)
    return build.get_row_counts(Models(warehouse.read, settings), warehouse)


def _load_and_read_dataset(
    dataset: str, spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    csv_dir = new_scratch_path(spark, "csv")
    warehouse = Warehouse.scratch(spark)
    restore_files(read_archive(spark, data_dir), csv_dir, [dataset], keep_order=False)
    load_csv(warehouse, csv_dir, dataset, settings.as_of)
    return warehouse.read(f"raw_{dataset}").select(*COLUMNS[f"raw_{dataset}"])
