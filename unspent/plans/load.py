"""Load CSV exports into the raw tables and quarantine the rows that staging rejects."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unspent.models.graph import Models
from unspent.quality.source_audits import classify_raw_rows
from unspent.session import run_concurrently
from unspent.sources import csv
from unspent.sources.scratch import temporary
from unspent.sources.warehouse import Warehouse


def load_csv(warehouse: Warehouse, folder: str, dataset: str, load_date: date) -> None:
    """Overwrite ``raw_<dataset>`` with valid CSV rows and ``malformed_<dataset>`` with the rest.

    Fails if the folder has no files for the dataset, rather than emptying the table.
    """
    lines = csv.read_lines(warehouse.spark, folder, dataset)
    with temporary(csv.parse_lines(lines, dataset)) as parsed:
        valid_rows = csv.get_valid_rows(parsed, dataset, F.lit(load_date))
        malformed_lines = csv.get_malformed_lines(parsed, dataset)
        run_concurrently(
            warehouse.spark,
            partial(
                warehouse.table(f"raw_{dataset}").overwrite, valid_rows, clustered=True
            ),
            partial(warehouse.table(f"malformed_{dataset}").overwrite, malformed_lines),
        )


def quarantine_rejects(models: Models, warehouse: Warehouse) -> DataFrame:
    """Write staging rejects to ``rejected_rows``; count all rows by table, load date and outcome."""
    tables = [f"raw_{dataset}" for dataset in csv.DATASETS]
    outcomes = classify_raw_rows({table: models.raw(table) for table in tables})
    warehouse.table("rejected_rows").overwrite(outcomes.filter("outcome != 'kept'"))
    counts = outcomes.groupBy("table_name", "load_date", "outcome").count()
    return counts.withColumnRenamed("count", "row_count")
