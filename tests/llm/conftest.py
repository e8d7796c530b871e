"""Fixtures that build small input tables for the corpus operators."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.support import write_corpus

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    anchor bits block cohort component count data digest end fingerprint host ids kept key length
    levels node quality round route salt shard slot spans start word
""".split()


@pytest.fixture
def folder_of(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new temporary directory."""
    return lambda **tables: write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture
def frame_of(spark, folder_of) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame with extra columns to expose name collisions."""

    def build_df(**table: list[tuple]) -> DataFrame:
        (name,) = table
        df = spark.read.parquet(f"{folder_of(**table)}/{name}.parquet")
        return df.withColumns(
            {c: F.lit("extra") for c in CONFLICTING_COLUMNS if c not in df.columns}
        )

    return build_df


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")
