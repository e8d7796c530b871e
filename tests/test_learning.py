"""Tests for the ML models: feature leakage and cold-start predictions."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.support import assert_same_rows, lesson, payment, run_sql, write_tables
from unspent import Models
from unspent.learning import breakage_forecast, renewal_risk
from unspent.models.cycles import with_renewal
from unspent.queries import learned
from unspent.queries.sql import load_statements
from unspent.settings import DEFAULTS

FIRST_SCORED_DATE = date(2026, 2, 1)


@pytest.fixture(scope="module")
def data_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def cycles(data_dir) -> pd.DataFrame:
    """Return one row per payment, with the cumulative hours booked through day d in column d."""

    def load_table(name: str) -> pd.DataFrame:
        columns, rows = run_sql(data_dir, load_statements()[name])
        return pd.DataFrame(rows, columns=columns)

    booked_hours = load_table("fct_breakage_daily").pivot(
        index="payment_id", columns="days_elapsed", values="hours_booked_so_far"
    )
    return (
        load_table("payment_cycles")
        .set_index("payment_id")
        .join(booked_hours.astype(float))
        .sort_index()
    )


def run_twice(query, spark, data_dir: str) -> pd.DataFrame:
    first, second = (
        query(spark, data_dir).orderBy("payment_id").toPandas() for _ in range(2)
    )
    pd.testing.assert_frame_equal(first, second, check_exact=True)
    return first.set_index("payment_id")


def mean_squared_error(predicted, actual) -> float:
    return ((predicted - actual) ** 2).dropna().mean()


def test_features_do_not_leak_future_data(spark, tmp_path):
    full_models = Models.read(
        spark, write_tables(tmp_path, **generate_edge_case_tables(seed=2, students=90))
    )
    cutoff = date(2026, 2, 20)
    timestamp_columns = {"raw_payments": "payment_ts", "raw_lessons": "booking_ts"}
    cutoff_models = Models(
        lambda table: full_models.raw(table).where(
            F.to_date(timestamp_columns[table]) <= cutoff
        )
    )

    def collect_features(models: Models) -> tuple[list, list]:
        usage_df = models.used(with_renewal(models.cycles, models.cycles, DEFAULTS))
        forecast_df = breakage_forecast.build_features(usage_df, DEFAULTS)
        renewal_df = renewal_risk.features(usage_df, models.cycles, DEFAULTS).drop(
            "renewed"
        )
        forecast_df = forecast_df.select(
            "payment_id", "cycle_start", forecast_df.colRegex("`x_.*`")
        )
        return (
            forecast_df.where(F.date_add("cycle_start", 7) <= cutoff).collect(),
            renewal_df.where(F.date_add("cycle_start", 27) <= cutoff).collect(),
        )

    for full_rows, cutoff_rows in zip(
        collect_features(full_models), collect_features(cutoff_models)
    ):
        assert len(cutoff_rows) > 50
        assert_same_rows(full_rows, cutoff_rows)


def test_models_predict_without_training_history(spark, tmp_path):
    raw_dir = write_tables(
        tmp_path,
        raw_payments=[payment(1, 7, -40)],
        raw_lessons=[lesson(1, 7, -39, "2")],
    )

    assert learned.learned_breakage_forecast(spark, raw_dir).first()[
        1
    ] == pytest.approx(3, abs=0.1)
    assert learned.learned_renewal_risk(spark, raw_dir).first()[1:] == (0.5, False)
    assert learned.learned_burn_patterns(spark, raw_dir).first()[1:] == (1, 0, 0, 0, 0)
