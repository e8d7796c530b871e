"""Tests for strict CSV loading. All input lines, valid or malformed, are synthetic."""

from datetime import datetime
from decimal import Decimal as D

import pytest
from pyspark.errors import AnalysisException

from tests.support import TODAY, collect_sorted_rows
from unspent import Models
from unspent.plans.load import load_csv
from unspent.sources.raw import COLUMNS

NOON_STRING = "2026-01-05 12:00:00"
NOON_DATETIME = datetime(2026, 1, 5, 12)
PAYMENT_HEADER = ",".join(COLUMNS["raw_payments"])

VALID_PAYMENTS = {
    f"1,2,{NOON_STRING},8,10": (1, 2, NOON_DATETIME, 8, 10),
    f'"1","2","{NOON_STRING}","8","10.5"': (1, 2, NOON_DATETIME, 8, D("10.5")),
    ',"",,,': (None,) * 5,
    f"-9223372036854775808,007,{NOON_STRING}.12,-4,-0.005": (
        -(2**63),
        7,
        NOON_DATETIME.replace(microsecond=120_000),
        -4,
        D("-0.01"),
    ),
    f"1,2,{NOON_STRING},0,99999999.994{'9' * 50}": (
        1,
        2,
        NOON_DATETIME,
        0,
        D("99999999.99"),
    ),
    "1,2,2025-09-28 02:30:00,8,1": (1, 2, datetime(2025, 9, 28, 2, 30), 8, 1),
}
MALFORMED_PAYMENTS = [
    " ",
    f"1,2,{NOON_STRING},8",
    f"1,2,{NOON_STRING},8,10,",
    *[
        f"{bad},2,{NOON_STRING},8,10"
        for bad in ("n/a", "+1", " 1", "1.0", "-", "١", 2**63, '"1', '1"')
    ],
    *[
        f"1,2,{NOON_STRING},8,{bad}"
        for bad in ("1e3", ".5", "5.", "NaN", "99999999.995", '"1,000"')
    ],
    *[
        f"1,2,{bad},8,10"
        for bad in ("2026-01-05", "2026-02-30 12:00:00", "2026-01-05 24:00:00")
    ],
    *[
        f"1,2,{bad},8,10"
        for bad in (
            f"{NOON_STRING}.1234567",
            f"{NOON_STRING}Z",
            NOON_STRING.replace(" ", "T"),
        )
    ],
]


@pytest.fixture
def load(warehouse, tmp_path_factory):
    def load_files(dataset: str, files: dict[str, str]) -> list[tuple]:
        csv_dir = tmp_path_factory.mktemp("csv")
        for file_name, text in files.items():
            (csv_dir / file_name).write_bytes(text.encode())
        load_csv(warehouse, str(csv_dir), dataset, TODAY)
        raw_df = warehouse.read(f"raw_{dataset}").orderBy("source_line")
        return [
            tuple(row) for row in raw_df.select(*COLUMNS[f"raw_{dataset}"]).collect()
        ]

    return load_files


def test_loads_valid_lines_and_quarantines_malformed_lines(load, warehouse):
    lines = [PAYMENT_HEADER, *MALFORMED_PAYMENTS, "", PAYMENT_HEADER, *VALID_PAYMENTS]

    loaded_rows = load("payments", {"raw_payments.csv": "\n".join(lines)})

    assert loaded_rows == list(VALID_PAYMENTS.values())
    quarantined_rows = collect_sorted_rows(warehouse.read("malformed_payments"), "line")
    assert [line for (line,) in quarantined_rows] == sorted(MALFORMED_PAYMENTS)


def test_preserves_string_fields_verbatim(load):
    long_text = 'one, "two" ' * 20_000
    lines = [
        f'1,{NOON_STRING}, Us ,"Paid, ""social""",null,日本\\',
        '2,,"""","' + long_text.replace('"', '""') + '",#\t,',
        '3,,a"b,,,',
        '4,,"a"b,,,',
    ]

    assert load("students", {"students.csv": "\n".join(lines)}) == [
        (1, NOON_DATETIME, " Us ", 'Paid, "social"', "null", "日本\\"),
        (2, None, '"', long_text, "#\t", None),
    ]


def test_handles_bom_and_crlf_and_overwrites_previous_load(load):
    load("payments", {"payments.csv": f"9,9,{NOON_STRING},9,9"})
    text = f"﻿{PAYMENT_HEADER}\r\n1,2,{NOON_STRING},8,10\r\n"

    assert load("payments", {"payments.csv": text}) == [(1, 2, NOON_DATETIME, 8, 10)]


def test_payment_deduplication_keeps_earliest_source_line(load, warehouse):
    files = {
        "payments_2026-02.csv": f"1,2,{NOON_STRING},4,10",
        "payments_2026-01.csv": f"1,2,{NOON_STRING},12,10\n1,2,{NOON_STRING},6,10",
        "lessons_2026-01.csv": f"5,2,{NOON_STRING},1,1",
    }
    load("payments", files)

    assert collect_sorted_rows(Models(warehouse.read).payments, "hours_purchased") == [
        (12,)
    ]


def test_missing_dataset_files_raise_without_truncating_table(load, warehouse):
    load("payments", {"payments.csv": f"1,2,{NOON_STRING},8,10"})

    with pytest.raises(AnalysisException):
        load("payments", {"lessons.csv": ""})

    assert warehouse.read("raw_payments").count() == 1
