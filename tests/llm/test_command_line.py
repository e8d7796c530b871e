"""Tests that the CLI jobs write actual text and token ids. The password and chat are synthetic."""

import pytest

from tests.support import collect_sorted_rows
from unspent.llm.__main__ import main


@pytest.mark.parametrize(
    ("job", "column", "value"),
    [
        ("redact", "text", "Hello [REDACTED]"),
        ("encode", "ids", [15496, 9206, 28, 9727, 12, 929, 12, 505]),
        ("pack", "offsets", [0]),
        ("score", "score", 0.5),
        ("chat", "text", "<s>[ROLE]assistant[/ROLE]Hi</s>"),
    ],
)
def test_job_writes_expected_output(spark, folder_of, tmp_path, job, column, value):
    input_dir = folder_of(
        documents=[(1, "Hello password=made-up-one")],
        labels=[],
        conversations=[(1, 0, "assistant", "Hi")],
    )

    main([job, "--tables", input_dir, "--output", str(tmp_path / "result")])

    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")), column
    ) == [(value,)]
