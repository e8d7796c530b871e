"""Tests for secret scanning. All credentials here are synthetic and grant no access."""

import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, read_rows, run_sql
from tests.support import assert_same_rows, collect_sorted_rows
from unspent.llm import queries, sql
from unspent.llm.secret_scan import BASE58, BASE62, redact_secrets, scan

SECRET_KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"
REFERENCE_RULES = {
    "assign": (
        rf"""(?ai)(?:{SECRET_KEYWORD_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}
FRAGMENTS = [
    *(
        "token",
        "SECRET",
        "Api_Key",
        "apikey",
        "passwd",
        "password",
        "toKen",
        "AKIA",
        "akia",
    ),
    *("=", ":", " ", '"', "'", "\n", "😀", "İ", "x", "ABCDEF12", "0123456789abcdef"),
]


def encode_base_n(value: int, alphabet: str, width: int) -> str:
    base = len(alphabet)
    return "".join(
        alphabet[value // base**power % base] for power in reversed(range(width))
    )


def make_crc32_token(prefix: str) -> str:
    body = "MadeUpForTheTest".ljust(30, "X")
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), BASE62, 6)


def make_base58check_key() -> str:
    payload = bytes.fromhex("0488ade4").ljust(78, b"\0")
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(payload + checksum), BASE58, 111)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_prefiltered_scan_matches_full_regex_search(text):
    expected = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]

    assert scan(text) == [
        (kind, start, end) for start, _, kind, end in sorted(expected)
    ]


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("github", make_crc32_token("ghp_")),
        ("npm", make_crc32_token("npm_")),
        ("wallet", make_base58check_key()),
        # Encodes a 32-byte key in which every byte is 0x42.
        ("age", f"AGE-SECRET-KEY-1{'GFPYYSJZ' * 6}GFPQ4EGAEX"),
    ],
)
def test_scan_requires_valid_checksum(kind, secret):
    assert scan(f"é {secret}.") == [(kind, 2, 2 + len(secret))]
    assert scan(f"{secret[:20]}{'3' if secret[20] == '2' else '2'}{secret[21:]}") == []


def test_secret_findings_match_reference_sql(spark, sample_dir, folder_of):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "token=secret: abcdefghij",
        f"😀 PassWord' : 'abcdefgh AKIA{'A' * 12} AKIA{'A' * 11} {'f' * 31} {'0' * 200_000}",
    ]
    rows = [
        *read_rows(sample_dir, "documents", "doc_id", "text"),
        *enumerate(edge_cases, start=-50),
    ]
    data_dir = folder_of(documents=rows)

    findings = queries.secret_findings(spark, data_dir).collect()

    assert_same_rows(findings, run_sql(data_dir, sql.BASE_SECRET_SPANS))
    assert all(sum(row[f"n_{kind}"] for row in findings) for kind in REFERENCE_RULES)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(frame_of):
    texts = [
        f"é token = {'ab' * 20}; then {make_crc32_token('ghp_')}",
        *EDGE_CASE_TEXTS,
    ]

    redacted_df = frame_of(documents=enumerate(texts)).select(
        "doc_id", redact_secrets("text")
    )

    assert [text for _, text in collect_sorted_rows(redacted_df)] == [
        "é [REDACTED]; then [REDACTED]",
        *EDGE_CASE_TEXTS,
    ]
