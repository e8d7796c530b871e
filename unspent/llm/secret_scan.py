"""Credential detection and redaction.

An Aho-Corasick automaton finds all keywords in one pass over a text. A rule's regular expression
is then tried only where one of its keywords starts, and any embedded checksum is validated. A run
of hexadecimal digits has no keyword, so the automaton also scans a *hex mask* of the text, in
which all such digits map to the same character.
"""

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, reduce
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.pandas.types import from_arrow_type

from unspent.llm.tasks import map_column, null_to_empty

PLACEHOLDER = "[REDACTED]"

# Alphabets of the encodings used by checksummed credentials, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "".join(digit for digit in BASE62 if digit not in "0IOl")
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# The generator of the Bech32 checksum (BIP 173).
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

_HEX_DIGITS = 32
_HEX_RUN = " " + "0" * _HEX_DIGITS
_HEX_TRANSLATION_TABLE = bytes(
    ord("0") if chr(byte) in "0123456789abcdef" else ord(" ") for byte in range(256)
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def _decode_base_n(text: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), text, 0
    )


def _is_valid_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(
        match["checksum"], BASE62
    )


def _is_valid_base58check(match: re.Match) -> bool:
    value = _decode_base_n(match[0], BASE58)
    data = value.to_bytes((value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def _is_valid_bech32(match: re.Match) -> bool:
    prefix, _, data = match[0].lower().rpartition("1")
    high_bits, low_bits = zip(*(divmod(ord(char), 32) for char in prefix))
    checksum = 1
    for value in (*high_bits, 0, *low_bits, *map(BECH32.index, data)):
        overflow = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, generator in enumerate(_BECH32_GENERATOR):
            checksum ^= generator * (overflow >> bit & 1)
    return checksum == 1


@dataclass(frozen=True)
class Rule:
    """A detection rule. Every match starts with one of ``keywords``, ignoring case."""

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool]


RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    Rule("access", ("akia",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    Rule("hex", (_HEX_RUN,), r"[0-9a-f]+", lambda match: len(match[0]) >= _HEX_DIGITS),
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_(?P<body>[0-9A-Za-z]{30})(?P<checksum>[0-9A-Za-z]{6})",
        _is_valid_crc32,
    ),
    Rule(
        "npm",
        ("npm_",),
        r"npm_(?P<body>[0-9A-Za-z]{30})(?P<checksum>[0-9A-Za-z]{6})",
        _is_valid_crc32,
    ),
    Rule(
        "age",
        ("age-secret-key-1",),
        rf"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}",
        _is_valid_bech32,
    ),
    Rule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        rf"[xyz]prv[{BASE58}]{{107}}",
        _is_valid_base58check,
    ),
)


class Span(NamedTuple):
    """The location of a secret, as zero-based code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


def find_secrets(text: Column | str) -> Column:
    """Return the secrets in a text as an array of ``kind``, ``start`` and ``end``; empty for null.

    Spans are sorted by start, then by position in :data:`RULES`. Matches of one kind are leftmost
    and do not overlap, and those that fail validation are dropped. Different kinds may overlap.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array([scan(text) for text in texts.to_pylist()], _SPANS_TYPE)

    return map_column(
        null_to_empty(text), lambda: scan_batch, from_arrow_type(_SPANS_TYPE)
    )


def redact_secrets(text: Column | str, placeholder: str = PLACEHOLDER) -> Column:
    """Replace each secret, or run of overlapping secrets, with ``placeholder``. Null stays null."""

    def redact(text: str) -> str:
        segments, redacted_end = [], 0
        for span in scan(text):
            if span.start >= redacted_end:
                segments.append(text[redacted_end : span.start])
            redacted_end = max(redacted_end, span.end)
        return placeholder.join([*segments, text[redacted_end:]])

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and redact(text) for text in texts.to_pylist()], pa.string()
        )

    return map_column(text, lambda: redact_batch, "string")


def scan(text: str) -> list[Span]:
    """Return the spans of all secrets in a string."""
    # One character per code point preserves offsets, and the rules only match ASCII.
    data = text.encode("ascii", "replace")
    ascii_text = data.decode()
    spans, match_ends = [], [0] * len(RULES)
    for start, rule_idx in sorted(_find_keyword_matches(data)):
        if start >= match_ends[rule_idx] and (
            match := _compile_patterns()[rule_idx].match(ascii_text, start)
        ):
            match_ends[rule_idx] = match.end()
            if RULES[rule_idx].is_valid(match):
                spans.append(Span(RULES[rule_idx].kind, start, match.end()))
    return spans


def _find_keyword_matches(data: bytes) -> Iterator[tuple[int, int]]:
    """Yield the start offset and rule index of each keyword match."""
    # Shift the hex mask by one, so that the space before a run lines up with the run's start.
    for view in (data.lower(), b" " + data.translate(_HEX_TRANSLATION_TABLE)):
        for last_idx, (length, rule_idx) in _build_automaton().iter(view.decode()):
            yield last_idx + 1 - length, rule_idx


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for rule_idx, rule in enumerate(RULES):
        for keyword in rule.keywords:
            automaton.add_word(keyword, (len(keyword), rule_idx))
    automaton.make_automaton()
    return automaton


@cache
def _compile_patterns() -> list[re.Pattern]:
    return [re.compile(rule.pattern) for rule in RULES]
