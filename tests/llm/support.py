"""Corpus test helpers: table I/O, edge-case texts and brute-force reference implementations."""

import random
from collections.abc import Iterable
from hashlib import sha256
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

_SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
    "conversations": {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    },
}

# Synthetic inputs that stress text handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\x0b\x0c",
    "a",
    "\x00\x1c\x1f\x85\xa0 　 x﻿",
    "Él dijo: «ÇA VA?» İstanbul İ. ΟΔΟΣ. é, ́e क़. ª! straße's it's I'LL",
    "日本語のテキスト、数字123と😀👩‍👩‍👧 emoji!",
    "<|endoftext|> a<|startoftext|>. 1,000.50$ ...### --- x.y.z",
    "xy" * 3000 + " " * 500 + "=" * 700,
]


def prose(seed: int, n_words: int) -> str:
    """Generate synthetic sentences of random words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )


def write_corpus(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write each table as three Parquet files so that multiple tasks read it."""
    for name, rows in tables.items():
        schema, rows = pa.schema(_SCHEMAS[name]), list(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            records = [
                dict(zip(schema.names, row, strict=True)) for row in rows[part::3]
            ]
            table = pa.Table.from_pylist(records, schema)
            pq.write_table(table, output_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(output_dir)


def read_rows(input_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table without Spark."""
    rows = pq.read_table(
        f"{input_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def run_sql(input_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the ``documents`` table and return its rows."""
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{input_dir}/documents.parquet")
        )
        return connection.execute(query).fetchall()


def digest(data: str | bytes) -> str:
    """Return the SHA-256 hex digest of bytes or UTF-8 encoded text."""
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using set unions."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
