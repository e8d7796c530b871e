"""Helpers for packing token ids as little-endian uint32 values and locating tokenizer files."""

import os
import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

ID_BYTES = 4


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialise token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def unpack_ids(packed: bytes) -> list[int]:
    """Deserialise token ids packed by :func:`pack_ids`."""
    return np.frombuffer(packed, "<u4").tolist()


def to_list_array(packed: Sequence[bytes]) -> pa.ListArray:
    """Convert packed token ids to an Arrow list array."""
    offsets = np.cumsum([0, *map(len, packed)]) // ID_BYTES
    values = np.frombuffer(b"".join(packed), "<i4")
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
