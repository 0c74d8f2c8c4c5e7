"""Vectorised scans over the UTF-8 bytes of whole Arrow batches.

Tasks that fingerprint every window or word of every text work on the byte
buffer of the Arrow column itself, a block of documents at a time, so no
Python object is made per word. All fingerprints are polynomial hashes
modulo 2**64, finished with a bit mix, and depend on the bytes alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes scanned at once; a longer document makes a block of its own.
BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_tables: dict[str, np.ndarray] = {}


def _powers(name: str, base: int, n: int) -> np.ndarray:
    """``base**0 .. base**n`` modulo 2**64, kept for the next block."""
    table = _tables.get(name)
    if table is None or len(table) <= n:
        factors = np.full(max(n, BLOCK_BYTES) + 1, base, np.uint64)
        factors[0] = 1
        table = _tables[name] = np.cumprod(factors)
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of ``h`` over all 64 bits, in place."""
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into blocks ``(first row, bytes, offsets)``.

    ``offsets`` has one entry more than the block has rows and starts at 0.
    A null text has no bytes.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """``p`` such that ``span_hashes(p, i, j)`` fingerprints ``data[i:j]``."""
    out = np.zeros(len(data) + 1, np.uint64)
    terms = (data.astype(np.uint64) + np.uint64(1)) * _powers("up", _BASE, len(data))[:len(data)]
    np.cumsum(terms, out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Unmixed fingerprints of the byte spans from ``starts`` to ``ends``."""
    down = _powers("down", _BASE_INVERSE, len(prefix))[:len(prefix)]
    return (prefix[ends] - prefix[starts]) * down[starts]


def words_of(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every maximal run of word bytes.

    ``is_word`` is a table of 256 flags. Runs never cross documents.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    begins = inside[1:-1] & ~inside[:-2]
    cuts = offsets[1:-1][offsets[1:-1] < len(data)]
    begins[cuts] = inside[1:-1][cuts]
    starts = np.flatnonzero(begins)
    finish = inside[1:-1] & ~inside[2:]
    last = cuts[cuts > 0] - 1
    finish[last] = inside[1:-1][last]
    ends = np.flatnonzero(finish) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1
