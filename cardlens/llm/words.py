"""Word hashes of Arrow text batches, computed on whole byte buffers with NumPy.

A batch is worked through in chunks of whole texts of half a megabyte, so memory does not depend on
the size of a batch. A single longer text forms a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CHUNK_BYTES = 500_000
_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS: dict[str, np.ndarray] = {}

# byte classes: 0 separates words, 1 digits, 2 ASCII letters and all bytes beyond ASCII
BYTE_CLASS = np.zeros(256, np.uint8)
BYTE_CLASS[ord("0"):ord("9") + 1] = 1
BYTE_CLASS[ord("A"):ord("Z") + 1] = 2
BYTE_CLASS[ord("a"):ord("z") + 1] = 2
BYTE_CLASS[128:] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def lowered(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A to Z and the Latin-1 capitals (U+00C0 to U+00DE) in lower case."""
    low = LOWER[data]
    latin = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    low[1:][latin] += 32
    return low


def unused(table: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as make it a name that no column of the table has."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


class Chunk(NamedTuple):
    """Whole texts of a batch and their words. ``first`` is the batch row of the first text."""

    first: int
    data: np.ndarray      # bytes of all texts, end to end
    bounds: np.ndarray    # byte offsets at which the texts begin, and the end
    start: np.ndarray     # byte offset of each word
    end: np.ndarray
    row: np.ndarray       # text of each word, counted from ``first``
    hash: np.ndarray      # 64-bit hash of each lower-cased word


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_POWERS.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            p = np.full(n, base, np.uint64)
            p[0] = 1
            _POWERS[name] = np.cumprod(p, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges ``[start, end)``; equal bytes give equal hashes."""
    up, down = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def texts_of(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, text bounds) of each chunk of a string column; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + chunk_bytes, "right")) - 1)
        hi = min(hi, n)
        yield lo, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def chunks(column: pa.Array, classes: np.ndarray = BYTE_CLASS) -> Iterator[Chunk]:
    """Split the texts of a column into words: runs of bytes of one non-zero class."""
    for first, data, bounds in texts_of(column):
        kind = classes[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        edge[1:-1] |= kind[1:] != kind[:-1]
        at = np.flatnonzero(edge)
        start, end = at[:-1], at[1:]
        word = kind[start] > 0
        start, end = start[word], end[word]
        row = np.searchsorted(bounds, start, "right") - 1
        yield Chunk(first, data, bounds, start, end, row, span_hashes(lowered(data), start, end))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` neighbouring word hashes; shorter by ``length - 1``."""
    n = max(0, len(hashes) - length + 1)
    total = np.zeros(n, np.uint64)
    for i in range(length if n else 0):
        total = total * np.uint64(_BASE) + hashes[i:i + n]
    return mix(total)
