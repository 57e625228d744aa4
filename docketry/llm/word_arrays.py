"""Whole texts of an Arrow column as arrays of word hashes.

Words are the runs of bytes between ASCII white space, with A-Z in lower case.  All
work is done on the column's own buffer, a bounded number of bytes at a time, so a
batch never turns into millions of Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over 64 bits (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of rows of about ``chunk_bytes``.

    A null counts as the empty text; one text longer than the bound is a chunk of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word of a chunk; returns the hashes and each row's first word position."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    solid = (data != 32) & ((data < 9) | (data > 13))
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    begins[rows] = solid[rows]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    data, solid = data[starts[0]:], solid[starts[0]:]
    first, starts = np.searchsorted(starts, offsets), starts - starts[0]
    spans = np.diff(starts, append=len(data))
    place = np.arange(len(data), dtype=np.int64) - np.repeat(starts, spans)
    powers = np.cumprod(np.full(int(spans.max()), _BASE, np.uint64))
    lower = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    values = (lower.astype(np.uint64) + np.uint64(1)) * solid * powers[place]
    return mix(np.add.reduceat(values, starts)), first
