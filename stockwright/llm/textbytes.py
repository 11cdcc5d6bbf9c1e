"""Vectorised word splitting and hashing of text columns inside Arrow tasks.

Texts are handled as one UTF-8 byte buffer with row offsets. A word is a
maximal run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return, so no word crosses a row. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_FIRST_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text, or a single row."""
    for batch in batches:
        _, offsets = buffer_of(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows, and the ``rows + 1`` offsets of the rows in them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def spans(
    data: np.ndarray, offsets: np.ndarray, separator: np.ndarray, breaks: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every maximal run of bytes that are not separators, cut at row ends and before ``breaks``."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(separator[data], out=inside[:-1])
    cuts = offsets[1:-1] if breaks is None else np.concatenate((offsets[1:-1], breaks))
    before = np.concatenate(([False], inside[:-1]))
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:], [False]))
    after[cuts[cuts > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, taking eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    words = np.ndarray((len(data) + 1,), "<u8", buffer=padded, strides=(1,))
    left = ends - starts
    out = mix(left.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    out = mix(out ^ (words[starts] & _FIRST_BYTES[np.minimum(left, 8)]))
    more, at = np.flatnonzero(left > 8), 8
    while len(more):
        rest = left[more] - at
        out[more] = mix(out[more] ^ (words[starts[more] + at] & _FIRST_BYTES[np.minimum(rest, 8)]))
        more, at = more[rest > 8], at + 8
    return out


def window_hashes(tokens: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive tokens of the same row, and the index of each window's first token."""
    n = len(tokens) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = tokens[:n].copy()
    for k in range(1, size):
        out = mix(out + np.uint64(0x9E3779B97F4A7C15)) ^ tokens[k : n + k]
    at = np.flatnonzero(rows[:n] == rows[size - 1 :])
    return mix(out[at]), at


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The concatenation of ``start, start + 1, ...`` for each start and count."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - before, counts)
