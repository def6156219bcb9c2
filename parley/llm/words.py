"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words and word sequences are compared by 64-bit
hashes of their content, which are the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result; one-to-one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@cache
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Position-independent hash of values[start:end] for every pair (start, end)."""
    size = 1 << int(len(values) + 1).bit_length()
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(size, _BASE)[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * _powers(size, _INVERSE)[start])


@dataclass
class Words:
    """The words of some texts, in order. Positions are byte positions in `data`."""

    data: np.ndarray      # bytes of all texts, one after the other
    offsets: np.ndarray   # text i is data[offsets[i]:offsets[i + 1]]
    start: np.ndarray     # word k is data[start[k]:end[k]]
    end: np.ndarray
    first: np.ndarray     # text i has the words first[i]:first[i + 1]

    @property
    def text(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        return range_hashes(BYTE_CODES[self.data], self.start, self.end)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every run of `size` words that lies in one text."""
        last = np.repeat(self.first[1:], np.diff(self.first)) - size
        at = np.flatnonzero(np.arange(len(hashes)) <= last)
        return at, range_hashes(hashes, at, at + size)


def find_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> Words:
    """The words of the texts data[offsets[i]:offsets[i + 1]]; `between` flags the byte values that separate them."""
    offsets = offsets.astype(np.int64)
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    word = ~between[data]
    before = np.ones(len(data), bool)
    before[1:] = ~word[:-1]
    after = np.ones(len(data), bool)
    after[:-1] = ~word[1:]
    start = np.flatnonzero(word & (before | cut[:-1]))
    end = np.flatnonzero(word & (after | cut[1:])) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column; a null is an empty text."""
    column = column.fill_null(b"" if pa.types.is_binary(column.type) else "") if column.null_count else column
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about `limit` bytes of text, so that working arrays stay small; a text is never cut."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(column))
    piece = offsets[1:].astype(np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def map_slices(frame, work, schema, column: str = "text"):
    """`frame` turned into other rows by `work(batch)`, which gets pieces of about a megabyte of text."""
    def run(batches):
        for batch in batches:
            for piece in slices(batch, column):
                yield work(piece)

    return frame.mapInArrow(run, schema)


def per_text(words: Words, flags: np.ndarray) -> np.ndarray:
    """How many of each text's words are flagged."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[words.first[1:]] - total[words.first[:-1]]


def joined(words: Words, keep: np.ndarray) -> pa.Array:
    """Per text, its words flagged in `keep`, with one space between two of them."""
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.start[keep]] += 1
    inside[words.end[keep]] -= 1
    take = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    kept = np.flatnonzero(keep)
    text = words.text[kept]
    gap = words.end[kept[:-1][text[1:] == text[:-1]]]  # the byte after a kept word that another one follows
    data = words.data.copy()
    data[gap] = 0x20
    take[gap] = True
    offsets = np.concatenate([[0], np.cumsum(take)])[words.offsets]
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(words.first) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[take])]
    ).cast(pa.large_string()).cast(pa.string())
