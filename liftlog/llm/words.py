"""Words and word shingles of Arrow text columns as 64-bit hashes, in whole-array steps.

A text is handled as bytes: UTF-8 bytes above 0x7F never stand for an ASCII
character, so a word rule that treats all other characters alike can be a table
over byte values. A-Z and a-z share their symbol, which lower-cases ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

# ASCII white space parts words; every other character belongs to one.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Digits, letters and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_symbols() -> np.ndarray:
    symbols = mixed(np.arange(1, 257, dtype=np.uint64))
    symbols[0x41:0x5B] = symbols[0x61:0x7B]
    return symbols


_BYTE_SYMBOLS = _byte_symbols()
_powers = {m: np.ones(1, dtype=np.uint64) for m in (_MULTIPLIER, _INVERSE)}


def _power(multiplier: int, n: int) -> np.ndarray:
    if len(_powers[multiplier]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), multiplier, dtype=np.uint64)
        steps[0] = 1
        _powers[multiplier] = np.multiply.accumulate(steps)
    return _powers[multiplier][:n]


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span ``symbols[start:end]`` that depends on its content alone."""
    total = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum(symbols * _power(_MULTIPLIER, len(symbols)), out=total[1:])
    return mixed((total[ends] - total[starts]) * _power(_INVERSE, len(symbols) + 1)[starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and where each row starts; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows of about ``size`` bytes; a longer row is a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(rows, max(first + 1, last))
        yield first, last
        first = last


class Words(NamedTuple):
    hashes: np.ndarray
    rows: np.ndarray  # where each row's words start, and the end of the last
    starts: np.ndarray  # byte positions
    ends: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """The words of each row: maximal runs of ``word_bytes``."""
    inside = word_bytes[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    hashes = span_hashes(_BYTE_SYMBOLS[data], starts, ends)
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, as many as its count."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``size`` words and where each row's begin.

    A row with fewer words, but not none, has its whole word sequence as one.
    """
    lengths = np.diff(rows)
    counts = np.where(lengths >= size, lengths - size + 1, (lengths > 0).astype(np.int64))
    at = ranges(rows[:-1], counts)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    weights = _power(_MULTIPLIER, size + 1)[1:]
    total = np.zeros(len(at), dtype=np.uint64)
    for j in range(size):
        total += padded[at + j] * weights[j]
    for row in np.flatnonzero((lengths > 0) & (lengths < size)):
        own = words[rows[row] : rows[row + 1]]
        total[bounds[row]] = (own * weights[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mixed(total), bounds


def distinct_in_rows(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order and where each row's begin."""
    parts = [np.unique(hashes[a:b]) for a, b in zip(rows[:-1], rows[1:])]
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)]).astype(np.int64)
    return (np.concatenate(parts) if parts else hashes[:0]), bounds


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Slices of a number array as one binary value a row."""
    width = values.dtype.itemsize
    offsets = pa.py_buffer(np.ascontiguousarray(bounds * width).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])
