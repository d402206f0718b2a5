"""Split texts into the pieces that byte-level BPE encodes one by one, in whole-array steps.

The pieces are the matches of the split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

A piece is a run of one character class, led by one space if there is one.
White space before a piece gives up its last character, and a piece that begins
with an apostrophe may be one of the seven endings.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex

from liftlog.llm.words import mixed, ranges, row_chunks, span_hashes, text_bytes

OTHER, LETTER, NUMBER, SPACE = range(4)

# Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@functools.cache
def _classes() -> np.ndarray:
    table = np.full(0x110000, OTHER, dtype=np.uint8)
    for low, high in ((0, 0xD800), (0xE000, 0x110000)):
        text = np.arange(low, high, dtype=np.uint32).tobytes().decode("utf-32-le")
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
            for run in regex.finditer(pattern, text):
                table[low + run.start() : low + run.end()] = kind
    table[WHITE_SPACE] = SPACE
    return table


@functools.cache
def _symbols() -> np.ndarray:
    return mixed(np.arange(1, 0x110001, dtype=np.uint64))


def piece_starts(chars: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where pieces start in ``chars`` (code points), given where each text starts."""
    kind = _classes()[chars]
    first = np.zeros(len(chars) + 4, dtype=bool)
    first[texts] = True
    first[len(chars) :] = True
    start = np.zeros(len(chars) + 4, dtype=bool)
    start[: len(chars)] = first[: len(chars)]
    start[1 : len(chars)] |= kind[1:] != kind[:-1]
    after_space = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~first[1 : len(chars)]) + 1
    start[after_space - 1] = True
    start[after_space] = chars[after_space - 1] != 0x20
    quotes = np.flatnonzero((chars == 0x27) & start[: len(chars)])
    padded = np.concatenate([chars, np.zeros(3, dtype=chars.dtype)])
    one, two = padded[quotes + 1], padded[quotes + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & ~first[quotes + 1]
    long = np.zeros(len(quotes), dtype=bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    long &= ~first[quotes + 1] & ~first[quotes + 2]
    start[quotes[short | long] + 1] = False
    start[quotes[short] + 2] = True
    start[quotes[long] + 3] = True
    return np.flatnonzero(start[: len(chars)])


class Pieces(NamedTuple):
    first_row: int
    last_row: int
    rows: np.ndarray  # where each text's pieces start, and the end of the last
    codes: np.ndarray  # for each piece, its place among the distinct ones
    words: list[str]  # the distinct pieces, in order of appearance


def _chunk_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    text = data.tobytes().decode("utf-8")
    chars = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    texts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    starts = piece_starts(chars, texts)
    ends = np.append(starts[1:], len(chars)) if len(starts) else starts
    codes, distinct = pd.factorize(span_hashes(_symbols()[chars], starts, ends))
    shown = np.empty(len(distinct), dtype=np.int64)
    shown[codes[::-1]] = np.arange(len(codes))[::-1]
    words = [text[a:b] for a, b in zip(starts[shown].tolist(), ends[shown].tolist())]
    return np.searchsorted(starts, texts), codes.astype(np.int32), distinct, words


def distinct_pieces(column: pa.Array, size: int) -> Iterator[Pieces]:
    """The pieces of a text column, in blocks of about ``size`` bytes of whole texts."""
    data, offsets = text_bytes(column)
    for first, last in row_chunks(offsets, size):
        chunks, own = [], offsets[first : last + 1]
        for a, b in row_chunks(own):
            chunks.append(_chunk_pieces(data[own[a] : own[b]], own[a : b + 1] - own[a]))
        codes, distinct = pd.factorize(np.concatenate([c[2] for c in chunks]))
        shown = np.empty(len(distinct), dtype=np.int64)
        shown[codes[::-1]] = np.arange(len(codes))[::-1]
        words = list(itertools.chain.from_iterable(c[3] for c in chunks))
        parts, rows, named, before = [], [np.zeros(1, dtype=np.int64)], 0, 0
        for texts, own_codes, own_distinct, _ in chunks:
            parts.append(codes[named : named + len(own_distinct)].astype(np.int32)[own_codes])
            rows.append(texts[1:] + before)
            named, before = named + len(own_distinct), before + len(own_codes)
        yield Pieces(first, last, np.concatenate(rows), np.concatenate(parts), [words[i] for i in shown.tolist()])


class Lists(NamedTuple):
    """Number lists by their codes: where each one starts in ``values``, and how long it is."""

    values: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, lists: list) -> Lists:
        counts = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
        values = np.fromiter(itertools.chain.from_iterable(lists), dtype=np.int32, count=counts.sum())
        return cls(values, np.cumsum(counts) - counts, counts)


def joined(lists: Lists, codes: np.ndarray, rows: np.ndarray) -> pa.ListArray:
    """For each row, the lists its codes name, laid end to end."""
    counts = lists.counts[codes]
    bounds = np.concatenate([[0], np.cumsum(counts)])[rows].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(lists.values[ranges(lists.starts[codes], counts)]))
