"""Licence texts inside documents: winnowed fingerprints find them, alignment measures them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlog.llm.words import ALPHANUMERIC, row_chunks, shingle_hashes, split_words, text_bytes

# How works name their licence, by its SPDX identifier.
NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "GNU AGPL v3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0 license", "Apache 2.0 license"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-clause BSD license", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-clause BSD license", "New BSD License"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC0-1.0": ("CC0 1.0", "Creative Commons Zero v1.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3"),
    "ISC": ("the ISC License", "an ISC license"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPL v2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "GNU LGPL v3"),
    "MIT": ("the MIT License", "an MIT license", "is MIT licensed"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"),
}

# Words that often lead up to the name and then belong to the notice.
LEADS = ("", "Licensed under", "Licensed under the", "Released under", "Released under the", "This work is licensed under the")

# Sentences that stand for a licence, and what in them has to match word for word.
SENTENCES = (
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
     " documentation files (the \"Software\"), to deal in the Software without restriction", ()),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
     " following conditions are met", ()),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", ()),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("Mozilla Public License, v. 2.0",)),
    ("Unlicense", "This is free and unencumbered software released into the public domain", ()),
    *(
        (f"{short}-{version}", f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software"
         f" Foundation, either version {version.removesuffix('.0')} of the License", (name, f"version {version.removesuffix('.0')} of"))
        for short, name, versions in (
            ("GPL", "GNU General Public License", ("2.0", "3.0")),
            ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
            ("AGPL", "GNU Affero General Public License", ("3.0",)),
        )
        for version in versions
    ),
)


class Notice(NamedTuple):
    license: str
    text: str
    exact: tuple[str, ...] = ()  # parts of the text that have to match word for word


def common_notices() -> list[Notice]:
    """Names of the common licences with and without their leads, SPDX lines, and well-known sentences."""
    named = [Notice(key, f"{lead} {name}", (name,)) for key, names in NAMES.items() for name in names for lead in LEADS if not (lead.endswith(" the") and name.startswith(("the ", "an ", "is ")))]
    lines = [Notice(key, f"SPDX-License-Identifier: {key}", (f"Identifier: {key}",)) for key in (*NAMES, "Unlicense")]
    return [*named, *lines, *(Notice(*x) for x in SENTENCES)]


SHINGLE_WORDS = 3
WINNOW = 2
BAND = 8
COVERAGE = 0.9


def _words(column: pa.Array):
    data, offsets = text_bytes(column)
    for first, last in row_chunks(offsets):
        own = data[offsets[first] : offsets[last]]
        yield first, own, offsets[first : last + 1] - offsets[first], split_words(own, offsets[first : last + 1] - offsets[first], ALPHANUMERIC)


def winnowed(hashes: np.ndarray, window: int) -> list[int]:
    """Positions of the smallest hash of every ``window`` consecutive ones, the last of ties."""
    if len(hashes) <= window:
        return [int(np.argmin(hashes))] if len(hashes) else []
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)[:, ::-1]
    return np.unique(np.arange(len(views)) + window - 1 - views.argmin(axis=1)).tolist()


def align(text: list, template: list, band: int) -> tuple[int, int, int]:
    """The longest common word sequence near the diagonal: (words, first, last + 1) in ``text``."""
    best = {j: (0, 0, 0) for j in range(-1, len(text))}
    for i, word in enumerate(template):
        row = {}
        for j in range(max(0, i - band), min(len(text), i + 2 * band + 1)):
            options = [best.get(j, (0, 0, 0)), row.get(j - 1, (0, 0, 0))]
            if text[j] == word:
                n, first, _ = best.get(j - 1, (0, 0, 0))
                options.append((n + 1, first if n else j, j + 1))
            row[j] = max(options, key=lambda x: (x[0], x[1] - x[2]))
        best = row
    return max(best.values(), key=lambda x: (x[0], x[1] - x[2]), default=(0, 0, 0))


def _holds(words: list, part: list) -> bool:
    return any(words[i : i + len(part)] == part for i in range(len(words) - len(part) + 1))


def find_licenses(
    documents: DataFrame, notices: Iterable[Notice] | None = None, id_column: str = "doc_id", text_column: str = "text", coverage: float = COVERAGE
) -> DataFrame:
    """Find licence notices in every whole text, as (id, license, coverage, start_char, end_char).

    ``coverage`` is the share of the notice's words found in order, and at
    least the argument of that name; at most as many words may stand between
    them as may be missing. What a notice calls exact must be there word for
    word, in at least three words if it is to be found by them. Of notices
    that match overlapping words, the one with the most words found is
    reported. Each occurrence gives a row, also in repeated rows and in texts
    of any length; null and empty texts, texts without a notice and empty
    tables give none. Ids are passed through, and other columns are not read.
    """
    notices = common_notices() if notices is None else list(notices)
    hashed = lambda text: next(_words(pa.array([text], pa.string())))[3].hashes
    known, exact, index = [], [], defaultdict(list)
    for number, notice in enumerate(notices):
        words, parts = hashed(notice.text), [hashed(x).tolist() for x in notice.exact]
        known.append(words.tolist())
        exact.append(parts)
        # An exact part finds the notice, as its other words are often those of many notices.
        longest = max(parts, key=len, default=[])
        first, size = 0, len(words)
        if len(longest) >= SHINGLE_WORDS:
            first = next(i for i in range(len(words)) if known[-1][i : i + len(longest)] == longest)
            size = len(longest)
        shingles, _ = shingle_hashes(words[first : first + size], np.array([0, size]), SHINGLE_WORDS)
        for place in winnowed(shingles, len(shingles) if parts else WINNOW):
            index[int(shingles[place])].append((number, first + place))
    prints = np.array(sorted(index), dtype=np.uint64)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for first_row, own, texts, words in _words(batch["text"]):
                shingles, rows = shingle_hashes(words.hashes, words.rows, SHINGLE_WORDS)
                hits = np.flatnonzero(np.isin(shingles, prints))
                starts = defaultdict(set)
                for at, row in zip(hits.tolist(), (np.searchsorted(rows, hits, side="right") - 1).tolist()):
                    for template, place in index[int(shingles[at])]:
                        starts[row].add((template, at - int(rows[row]) - place))
                for row, places in starts.items():
                    matches, low, high = [], int(words.rows[row]), int(words.rows[row + 1])
                    for template, start in places:
                        a = max(low, low + start - BAND)
                        n, first, last = align(words.hashes[a : min(high, low + start + len(known[template]) + BAND)].tolist(), known[template], 2 * BAND)
                        size, found_words = len(known[template]), words.hashes[a + first : a + last].tolist()
                        if n >= coverage * size and last - first <= size / coverage and all(_holds(found_words, x) for x in exact[template]):
                            matches.append((n, n / len(known[template]), template, a + first, a + last))
                    taken: list[tuple[int, int]] = []
                    for n, share, template, first, last in sorted(set(matches), key=lambda m: (-m[0], -m[1], m[2], m[3])):
                        if all(last <= a or b <= first for a, b in taken):
                            taken.append((first, last))
                            chars = lambda end: len(own[texts[row] : end].tobytes().decode("utf-8"))
                            found.append((first_row + row, notices[template].license, share, chars(words.starts[first]), chars(words.ends[last - 1])))
            columns = list(zip(*found)) or [()] * 5
            types = [pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32()]
            row, *rest = (pa.array(c, t) for c, t in zip(columns, types))
            yield pa.RecordBatch.from_arrays([batch["id"].take(row), *rest], ["id", "license", "coverage", "start_char", "end_char"])

    ids = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = rows.mapInArrow(scan, f"id {ids}, license string, coverage double, start_char int, end_char int")
    return found.withColumnRenamed("id", id_column)


def licenses_job(spark, sf_dir: str) -> DataFrame:
    """Licence notices in the ``documents`` table."""
    return find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
