"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

Characters are hashed to a few symbols. Two words that are one edit apart are
then equal or one edit apart as symbol strings as well, and such a string has
far fewer neighbours than a word over its whole alphabet. Each word's
neighbourhood is generated, joined with the vocabulary's symbol strings, and
the pairs found are verified on the words themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlog.llm.words import mixed
from liftlog.llm.work import saved, tidied

# Latin letters of the first 256 characters; only A-Z are put in lower case.
LETTERS = "A-Za-zÀ-ÿ"

# Neighbourhoods are generated for words of so many characters together.
CHUNK_CHARACTERS = 1 << 17

# Symbol strings are hashed as polynomials in this odd number, so that an edit changes one term and shifts the rest.
_BASE = 0x9E3779B97F4A7C15


def document_words(documents: DataFrame, min_letters: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, word) for each run of at least ``min_letters`` letters in the whole texts, repeated ones included.

    A null text has no words; a null id is kept.
    """
    lower = F.translate(text_column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lower, F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    return documents.select(F.col(id_column), F.explode(runs).alias("word"))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of words of equal length and their code points, a row a word, in parts of bounded size."""
    texts = words.to_pylist()
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        step = max(1, CHUNK_CHARACTERS // max(1, int(length)))
        for part in np.split(places, range(step, len(places), step)):
            points = np.frombuffer("".join(texts[i] for i in part).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
            yield part, points.reshape(len(part), length)


def _hashed(points: np.ndarray, symbols: int, neighbours: bool) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """(row, hash, whether unedited) of the words' symbol strings and, if wanted, of those one edit below them.

    Being one edit apart works both ways, so one word of a pair is enough to find
    it. A string's deletions lead to shorter ones, and its replacements by smaller
    symbols to the others of its length. Each edit is made once: of a run of equal
    symbols, only the last is deleted.
    """
    rows, length = points.shape
    string = (mixed(points.astype(np.uint64)) % np.uint64(symbols)).astype(np.int64)
    value = mixed(np.arange(1, symbols + 1, dtype=np.uint64))
    power = np.full(length + 1, _BASE, dtype=np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)
    before = np.zeros((rows, length + 1), dtype=np.uint64)
    np.cumsum(value[string] * power[:-1], axis=1, out=before[:, 1:])
    total = before[:, -1:]
    key = lambda polynomial, n: mixed(polynomial + np.uint64(n)).view(np.int64)
    yield np.arange(rows), key(total[:, 0], length), True
    if not neighbours:
        return
    last = np.ones(string.shape, dtype=bool)
    last[:, :-1] = string[:, :-1] != string[:, 1:]
    row, at = np.nonzero(last)
    rest = (total[row, 0] - before[row, at + 1]) * np.uint64(pow(_BASE, -1, 1 << 64))
    yield row, key(before[row, at] + rest, length - 1), False
    for symbol in range(symbols - 1):
        row, at = np.nonzero(string > symbol)
        yield row, key(total[row, 0] + (value[symbol] - value[string[row, at]]) * power[at], length), False


def _symbol_strings(symbols: int, neighbours: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, points in _by_length(batch[0]):
                for row, hashes, unedited in _hashed(points, symbols, neighbours):
                    own = batch.take(pa.array(places[row]))
                    columns = [own[0], own[1], pa.array(hashes), pa.array(np.full(len(row), unedited))]
                    yield pa.RecordBatch.from_arrays(columns, ["word", "n", "string", "unedited"])

    return run


def similar_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words that are one edit apart, in both directions, as (word, n, near, near_n).

    ``vocabulary`` has one row (word, n) for each distinct word. The number of
    symbols grows with the vocabulary, so that few words share a symbol string.
    """
    symbols = max(4, round(vocabulary.count() ** (1 / 6)))
    schema = "word string, n bigint, string bigint, unedited boolean"
    words = vocabulary.select("word", "n")
    known = words.mapInArrow(_symbol_strings(symbols, False), schema).select("string", F.col("word").alias("near"), F.col("n").alias("near_n"))
    edited = words.mapInArrow(_symbol_strings(symbols, True), schema)
    once = ~F.col("unedited") | (F.col("word") < F.col("near"))
    pairs = edited.join(known, "string").where(once & (F.levenshtein("word", "near", 1) == 1)).select("word", "n", "near", "near_n")
    pairs = saved(pairs, "pairs")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow (word, form) links to the last form, as (word, root); every round doubles the steps taken."""
    links = saved(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not links.where("moved").isEmpty():
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        root = F.coalesce("further", "root").alias("root")
        links = saved(links.join(further, "root", "left").select("word", root, F.col("further").isNotNull().alias("moved")), "roots")
    return links.drop("moved")


@tidied
def group_spellings(words: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Map rare spellings to the common word that they are one edit away from.

    ``words`` has a column ``word`` with a row for each occurrence. Words of
    ``min_letters`` characters and ``min_count`` occurrences take part. Returns
    (word, form, root, n, n_near, form_n) for each: ``n_near`` counts the words
    one edit away, ``form`` is the most frequent of them (the first in code point
    order in a tie) if it is at least ``ratio`` times as frequent as the word, and
    ``root`` is where following forms ends. Without a form, ``form`` and
    ``form_n`` are null and ``root`` is the word. Null words are left out. Letters
    compare exactly. No words give no rows.
    """
    counted = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = saved(counted.where(F.col("n") >= min_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    nearby = similar_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best)
    taken = -F.col("best.n") >= ratio * F.col("n")
    found = vocabulary.join(nearby, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(taken, F.col("best.word")).alias("form"),
        F.when(taken, -F.col("best.n")).alias("form_n"),
    )
    found = saved(found, "forms")
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
