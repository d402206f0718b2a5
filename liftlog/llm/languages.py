"""Language identification by interpolated Kneser-Ney character models.

Each language has a model of four-character sequences. All models share one
table per sequence length: sorted hashes, with a row of log probabilities, one
for each language. A text goes to the language that gives it the lowest
cross-entropy a character. How much higher than usual that value may be before
a text is rejected is measured on documents that the counts have not seen.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlog.llm.pretokens import LETTER, _classes
from liftlog.llm.words import mixed, row_chunks, text_bytes

ORDER = 4

# Labelled documents a language is learnt from, at most; the rest only cost time.
SAMPLE_DOCUMENTS = 1000

# Languages with fewer drawn documents keep them all for their counts and calibrate nothing.
CALIBRATION_DOCUMENTS = 10

# The share of each model that is the average of all languages. It bounds what
# a few foreign letters, as in a quotation, can cost the text's main language.
BACKGROUND = 0.2

# Texts are rejected at so many times the usual distance from a language.
REJECT_FROM = 3

UNKNOWN = "und"

_STEP = np.uint64(0x9E3779B97F4A7C15)


class LanguageModel(NamedTuple):
    languages: list[str]
    keys: list[np.ndarray]  # per length from 1: sorted hashes of the sequences
    log_p: list[np.ndarray]  # their log probability in each language
    log_rest: list[np.ndarray]  # as a context: the log weight left for shorter sequences
    unseen: float
    usual: np.ndarray  # the mean cross-entropy of each language's own texts
    spread: float  # how far nearly all texts stay from it


@functools.cache
def _folded() -> np.ndarray:
    """Each character in lower case, or a space if it is no letter."""
    table = np.full(0x110000, 0x20, dtype=np.uint32)
    letters = np.flatnonzero(_classes() == LETTER)
    table[letters] = [ord(low) if len(low := chr(c).lower()) == 1 else c for c in letters.tolist()]
    return table


@functools.cache
def _symbols() -> np.ndarray:
    return mixed(_folded().astype(np.uint64) + np.uint64(1))


def _folded_texts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Chunks of folded texts, each behind ORDER - 1 spaces and with single spaces inside."""
    data, offsets = text_bytes(column)
    for first, last in row_chunks(offsets):
        own = data[offsets[first] : offsets[last]]
        chars = np.frombuffer(own.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        leads = np.concatenate([[0], np.cumsum((own & 0xC0) != 0x80)])
        texts = leads[offsets[first : last + 1] - offsets[first]]
        folded = _folded()[chars]
        space = folded == 0x20
        keep = ~space
        keep[1:] |= ~space[:-1]
        keep[texts[:-1][texts[:-1] < len(chars)]] = True
        kept = np.concatenate([[0], np.cumsum(keep)])[texts]
        lead = np.repeat(kept[:-1], ORDER - 1)
        yield first, last, np.insert(folded[keep], lead, 0x20), kept + (ORDER - 1) * np.arange(len(kept))


def _sequence_keys(symbols: np.ndarray) -> list[np.ndarray]:
    """For each length, the hash of the sequence that ends at each character."""
    keys = [symbols]
    for _ in range(ORDER - 1):
        longer = symbols.copy()
        longer[1:] += _STEP * keys[-1][:-1]
        keys.append(longer)
    return keys


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, chars, texts in _folded_texts(batch["text"]):
            text = chars.tobytes().decode("utf-32-le")
            keys = _sequence_keys(_symbols()[chars])[-1]
            for row in range(last - first):
                lang = batch["lang"][first + row].as_py()
                start = texts[row] + ORDER - 1
                _, at, n = np.unique(keys[start : texts[row + 1]], return_index=True, return_counts=True)
                grams = [text[start + i - ORDER + 1 : start + i + 1] for i in at.tolist()]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(grams, pa.string()), pa.array(n)], ["lang", "gram", "n"])


def _gram_keys(grams: pd.Index, length: int) -> np.ndarray:
    chars = np.frombuffer("".join(grams).encode("utf-32-le"), dtype=np.uint32).reshape(-1, length)
    key = np.zeros(len(chars), dtype=np.uint64)
    for i in range(length):
        key = key * _STEP + _symbols()[chars[:, i]]
    return key


def _estimate(counts: pd.DataFrame) -> tuple[list, list, list, float]:
    """Interpolated Kneser-Ney estimates from counts (sequence x language) of the longest length."""
    by_length = [counts]
    for _ in range(ORDER - 1):
        longer = by_length[0]
        by_length.insert(0, (longer > 0).astype(np.int64).groupby(longer.index.str[1:]).sum())
    unseen = 1.0 / (len(by_length[0]) + 1)
    keys, log_p, rests, shorter = [], [], [], None
    for length, seen in enumerate(by_length, 1):
        ones, twos = (seen == 1).sum(), (seen == 2).sum()
        discount = ((ones + 0.5) / (ones + 2 * twos + 1)).clip(0.1, 0.9)
        context = seen.index.str[:-1]
        total = seen.groupby(context).sum()
        rest = ((seen > 0).groupby(context).sum() * discount / total).where(total > 0, 1.0)
        below = shorter.loc[seen.index.str[1:]].to_numpy() if length > 1 else unseen
        p = (seen - discount).clip(lower=0).to_numpy() / total.loc[context].clip(lower=1).to_numpy() + rest.loc[context].to_numpy() * below
        shorter = pd.DataFrame(p, index=seen.index, columns=seen.columns)
        key = _gram_keys(seen.index, length)
        order = np.argsort(key)
        keys.append(key[order])
        shared = (1 - BACKGROUND) * p + BACKGROUND * p.mean(axis=1, keepdims=True)
        log_p.append(np.log(shared)[order].astype(np.float32))
        rests.append(rest)
    log_rest = [np.log(rests[n + 1].reindex(by_length[n].index).fillna(1.0).to_numpy()) for n in range(ORDER - 1)]
    log_rest = [x[np.argsort(_gram_keys(by_length[n].index, n + 1))].astype(np.float32) for n, x in enumerate(log_rest)]
    return keys, log_p, log_rest, float(np.log(unseen))


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


def cross_entropies(model: LanguageModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's cross-entropy a character in every language, and its number of characters.

    A text without letters has 0 characters.
    """
    entropies = np.zeros((len(column), len(model.languages)))
    lengths = np.zeros(len(column), dtype=np.int64)
    for first, last, chars, texts in _folded_texts(column):
        keys = _sequence_keys(_symbols()[chars])
        codes, distinct = pd.factorize(keys[-1])
        at, found = (x[codes] for x in _find(model.keys[-1], distinct))
        score = model.log_p[-1][at]
        left = np.flatnonzero(~found)
        score[left] = 0
        for length in range(ORDER - 1, 0, -1):
            context, known = _find(model.keys[length - 1], keys[length - 1][left - 1])
            score[left[known]] += model.log_rest[length - 1][context[known]]
            at, found = _find(model.keys[length - 1], keys[length - 1][left])
            score[left[found]] += model.log_p[length - 1][at[found]]
            left = left[~found]
        score[left] += model.unseen
        starts = texts[:-1] + ORDER - 1
        score[(starts[:, None] - np.arange(1, ORDER)).reshape(-1)] = 0  # the spaces before each text
        total = np.add.reduceat(score, texts[:-1], axis=0, dtype=np.float64)
        letters = np.concatenate([[0], np.cumsum(chars != 0x20)])
        n = np.where(letters[texts[1:]] > letters[starts], texts[1:] - starts, 0)
        entropies[first:last] = -total / np.maximum(n, 1)[:, None]
        lengths[first:last] = n
    return entropies, lengths


def _excess(entropy: np.ndarray, usual: np.ndarray, length: np.ndarray) -> np.ndarray:
    return (entropy - usual) / (1 + 10 / np.sqrt(np.maximum(length, 1)))


def learn_languages(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", sample: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn a model of each language in ``labelled``.

    About ``sample`` whole documents a language are drawn by a hash of their id;
    a fifth of them only calibrates the rejection, unless a language has too
    few to spare. Rows with a null id, text or
    language are left out. Without any labelled text the model has no language.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).dropna()
    share = rows.groupBy("lang").agg(F.least(F.lit(1.0), sample / F.count("*")).alias("share"), F.least(F.lit(sample), F.count("*")).alias("n"))
    place = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    drawn = rows.join(F.broadcast(share), "lang").where(place < F.col("share")).drop("share")
    calibrates = (F.pmod(F.xxhash64("id", F.lit("calibration")), F.lit(5)) == 0) & (F.col("n") >= CALIBRATION_DOCUMENTS)
    counts = drawn.where(~calibrates).select("lang", "text").mapInArrow(_count, "lang string, gram string, n bigint")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if counts.empty:
        return LanguageModel([], [], [], [], 0.0, np.zeros(0), 1.0)
    table = counts.pivot(index="gram", columns="lang", values="n").fillna(0).astype(np.int64)
    model = LanguageModel(list(table.columns), *_estimate(table), np.zeros(len(table.columns)), 1.0)
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entropies, lengths = cross_entropies(shared.value, batch["text"])
            own = [shared.value.languages.index(x) if x in shared.value.languages else -1 for x in batch["lang"].to_pylist()]
            values = entropies[np.arange(len(own)), own]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), pa.array(values), pa.array(lengths)], ["own", "entropy", "length"])

    seen = drawn.where(calibrates).select("lang", "text").mapInArrow(measure, "own int, entropy double, length bigint").where("own >= 0 AND length > 0").toPandas()
    if seen.empty:
        return model._replace(usual=np.full(len(model.languages), -model.unseen))
    usual = seen.groupby("own")["entropy"].median().reindex(range(len(model.languages))).fillna(seen["entropy"].median()).to_numpy()
    excess = _excess(seen["entropy"].to_numpy(), usual[seen["own"]], seen["length"].to_numpy())
    return model._replace(usual=usual, spread=max(0.05, float(np.quantile(np.abs(excess), 0.995))))


def identify_languages(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Predict each whole text's language, as (id, lang_pred, score, rejected).

    ``score`` is near 1 if one language fits far better than the others and as
    well as its own texts usually do, and near 0 for a text like none of them.
    ``rejected`` marks the latter. Null texts and texts without a letter are
    ``und`` with score 0, and rejected, as are all texts if the model has no
    language. Every input row gives one row; ids are passed through.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            best, score, rejected = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows), np.ones(batch.num_rows, dtype=bool)
            if model.languages:
                entropies, lengths = cross_entropies(model, batch["text"])
                choice = entropies.argmin(axis=1)
                least = entropies.min(axis=1)
                fit = _excess(least, model.usual[choice], lengths) / model.spread
                # Characters are far from independent, so a long text counts as fifty.
                others = np.exp(np.minimum(lengths, 50)[:, None] * (least[:, None] - entropies)).sum(axis=1)
                known = lengths > 0
                best = np.where(known, choice, best)
                score = np.where(known, 1 / others / (1 + np.exp(np.clip(8 * (fit - REJECT_FROM), -50, 50))), 0.0)
                rejected = ~known | (fit > REJECT_FROM)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(names[best], pa.string()), pa.array(score), pa.array(rejected)], ["id", "lang_pred", "score", "rejected"])

    ids = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(predict, f"id {ids}, lang_pred string, score double, rejected boolean").withColumnRenamed("id", id_column)


def held_out(id_column: str = "doc_id"):
    """True for the quarter of ids that are never learnt from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2


def languages_job(spark, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = learn_languages(documents.where(~held_out()))
    return identify_languages(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
