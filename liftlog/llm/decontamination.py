"""Benchmark passages inside documents, by a prefix-filtered join on rare words.

A document contains a window of benchmark words only if it contains the
window's rarest word, so windows are joined to documents on that word alone.
Each candidate brings its neighbouring words along, at most a window's length
to either side, and counts only if the whole window matches in place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlog.llm.words import ALPHANUMERIC, mixed, row_chunks, span_hashes, split_words, text_bytes
from liftlog.llm.work import saved

WINDOW_WORDS = 10

# Words that may matter are marked in a table of this many flags, whatever their number.
_FLAGS = 1 << 22


def _item_windows(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for first, last in row_chunks(offsets):
                own = offsets[first : last + 1]
                words = split_words(data[own[0] : own[-1]], own - own[0], ALPHANUMERIC)
                hashes, item, lists = words.hashes.view(np.int64), [], []
                for row, (a, b) in enumerate(zip(words.rows[:-1], words.rows[1:])):
                    for start in range(a, max(a + 1, b - window + 1)) if b > a else ():
                        item.append(first + row)
                        lists.append(hashes[start : min(b, start + window)])
                yield pa.RecordBatch.from_arrays(
                    [batch["item"].take(pa.array(item, pa.int64())), pa.array(lists, pa.list_(pa.int64()))], ["item", "words"]
                )

    return cut


def _flag_table(words: DataFrame) -> np.ndarray:
    flags = np.zeros(_FLAGS, dtype=bool)
    marked = words.select((F.col("word").bitwiseAND(_FLAGS - 1)).cast("int").alias("flag")).distinct().toArrow()
    flags[marked["flag"].to_numpy()] = True
    return flags


def _flagged(flags: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return np.flatnonzero(flags[hashes & np.uint64(_FLAGS - 1)])


def _word_counts(flags: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for first, last in row_chunks(offsets):
                own = offsets[first : last + 1]
                hashes = split_words(data[own[0] : own[-1]], own - own[0], ALPHANUMERIC).hashes
                word, n = np.unique(hashes[_flagged(flags, hashes)].view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], ["word", "n"])

    return count


def _candidates(flags: np.ndarray, window: int):
    reach = np.arange(1 - window, window)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for first, last in row_chunks(offsets):
                own = offsets[first : last + 1]
                chunk, bounds = data[own[0] : own[-1]], own - own[0]
                words = split_words(chunk, bounds, ALPHANUMERIC)
                at = _flagged(flags, words.hashes)
                row = np.searchsorted(words.rows, at, side="right") - 1
                near = at[:, None] + reach
                inside = (near >= words.rows[row, None]) & (near < words.rows[row + 1, None])
                around = np.where(inside, words.hashes.view(np.int64)[np.clip(near, 0, max(0, len(words.hashes) - 1))], 0) if len(at) else near
                lists = np.searchsorted(at, words.rows).astype(np.int32)
                key = span_hashes(mixed(chunk.astype(np.uint64) + np.uint64(1)), bounds[:-1], bounds[1:]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(first, last - first),
                        pa.array(key),
                        pa.array(np.diff(words.rows)),
                        pa.ListArray.from_arrays(pa.array(lists), pa.array(at - words.rows[row])),
                        pa.ListArray.from_arrays(pa.array(lists * len(reach)), pa.array(around.reshape(-1))),
                    ],
                    ["id", "text_key", "n_words", "places", "around"],
                )

    return find


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Report which documents hold any ``window`` consecutive words of a benchmark item.

    Words are runs of digits, letters and non-ASCII characters, with A-Z in
    lower case. An item of fewer words, but not none, has to occur whole.
    Returns (id, n_words, n_hit, items) for each document row: words inside any
    occurrence, and the sorted distinct ids of the items found (both in
    ``text`` columns of the same name). Null and empty texts have no words and
    no hits. An item with a null id counts in ``n_hit`` but cannot be listed.
    Repeated rows are judged each on its own; an empty benchmark finds nothing.
    """
    ids = documents.schema[id_column].dataType.simpleString()
    items = benchmark.schema[item_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    passages = benchmark.select(F.col(item_column).alias("item"), F.col("text"))
    windows = saved(passages.mapInArrow(_item_windows(window), f"item {items}, words array<bigint>").distinct(), "windows")

    vocabulary = _flag_table(windows.select(F.explode("words").alias("word")))
    counts = texts.select("text").mapInArrow(_word_counts(vocabulary), "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    placed = windows.select("words").distinct().select("words", F.posexplode("words").alias("place", "word")).join(counts, "word", "left")
    rarest = placed.groupBy("words").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place")).alias("rare"))
    prefixes = saved(rarest.select("words", F.col("rare.word").alias("word"), F.col("rare.place").alias("place")), "prefixes")

    found = saved(
        texts.mapInArrow(
            _candidates(_flag_table(prefixes), window), f"id {ids}, text_key bigint, n_words bigint, places array<bigint>, around array<bigint>"
        ),
        "candidates",
    )
    width = 2 * window - 1
    candidates = found.select("id", "text_key", "around", F.posexplode("places").alias("i", "at"))
    candidates = candidates.select("id", "text_key", "at", F.slice("around", F.col("i") * width + 1, F.lit(width)).alias("around"))
    candidates = candidates.withColumn("word", F.element_at("around", window)).distinct()
    matches = candidates.join(prefixes, "word").where(F.slice("around", window - F.col("place"), F.size("words")) == F.col("words"))
    start = F.col("at") - F.col("place")
    spans = matches.select("id", "text_key", start.alias("start"), (start + F.size("words")).alias("end"), "words")
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end")),
        lambda seen, s: F.struct(
            (seen["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(seen["end"], s["start"]))).alias("n"), F.greatest(seen["end"], s["end"]).alias("end")
        ),
        lambda seen: seen["n"],
    )
    hits = spans.groupBy("id", "text_key").agg(covered.alias("n_hit"))
    named = spans.select("id", "text_key", "words").distinct().join(windows, "words")
    named = named.groupBy("id", "text_key").agg(F.array_sort(F.collect_set("item")).alias("items"))
    judged = found
    for part, column in ((hits, "n_hit"), (named, "items")):
        part = part.select(F.col("id").alias("own"), F.col("text_key").alias("own_key"), column)
        same = F.col("id").eqNullSafe(F.col("own")) & (F.col("text_key") == F.col("own_key"))
        judged = judged.join(part, same, "left").drop("own", "own_key")
    return judged.select(
        F.col("id").alias(id_column),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast(f"array<{items}>")).alias("items"),
    )


def benchmark_overlap_job(spark, sf_dir: str) -> DataFrame:
    """Documents that hold passages of the ``benchmark`` table, with a digest of the item ids."""
    found = benchmark_overlap(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
