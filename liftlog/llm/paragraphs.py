"""Text that repeats across documents, found by MinHash banding at two grains: lines and passages.

Lines are sketched by many minima and meet in bands. A passage may be part of a
longer line or run over several, so every stretch of PASSAGE_WORDS words counts
as a paragraph too. Its sketch is one minimum, over its runs of RUN_WORDS words:
equal stretches always share it, and neighbouring ones mostly have the same, so a
text has few. Stretches that collide are compared word by word, which gives the
exact extent, and those that overlap form one cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlog.llm.links import Banding, linked_components
from liftlog.llm.words import (
    NON_SPACE,
    Words,
    binary_column,
    distinct_in_rows,
    mixed,
    ranges,
    row_chunks,
    shingle_hashes,
    span_hashes,
    split_words,
    text_bytes,
)
from liftlog.llm.work import saved, tidied

SHINGLE_WORDS = 5
MIN_WORDS = 20

# Every passage of so many words that two documents share is found.
PASSAGE_WORDS = 50
RUN_WORDS = 25
RUN_WINDOW = PASSAGE_WORDS - RUN_WORDS + 1

# 16 bands of three minima, each stored in two 16-bit registers. A pair at a
# similarity of 0.8 misses all bands with probability 1e-5.
HASHES = 48
BANDING = Banding(bands=16, width=6, hashes=HASHES, link_numerator=80)

_SEEDS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def minhash(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The registers of each row of hashes; every row needs at least one."""
    out = np.zeros((len(rows) - 1, HASHES), dtype=np.uint32)
    if len(hashes):
        for k, seed in enumerate(_SEEDS):
            turned = hashes * seed
            least = np.minimum.reduceat(turned ^ (turned >> np.uint64(32)), rows[:-1])
            out[:, k] = mixed(least).astype(np.uint32)
    return out


def _long_paragraphs(batch: pa.RecordBatch, min_words: int) -> Iterator[tuple]:
    """Per chunk: row of the batch, paragraph number, start, end, words and distinct shingles."""
    data, offsets = text_bytes(batch["text"])
    for first, last in row_chunks(offsets):
        own = data[offsets[first] : offsets[last]]
        texts = offsets[first : last + 1] - offsets[first]
        breaks = np.flatnonzero(own == 0x0A) + 1
        bounds = np.union1d(texts, breaks)
        words = split_words(own, bounds, NON_SPACE)
        n_words = np.diff(words.rows)
        long = np.flatnonzero(n_words >= max(1, min_words))
        if not len(long):
            continue
        text = np.searchsorted(texts, bounds[:-1], side="right") - 1
        chars = np.concatenate([[0], np.cumsum((own & 0xC0) != 0x80)])
        ends = words.ends[words.rows[long + 1] - 1]
        starts = words.starts[words.rows[long]]
        number = long - np.searchsorted(bounds, texts[text[long]])
        shift = chars[texts[text[long]]]
        shingles = distinct_in_rows(*shingle_hashes(words.hashes, words.rows, SHINGLE_WORDS))
        kept = np.diff(shingles[1])[long]
        rows = np.concatenate([[0], np.cumsum(kept)])
        at = np.repeat(shingles[1][long] - rows[:-1], kept) + np.arange(rows[-1])
        yield first + text[long], number, chars[starts] - shift, chars[ends] - shift, n_words[long], shingles[0][at], rows


def _keys(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return mixed(np.add.reduceat(mixed(hashes), rows[:-1]) + np.diff(rows).astype(np.uint64)).view(np.int64)


def _word_runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, Words]]:
    """Per chunk: first row, bytes, text starts and words."""
    data, offsets = text_bytes(column)
    for first, last in row_chunks(offsets):
        own = data[offsets[first] : offsets[last]]
        texts = offsets[first : last + 1] - offsets[first]
        yield first, own, texts, split_words(own, texts, NON_SPACE)


def _least_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and hash of the runs that are the least of a stretch of PASSAGE_WORDS words."""
    counts = np.maximum(np.diff(words.rows) - RUN_WORDS + 1, 0)
    at, row = ranges(words.rows[:-1], counts), np.repeat(np.arange(len(counts)), counts)
    if len(at) < RUN_WINDOW:
        return row[:0], at[:0], words.hashes[:0]
    hashes = span_hashes(words.hashes, at, at + RUN_WORDS)
    whole = np.flatnonzero(row[: len(row) - RUN_WINDOW + 1] == row[RUN_WINDOW - 1 :])
    chosen = np.unique(whole + np.lib.stride_tricks.sliding_window_view(hashes, RUN_WINDOW)[whole].argmin(axis=1))
    return row[chosen], at[chosen], hashes[chosen]


def _sketch_passages(min_words: int):
    """Each text's least runs, with ``lines``: which clusters of lines list the run's text already.

    It is null if the run touches a long line that is not listed, or short lines alone.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, own, texts, words in _word_runs(batch["text"]):
                row, at, hashes = _least_runs(words)
                if not len(at):
                    continue
                # Lines are numbered through the chunk; each text starts a new one.
                breaks = np.concatenate([[0], np.cumsum(own == 0x0A)])
                word_row = np.repeat(np.arange(len(texts) - 1), np.diff(words.rows))
                line = breaks[words.starts] + word_row
                n_lines = int(breaks[-1]) + len(texts)
                numbers, clusters = (batch[c].slice(first, len(texts) - 1) for c in ("paragraphs", "clusters"))
                lengths = numbers.value_lengths().fill_null(0).to_numpy()
                listed = numbers.flatten().to_numpy() + np.repeat(breaks[texts[:-1]] + np.arange(len(lengths)), lengths)
                inside = listed < n_lines  # ids that repeat may list lines of another text
                value = np.zeros(n_lines, dtype=np.uint64)
                value[listed[inside]] = mixed(clusters.flatten().to_numpy().view(np.uint64)[inside]) | np.uint64(1)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value, dtype=np.uint64)])
                known = np.concatenate([[0], np.cumsum(value > 0)])
                missing = np.concatenate([[0], np.cumsum((value == 0) & (np.bincount(line, minlength=n_lines) >= min_words))])
                a, b = line[at], line[at + RUN_WORDS - 1] + 1
                free = (missing[b] > missing[a]) | (known[b] == known[a])
                columns = [
                    batch["row"].take(pa.array(first + row)), pa.array((at - words.rows[row]).astype(np.int32)),
                    pa.array(hashes.view(np.int64)), pa.array((sums[b] - sums[a]).view(np.int64), mask=free),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["row", "word", "run", "lines"])

    return sketch


def _with_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs at each row's ``places`` with 32 bits of every word up to RUN_WORDS before and after; 0 stands for none."""
    steps = np.concatenate([np.arange(-1, -RUN_WORDS - 1, -1), np.arange(RUN_WORDS, 2 * RUN_WORDS)])
    for batch in batches:
        for first, _, texts, words in _word_runs(batch["text"]):
            places = batch["places"].slice(first, len(texts) - 1)
            row = np.repeat(np.arange(len(texts) - 1), places.value_lengths().to_numpy())
            word = places.flatten().to_numpy()
            at = words.rows[row] + word
            short = words.hashes.astype(np.uint32) | np.uint32(1)
            near = at[:, None] + steps
            outside = (near < words.rows[row][:, None]) | (near >= words.rows[row + 1][:, None])
            near = np.where(outside, np.uint32(0), short[np.where(outside, 0, near)])
            around = binary_column(near.reshape(-1), np.arange(len(at) + 1) * len(steps))
            columns = [batch["row"].take(pa.array(first + row)), pa.array(word), pa.array(span_hashes(words.hashes, at, at + RUN_WORDS).view(np.int64)), around]
            yield pa.RecordBatch.from_arrays(columns, ["row", "word", "run", "around"])


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How far each run and its first copy agree: from word ``from`` up to ``to`` here, from ``there`` in the first copy."""
    for batch in batches:
        if not batch.num_rows:
            continue
        own, other = (np.frombuffer(b"".join(batch[c].to_pylist()), dtype=np.uint32).reshape(batch.num_rows, 2, RUN_WORDS) for c in ("around", "first_around"))
        before, after = np.logical_and.accumulate((own == other) & (own > 0), axis=2).sum(axis=2).astype(np.int32).T
        word, there = batch["word"].to_numpy(), batch["first_word"].to_numpy()
        numbers = (word - before, word + RUN_WORDS + after, there - before)
        yield pa.RecordBatch.from_arrays([batch["row"], batch["owner"], *map(pa.array, numbers)], ["row", "owner", "from", "to", "there"])


def _joined_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Add ``begin``: where the chain of overlapping spans (from, to) starts that a span belongs to."""
    order = Window.partitionBy(*keys).orderBy("from")
    reached = F.max("to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("begin", F.when(reached.isNull() | (F.col("from") > reached), F.col("from")))
    return spans.withColumn("begin", F.max("begin").over(order.rowsBetween(Window.unboundedPreceding, 0)))


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines and characters of the word spans in each row's ``spans``."""
    for batch in batches:
        for first, own, texts, words in _word_runs(batch["text"]):
            lists = batch["spans"].slice(first, len(texts) - 1)
            row = np.repeat(np.arange(len(texts) - 1), lists.value_lengths().to_numpy())
            start, end, cluster, kept = lists.flatten().flatten()
            start, end = start.to_numpy(), end.to_numpy()
            chars = np.concatenate([[0], np.cumsum((own & 0xC0) != 0x80)])
            breaks = np.concatenate([[0], np.cumsum(own == 0x0A)])
            a, b, text = words.starts[words.rows[row] + start], words.ends[words.rows[row] + end - 1], texts[row]
            numbers = (breaks[a] - breaks[text], chars[a] - chars[text], chars[b] - chars[text], end - start)
            columns = [batch["id"].take(pa.array(first + row)), *(pa.array(x.astype(np.int32)) for x in numbers), cluster, kept]
            yield pa.RecordBatch.from_arrays(columns, ["id", "paragraph", "start_char", "end_char", "n_words", "cluster_id", "kept"])


@tidied
def repeated_passages(texts: DataFrame, lines: DataFrame, min_words: int) -> DataFrame:
    """Passages of ``texts`` (id, text) that other ids hold word for word and ``lines`` does not list.

    ``lines`` is the result of ``repeated_lines`` for the same texts. Every run
    belongs to the smallest id that has it, and copies are measured against that
    one; no two copies are compared with each other.
    """
    ids = texts.schema["id"].dataType.simpleString()
    row = f"row struct<id:{ids},version:bigint>"
    texts = texts.select(F.struct("id", F.xxhash64("text").alias("version")).alias("row"), "text")
    listed = lines.groupBy("id").agg(F.collect_list("paragraph").alias("paragraphs"), F.collect_list("cluster_id").alias("clusters"))
    known = texts.join(listed, F.col("row.id") == listed["id"], "left").select("row", "text", "paragraphs", "clusters")
    sketches = saved(known.mapInArrow(_sketch_passages(min_words), f"{row}, word int, run bigint, lines bigint"), "sketches")
    shared = sketches.groupBy("run").agg(
        F.min("row.id").alias("first"), F.max("row.id").alias("last"),
        F.min("lines").alias("least"), F.max("lines").alias("most"), F.bool_or(F.col("lines").isNull()).alias("free"),
    ).where("first < last AND (free OR least < most)").select("run")
    places = sketches.join(shared, "run").groupBy("row").agg(F.collect_set("word").alias("places"))
    runs = texts.join(places, "row").select("row", "text", "places").mapInArrow(_with_surroundings, f"{row}, word int, run bigint, around binary")
    runs = saved(runs, "surroundings")
    least = runs.groupBy("run").agg(F.min(F.struct("row", "word")).alias("first")).select("run", "first.row", "first.word")
    owners = runs.join(least, ["run", "row", "word"]).dropDuplicates(["run"]).select(
        "run", F.col("row").alias("owner"), F.col("word").alias("first_word"), F.col("around").alias("first_around")
    )
    pairs = runs.join(owners, "run").where("row.id <> owner.id").select("row", "word", "around", "owner", "first_word", "first_around")
    spans = saved(pairs.mapInArrow(_extended, f"{row}, {row.replace('row', 'owner', 1)}, from int, to int, there int"), "spans")
    there = spans.groupBy("owner", "there").agg(F.max(F.col("there") + F.col("to") - F.col("from")).alias("to"))
    there = saved(_joined_spans(there.withColumnRenamed("there", "from"), "owner"), "first-copies")
    cluster = F.xxhash64("owner", "start").alias("cluster_id")
    first = there.groupBy("owner", F.col("begin").alias("start")).agg(F.max("to").alias("to"))
    first = first.select(F.col("owner").alias("row"), F.col("start").alias("from"), "to", cluster, F.lit(True).alias("kept"))
    starts = there.select("owner", F.col("from").alias("there"), F.col("begin").alias("start"))
    copies = _joined_spans(spans.join(starts, ["owner", "there"]).select("row", "from", "to", cluster), "row", "cluster_id")
    copies = copies.groupBy("row", "cluster_id", "begin").agg(F.max("to").alias("to"))
    copies = copies.select("row", F.col("begin").alias("from"), "to", "cluster_id", F.lit(False).alias("kept"))
    found = first.unionByName(copies).groupBy("row").agg(F.collect_list(F.struct("from", "to", "cluster_id", "kept")).alias("spans"))
    schema = f"id {ids}, paragraph int, start_char int, end_char int, n_words int, cluster_id bigint, kept boolean"
    return texts.join(found, "row").select("row.id", "text", "spans").mapInArrow(_located, schema)


@tidied
def repeated_lines(texts: DataFrame, min_words: int, banding: Banding) -> DataFrame:
    """Lines of ``texts`` (id, text) that are alike to a line of another id, with their cluster."""
    ids = texts.schema["id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "paragraph", "start_char", "end_char", "n_words", "size", "node", "registers"]
        for batch in batches:
            for row, number, start, end, n_words, hashes, rows in _long_paragraphs(batch, min_words):
                numbers = [pa.array(x.astype(np.int32)) for x in (number, start, end, n_words, np.diff(rows))]
                registers = binary_column(minhash(hashes, rows).reshape(-1), np.arange(len(rows)) * HASHES)
                columns = [batch["id"].take(pa.array(row)), *numbers, pa.array(_keys(hashes, rows)), registers]
                yield pa.RecordBatch.from_arrays(columns, names)

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, hashes, rows in _long_paragraphs(batch, min_words):
                yield pa.RecordBatch.from_arrays([pa.array(_keys(hashes, rows)), binary_column(hashes, rows)], ["node", "items"])

    schema = f"id {ids}, paragraph int, start_char int, end_char int, n_words int, size int, node bigint, registers binary"
    found = saved(texts.mapInArrow(sketch, schema), "paragraphs")
    sketches = saved(found.groupBy("node").agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("registers").alias("registers")), "distinct")

    def sets_of(nodes: DataFrame) -> DataFrame:
        wanted = sketches.join(nodes, "node", "left_semi").select("id")
        sets = texts.join(wanted, "id", "left_semi").mapInArrow(full_sets, "node bigint, items binary")
        return sets.join(nodes, "node", "left_semi").dropDuplicates(["node"])

    roots = tidied(linked_components)(sketches, sets_of, banding)
    members = found.drop("registers", "size").join(roots, "node", "left").withColumn("cluster_id", F.coalesce("root", "node"))
    clusters = members.groupBy("cluster_id").agg(
        F.min(F.struct("id", "paragraph")).alias("first"), F.max("id").alias("last")
    ).where("first.id < last")
    return members.join(clusters, "cluster_id").select(
        "id", "paragraph", "start_char", "end_char", "n_words", "cluster_id", (F.struct("id", "paragraph") == F.col("first")).alias("kept")
    )


def repeated_paragraphs(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS, banding: Banding = BANDING
) -> DataFrame:
    """List every paragraph or passage that also occurs in another document.

    A paragraph is a line with at least ``min_words`` words. Two are alike if
    their sets of five-word shingles have a Jaccard similarity of 0.8 or more;
    clusters are the components of that relation. A passage is shared word for
    word, wherever its lines break: all of PASSAGE_WORDS words or more are
    found, and some from RUN_WORDS on. It has a row of its own unless all its
    copies lie in paragraphs that are listed and alike, with fewer than
    RUN_WORDS words of shorter lines between them. Returns (id, paragraph, start_char,
    end_char, n_words, cluster_id, kept), where positions are in characters,
    ``paragraph`` is the number of the first line, and ``kept`` marks the one
    copy to keep: the first in the smallest id. Repeats inside a single document
    are left alone; of repeated rows, each lists its own. Texts of any length are
    compared whole, and other columns are not read. Null and empty texts, rows
    with a null id and empty tables give no rows.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    lines = repeated_lines(texts, min_words, banding)
    return lines.unionByName(repeated_passages(texts, lines, min_words)).withColumnRenamed("id", id_column)


def repeated_paragraphs_job(spark, sf_dir: str) -> DataFrame:
    """Paragraphs and passages of the ``documents`` table that repeat across documents."""
    return repeated_paragraphs(spark.read.parquet(f"{sf_dir}/documents.parquet"))
