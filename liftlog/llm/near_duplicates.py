"""Near-duplicate documents by HyperMinHash sketches of their word shingles.

A document's shingle hashes are dealt into buckets by their leading bits; each
bucket keeps its smallest hash in 16 bits, as a count of leading zeros and the
bits after the first one. Empty buckets of short documents borrow a register
from a filled one in an order fixed per bucket, which keeps the probability
that two documents agree near their Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlog.llm.links import Banding, linked_components
from liftlog.llm.words import NON_SPACE, binary_column, distinct_in_rows, mixed, row_chunks, shingle_hashes, split_words, text_bytes
from liftlog.llm.work import saved

SHINGLE_WORDS = 5
BUCKET_BITS = 8
MANTISSA_BITS = 10

# A pair at a similarity of 0.85 misses all bands with probability 1e-6.
# Two unrelated registers agree if their leading zeros do (about one time in
# three for sets of like size) and then all their mantissa bits.
BANDING = Banding(bands=36, width=7, hashes=1 << BUCKET_BITS, link_numerator=85, chance=2.0**-MANTISSA_BITS / 3)

_BUCKETS = 1 << BUCKET_BITS
_LENDERS = np.argsort(mixed(np.arange(_BUCKETS * _BUCKETS, dtype=np.uint64)).reshape(_BUCKETS, _BUCKETS), axis=1)


def hyperminhash(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """One line of 16-bit registers per row of ascending distinct hashes; no hashes give zeros."""
    registers = np.zeros((len(rows) - 1, _BUCKETS), dtype=np.uint16)
    if not len(hashes):
        return registers
    cell = np.repeat(np.arange(len(rows) - 1) << BUCKET_BITS, np.diff(rows)) + (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    rest = (hashes[first] << np.uint64(BUCKET_BITS)) >> np.uint64(BUCKET_BITS)
    length = np.frexp(rest.astype(np.float64))[1]
    shift = length - 1 - MANTISSA_BITS
    right, left = np.maximum(shift, 0).astype(np.uint64), np.maximum(-shift, 0).astype(np.uint64)
    mantissa = ((rest >> right) << left) & np.uint64((1 << MANTISSA_BITS) - 1)
    zeros = np.minimum(64 - BUCKET_BITS - length, 62).astype(np.uint64) + np.uint64(1)
    registers.reshape(-1)[cell[first]] = (zeros << np.uint64(MANTISSA_BITS)) | mantissa
    filled = registers.copy()
    row, bucket = np.nonzero(registers == 0)
    for step in range(_BUCKETS):
        lent = filled[row, _LENDERS[bucket, step]]
        registers[row, bucket] = lent
        row, bucket = row[lent == 0], bucket[lent == 0]
        if not len(row):
            break
    return registers


def _shingle_sets(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(column)
    for first, last in row_chunks(offsets):
        own = offsets[first : last + 1]
        words = split_words(data[own[0] : own[-1]], own - own[0], NON_SPACE)
        yield first, last, *distinct_in_rows(*shingle_hashes(words.hashes, words.rows, SHINGLE_WORDS))


def _set_keys(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """One number for each set: equal sets, and in practice only they, have the same."""
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(mixed(hashes), out=total[1:])
    return mixed(total[rows[1:]] - total[rows[:-1]] + np.diff(rows).astype(np.uint64)).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, hashes, rows in _shingle_sets(batch[1]):
            registers = hyperminhash(hashes, rows)
            columns = [
                batch[0].slice(first, last - first),
                pa.array(np.diff(rows)),
                pa.array(_set_keys(hashes, rows)),
                binary_column(registers.reshape(-1), np.arange(len(rows)) * _BUCKETS),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "node", "registers"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, hashes, rows in _shingle_sets(batch[0]):
            yield pa.RecordBatch.from_arrays([pa.array(_set_keys(hashes, rows)), binary_column(hashes, rows)], ["node", "items"])


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", banding: Banding = BANDING) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of 0.85 or more.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. Returns (id, n_shingles, component_id, kept) for each input row:
    ``component_id`` is the smallest id reachable over links, and the document
    that has this id is kept. Documents of fewer than five words are compared as
    one shingle. Null and wordless texts are linked with nothing. Rows with a
    null id take part, but cannot be a component's id; a component of such rows
    alone has none, and they are kept. An id on several rows stands for each
    of them. No documents give no rows.
    """
    ids = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketched = saved(texts.mapInArrow(_sketch, f"id {ids}, n_shingles bigint, node bigint, registers binary"), "sketches")
    filled = sketched.where("n_shingles > 0")
    sketches = saved(filled.groupBy("node").agg(F.min("id").alias("id"), F.first("n_shingles").alias("size"), F.first("registers").alias("registers")), "distinct")

    def sets_of(nodes: DataFrame) -> DataFrame:
        wanted = sketches.join(nodes, "node", "left_semi").select("id")
        nulls = F.col("id").isNull()
        own = texts.where(~nulls).join(wanted, "id", "left_semi").unionByName(texts.where(nulls))
        sets = own.select("text").mapInArrow(_full_sets, "node bigint, items binary")
        return sets.join(nodes, "node", "left_semi").dropDuplicates(["node"])

    roots = linked_components(sketches, sets_of, banding)
    groups = sketches.select("node", "id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = groups.groupBy("root").agg(F.min("id").alias("component_id"))
    groups = groups.join(least, "root").select("node", "component_id")
    alone = sketched.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    result = filled.select("id", "n_shingles", "node").join(groups, "node").select("id", "n_shingles", "component_id").unionByName(alone)
    return result.select(F.col("id").alias(id_column), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def near_duplicates_job(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
