"""Token ids in Parquet files that allow selective reads of metadata and of ids.

A file's rows are documents in ascending id order: (id, part, start_in_part,
n_tokens, tokens). The narrow columns can be read without the ids; a range of
documents is found by the row groups' and pages' bounds of the id column. Ids
are dictionary-encoded, which packs a vocabulary of 50,000 into 16 bits before
compression; narrow columns fall back to delta encoding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from liftlog.config import new_run_root
from liftlog.llm.tokens import encode_blocks, packed, unpacked, whole_blocks
from liftlog.llm.work import saved, shuffles_deleted, tidied

# Text that a task cuts into words at once; less text takes less memory and repeats more words.
BLOCK_BYTES = 8 << 20

FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}


def _with_end(end_id: int):
    """Pack each document's ids and ``end_id``, which shuffles far less than plain ids."""

    def pack(tokens: pa.ListArray) -> pa.Array:
        ids, bounds = tokens.values.to_numpy(), tokens.offsets.to_pylist()
        return pa.array([packed(np.append(ids[a:b], end_id)) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())

    return pack


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's ids, their number, and how many stand before them in its part."""
    start = 0
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            rows = batch.slice(at, 1000)
            ids = [unpacked(x.as_buffer().to_pybytes()).astype(np.int32) for x in rows["packed"]]
            counts = np.array([len(x) for x in ids])
            ends = np.cumsum(counts)
            tokens = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(np.concatenate(ids)))
            columns = [rows["id"], rows["part"], pa.array(start + ends - counts), pa.array(counts), tokens]
            yield pa.RecordBatch.from_arrays(columns, ["id", "part", "start_in_part", "n_tokens", "tokens"])
            start += int(ends[-1])


@tidied
def encode_with_end(documents: DataFrame, tokenizer_json: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every whole text's ids and then ``end_id``, packed, as a stored table of (id, tie, packed).

    Each distinct word of the corpus is encoded once. Texts are cut into words
    once, and the blocks of words are kept until the ids are joined back.
    ``tie`` orders the rows of a repeated id: it is their text, and null for others.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    repeated = saved(texts.groupBy(F.col("id").alias("again")).count().where("count > 1").drop("count").withColumn("tied", F.lit(True)), "repeated-ids")
    tie = F.when(F.col("tied"), F.col("text")).alias("tie")
    texts = texts.join(repeated, F.col("id").eqNullSafe(F.col("again")), "left").select(F.struct("id", tie).alias("id"), "text")
    ids = texts.schema["id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def new_encoder():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.encode_special_tokens = True
        return lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    columns = f"block bigint, ids array<{ids}>, rows array<int>, codes binary, words array<string>"
    blocks = saved(texts.mapInArrow(lambda batches: whole_blocks(batches, BLOCK_BYTES), columns), "word-blocks")
    words = blocks.select("block", F.posexplode("words").alias("code", "word"))
    encoded = encode_blocks(words, blocks.drop("words"), new_encoder, _with_end(end_id), "binary")
    return encoded.select("id.id", "id.tie", F.col("tokens").alias("packed"))


def write_token_files(
    documents: DataFrame, path: str, tokenizer_json: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every whole text, append ``end_id`` and write the ids in ascending id order.

    ``tokenizer_json`` is the definition of a byte-level BPE tokenizer. Null and
    empty texts have the end id alone, and a text of any length is encoded
    whole. Null ids come first; rows with the same id are ordered by text.
    An empty table gives files without rows. Other columns are not read.
    """
    encoded = encode_with_end(documents, tokenizer_json, end_id, id_column, text_column)
    ordered = encoded.repartitionByRange("id").sortWithinPartitions("id", "tie").drop("tie").withColumn("part", F.spark_partition_id())
    ids = documents.schema[id_column].dataType.simpleString()
    placed = ordered.mapInArrow(_placed, f"id {ids}, part int, start_in_part bigint, n_tokens bigint, tokens array<int>")
    with shuffles_deleted(documents.sparkSession):
        placed.withColumnRenamed("id", id_column).write.options(**FILE_OPTIONS).parquet(path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Each document's place in the corpus, without reading an id: all but ``tokens``, and ``start``."""
    files = spark.read.parquet(path).drop("tokens")
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return files.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("start_in_part")).drop("before")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with their ids and ``start``, the number of ids of all documents before."""
    files = spark.read.parquet(path)
    parts = read_token_index(spark, path).groupBy("part").agg(F.min("start").alias("before"))
    return files.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("start_in_part")).drop("before")


def checksums(tokens: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids_crc32): the checksum of each document's ids as little-endian 32-bit numbers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["tokens"]
            data = memoryview(ids.values.to_numpy()).cast("B")
            bounds = ids.offsets.to_pylist()
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())], ["id", "start", "n_tokens", "ids_crc32"])

    ids = tokens.schema[id_column].dataType.simpleString()
    rows = tokens.select(F.col(id_column).alias("id"), "start", "n_tokens", "tokens")
    return rows.mapInArrow(check, f"id {ids}, start bigint, n_tokens bigint, ids_crc32 bigint").withColumnRenamed("id", id_column)


def token_file_checksums_job(spark, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ``documents`` as token files, read them back and return each document's place and checksum."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = f"{new_run_root(spark, 'tokens')}/documents"
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, definition, end_id=2)
    return checksums(read_tokens(spark, path))
