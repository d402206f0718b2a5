"""Shards of a corpus in random order, by a two-pass external shuffle.

Records are scattered over buckets that fit in memory by a seeded hash. Each
bucket is then put in random order by a seeded Fisher-Yates shuffle and
written. The buckets in turn give one random order of the whole corpus, which
is cut into shards of equal length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftlog.config import new_run_root
from liftlog.llm.runs import run_starts
from liftlog.llm.work import running_starts, saved

BUCKET_BYTES = 32 << 20
# At most so many buckets are left to one task.
BUCKETS_A_TASK = 16


def _pieces(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Batches sorted by ``bucket`` as one table a bucket, or several if it has more than ``limit`` bytes."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        starts = run_starts(table, ["bucket"])
        for first, end in zip(starts, [*starts[1:], table.num_rows]):
            part = table.slice(first, end - first)
            if held and (held[0]["bucket"][0] != part["bucket"][0] or sum(t.nbytes for t in held) + part.nbytes > limit):
                yield pa.concat_tables(held)
                held = []
            held.append(part)
    if held:
        yield pa.concat_tables(held)


def _shuffle(seed: int, limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, position = None, 0
        for table in _pieces(batches, limit):
            if table["bucket"][0].as_py() != bucket:
                bucket, position = table["bucket"][0].as_py(), table["start"][0].as_py()
            order = np.random.default_rng([seed, bucket, position]).permutation(table.num_rows)
            positions = pa.array(position + np.arange(table.num_rows))
            position += table.num_rows
            shuffled = pa.table({"row": table["row"].combine_chunks().take(pa.array(order)), "position": positions})
            yield from shuffled.to_batches(max_chunksize=4096)

    return run


def write_shards(
    documents: DataFrame,
    path: str,
    shards: int = 16,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> None:
    """Write all rows to ``shards`` folders below ``path`` in random order.

    Each folder ``shard=<n>`` holds Parquet files with the input's columns and
    ``slot``, the row's place in its shard from 0 without gaps. Row counts of
    two shards differ by one at most. The same rows and seed give the same
    shards, however the input is split. Rows with null ids or texts are placed
    like any other, and repeated rows stay repeated. Rows that are alike in id
    and text share a bucket; one that outgrows ``bucket_bytes`` is shuffled in
    pieces of that size. Input columns named ``shard`` or ``slot`` are replaced.
    No documents give an empty folder.
    """
    rows = documents.drop("shard", "slot")
    size, rows_in_all = rows.agg(F.sum(F.coalesce(F.octet_length(text_column), F.lit(0)) + 64), F.count("*")).first()
    if not rows_in_all:
        return
    buckets = -(-size // bucket_bytes)
    key = F.xxhash64(F.lit(seed), id_column, text_column)
    keyed = rows.select(F.struct(*rows.columns).alias("row"), key.alias("key"), F.pmod(key, F.lit(buckets)).alias("bucket"))
    # Saved, so that the planner knows its size and need not shuffle the records to join it.
    starts = saved(running_starts(keyed.groupBy("bucket").agg(F.count("*").alias("n")), "bucket", "n").drop("n"), "buckets")

    session = documents.sparkSession
    tasks = max(int(session.conf.get("spark.sql.shuffle.partitions")), -(-buckets // BUCKETS_A_TASK))
    scattered = keyed.join(starts, "bucket").repartition(min(tasks, buckets), "bucket").sortWithinPartitions("bucket", "key")
    schema = T.StructType([T.StructField("row", keyed.schema["row"].dataType), T.StructField("position", T.LongType())])
    shuffled = scattered.mapInArrow(_shuffle(seed, 2 * bucket_bytes), schema)

    shard = F.expr(f"CAST(position * {shards} div {rows_in_all} AS int)")
    first = F.expr(f"(CAST(shard AS bigint) * {rows_in_all} + {shards - 1}) div {shards}")
    placed = shuffled.withColumn("shard", shard).withColumn("slot", F.col("position") - first)
    placed.select("row.*", "shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards_job(spark, sf_dir: str) -> DataFrame:
    """Write the ``documents`` table to 16 shards and list where each document lies in the files."""
    path = new_run_root(spark, "shards")
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    write_shards(documents, path)
    schema = T.StructType([*documents.schema.fields, T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])
    text = F.coalesce("text", F.lit(""))
    return spark.read.schema(schema).parquet(path).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
