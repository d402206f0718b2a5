"""Draw documents that resemble a target text, by importance weights over hashed word n-grams.

Separators are collapsed to single spaces, so that one overlapped pattern scan
yields the span of every n-gram. Spans are hashed by their CRC-32 into a fixed
number of buckets; a document's weight adds up how much likelier its buckets
are in the target than in the corpus. Gumbel noise on the weights turns the
highest scores into a sample without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlog.llm.words import ALPHANUMERIC, binary_column, row_chunks, text_bytes
from liftlog.llm.work import numbered, saved, tidied

BUCKETS = 10_000
GRAM_WORDS = 3

# From each space: the word after it, and it with one and with two more words. Line breaks part texts.
_GRAMS = regex.compile(rb" ([^ \n]+)(?: ([^ \n]+)(?: ([^ \n]+))?)?(?![^ \n])")
_LOWER = bytes(0x20 if not ALPHANUMERIC[b] else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def _crc_table() -> np.ndarray:
    """What the CRC-32 of one byte adds, by the reversed polynomial 0xEDB88320."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return table


_CRC = _crc_table()


def _carried_on(crc: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each CRC register after the bytes ``data[start:end]``, one byte of all spans at a time."""
    order = np.argsort(starts - ends, kind="stable")
    lengths, at, crc = (ends - starts)[order], starts[order], crc[order]
    longer = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    for step, n in enumerate(longer):
        now = crc[:n]
        crc[:n] = _CRC[(now ^ data[at[:n] + step]) & np.uint32(0xFF)] ^ (now >> np.uint32(8))
    result = np.empty_like(crc)
    result[order] = crc
    return result


def gram_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all runs of one to three words of each text, where each text's begin, and its number of words."""
    lines = [b" " + b" ".join(text.translate(_LOWER).split()) for text in texts]
    joined = b"\n".join(lines)
    scan = (m.regs for m in _GRAMS.finditer(joined, overlapped=True))
    spans = np.fromiter((at for r in scan for at in (r[1][0], r[1][1], r[2][1], r[3][1])), dtype=np.int64).reshape(-1, 1 + GRAM_WORDS)
    data = np.frombuffer(joined, dtype=np.uint8)
    buckets = np.zeros((len(spans), GRAM_WORDS), dtype=np.uint16)
    crc = np.full(len(spans), 0xFFFFFFFF, dtype=np.uint32)
    for words in range(GRAM_WORDS):
        there = np.flatnonzero(spans[:, words + 1] >= 0)
        crc[there] = _carried_on(crc[there], data, spans[there, words], spans[there, words + 1])
        buckets[there, words] = ~crc[there] % np.uint32(BUCKETS)
    lengths = np.array([len(line) + 1 for line in lines], dtype=np.int64)
    first = np.searchsorted(spans[:, 0], np.concatenate([[0], np.cumsum(lengths)]))
    valid = spans[:, 1:] >= 0
    before = np.concatenate([[0], np.cumsum(valid.sum(axis=1))])
    return buckets[valid], before[first], np.diff(first)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch[1])
        for first, last in row_chunks(offsets):
            texts = [data[a:b].tobytes() for a, b in zip(offsets[first:last], offsets[first + 1 : last + 1])]
            buckets, bounds, n_words = gram_buckets(texts)
            columns = [batch[0].slice(first, last - first), pa.array(n_words), binary_column(buckets, bounds)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "buckets"])


def _packed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All buckets of a binary column and where each row's begin."""
    _, offsets, data = column.cast(pa.large_binary()).buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] // 2
    values = np.frombuffer(data, dtype=np.uint16, count=int(bounds[-1])) if data and len(column) else np.zeros(0, dtype=np.uint16)
    return values[bounds[0] :], bounds - bounds[0]


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        if batch.num_rows:
            counts += np.bincount(_packed(batch[0])[0], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], ["bucket", "n"])


def _counted(features: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts."""
    counts = features.select("buckets").mapInArrow(_bucket_counts, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in counts.collect():  # one row a bucket, however many texts there are
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, the log ratio of its smoothed share in the target and in the corpus, in thousandths."""
    above, below = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = [(t + 1) * above / ((s + 1) * below) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def _weigh(gains: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            buckets, bounds = _packed(batch.column("buckets"))
            total = np.concatenate([[0], np.cumsum(gains[buckets])])
            columns = [batch.column("id"), batch.column("n_words"), pa.array(np.diff(bounds)), pa.array(np.diff(total[bounds]))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_features", "weight"])

    return run


@tidied
def draw_like_target(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents by how much their word n-grams resemble those of ``target``.

    Words are runs of digits, letters and characters outside ASCII, with A-Z in
    lower case. Returns (id, n_features, weight, score, rank) for each input
    row. ``rank`` counts the drawn documents from 1, the highest score first and
    ties by the smaller id; it is null for all others. Only documents of
    ``min_words`` words or more are drawn, and their number is rounded down.
    A null text has no words and the weight 0. The noise of a score depends on
    the seed and the id alone; a null id counts as an empty one and comes first
    in a tie. An id on several rows stands for each of them. An empty target
    makes rare n-grams weigh more than common ones. No documents give no rows.
    """
    ids = documents.schema[id_column].dataType.simpleString()
    schema = f"id {ids}, n_words bigint, buckets binary"
    features = saved(documents.select(id_column, text_column).mapInArrow(_features, schema), "features")
    wanted = target.select(F.lit(0).alias("id"), text_column).mapInArrow(_features, "id int, n_words bigint, buckets binary")
    gains = bucket_gains(_counted(features), _counted(wanted))

    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("bigint")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296)))
    weighed = features.mapInArrow(_weigh(gains), f"id {ids}, n_words bigint, n_features bigint, weight bigint")
    weighed = saved(weighed.withColumn("score", F.col("weight") + gumbel), "weights")

    eligible = F.col("n_words") >= min_words
    ranked = numbered(weighed.where(eligible), F.desc("score"), F.asc("id"))
    drawn = F.when(F.col("position") < weighed.where(eligible).count() * percent // 100, F.col("position") + 1)
    rows = ranked.withColumn("rank", drawn).drop("position").unionByName(weighed.where(~eligible).withColumn("rank", F.lit(None).cast("bigint")))
    return rows.select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank")


def benchmark_like_documents_job(spark, sf_dir: str) -> DataFrame:
    """Draw a twentieth of the ``documents`` table that resembles the ``benchmark`` texts."""
    return draw_like_target(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
