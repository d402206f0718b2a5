"""Byte-level BPE over a whole corpus: each distinct word is encoded once, then joined back.

Texts are cut into pre-tokens in blocks of documents. A block names each of its
distinct words once, however often it holds it, so the shuffle by word carries
no hot key. The ids return to their block, where the stored positions of the
words put every document together again. Ids are decoded by looking each one up
in the table of token bytes, whose size the vocabulary bounds.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlog.llm.pretokens import Lists, Pieces, distinct_pieces, joined
from liftlog.llm.words import ranges

BLOCK_BYTES = 16 << 20

# Encoded words that a task gathers before it sends them back to their blocks.
SENT_WORDS = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` file: a token's bytes in base64 and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2 ** 32, compressed with their like bytes side by side."""
    planes = np.ascontiguousarray(numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T)
    return len(numbers).to_bytes(4, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:4], "little")
    planes = pa.decompress(data[4:], 4 * n, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(4, n).T).view(np.uint32).reshape(-1).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array, Pieces]]:
    """Each block with a key that is the same whenever the block is computed."""
    for batch in batches:
        for block in distinct_pieces(batch["text"], size):
            ids = batch["id"].slice(block.first_row, block.last_row - block.first_row)
            content = hashlib.blake2b(digest_size=8)
            content.update(repr((ids[0].as_py(), len(ids))).encode())
            content.update(block.codes.tobytes())
            content.update("".join(block.words).encode())
            yield int.from_bytes(content.digest(), "little", signed=True), ids, block


def _vocabularies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for key, _, block in _blocks(batches):
        n = len(block.words)
        columns = [pa.array(np.full(n, key)), pa.array(np.arange(n, dtype=np.int32)), pa.array(block.words, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["block", "code", "word"])


def whole_blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """One row a block: the documents' ids, where each one's words start, the packed word codes, and the words."""
    for key, ids, block in _blocks(batches, size):
        whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        lists = [whole(ids), whole(pa.array(block.rows.astype(np.int32)))]
        columns = [pa.array([key]), *lists, pa.array([packed(block.codes)], pa.binary()), whole(pa.array(block.words, pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, ["block", "ids", "rows", "codes", "words"])


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks without their words."""
    for batch in whole_blocks(batches):
        yield batch.drop_columns(["words"])


def _sent(waiting: list[tuple]) -> pa.RecordBatch:
    """One row for each block: the codes of its words, how many ids each has, and the ids."""
    blocks, codes, counts, ids = (np.concatenate(x) for x in zip(*waiting))
    order = np.argsort(blocks, kind="stable")
    moved = ids[ranges((np.cumsum(counts) - counts)[order], counts[order])]
    cuts = np.flatnonzero(np.diff(blocks[order])) + 1
    ends = np.concatenate([[0], np.cumsum(counts[order])])
    bounds = [0, *cuts.tolist(), len(order)]
    rows = [
        (int(blocks[order[a]]), packed(codes[order[a:b]]), packed(counts[order[a:b]]), packed(moved[ends[a] : ends[b]]))
        for a, b in zip(bounds[:-1], bounds[1:])
    ]
    types = [pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["block", "codes", "counts", "ids"])


# Makes, inside a task, the function that gives each word of a list its ids.
NewEncoder = Callable[[], Callable[[list[str]], list[list[int]]]]


def _encode_words(new_encoder: NewEncoder):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = new_encoder()
        last, waiting, n = {}, [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            words = batch["word"].dictionary_encode()
            distinct = words.dictionary.to_pylist()
            # Words are sorted, so only the first can be one that the batch before ended with.
            known = [last[w] for w in distinct[:1] if w in last]
            lists = known + encode_all(distinct[len(known) :])
            last = dict(zip(distinct[-1:], lists[-1:]))
            tokens, which = Lists.of(lists), words.indices.to_numpy()
            ids = tokens.values[ranges(tokens.starts[which], tokens.counts[which])]
            waiting.append((batch["block"].to_numpy(), batch["code"].to_numpy(), tokens.counts[which], ids))
            n += batch.num_rows
            if n >= SENT_WORDS:
                yield _sent(waiting)
                waiting, n = [], 0
        if waiting:
            yield _sent(waiting)

    return encode


def encode_blocks(
    words: DataFrame, sequences: DataFrame, new_encoder: NewEncoder, finish: Callable[[pa.ListArray], pa.Array] | None = None, kind: str = "array<int>"
) -> DataFrame:
    """Encode each distinct word once and put the documents together again, as (id, tokens).

    ``words`` are (block, code, word), the distinct words of each block;
    ``sequences`` are the blocks' documents as codes of those words. ``finish``
    turns lists of ids into values of the Spark type ``kind`` in the same task.
    """
    encoded = words.repartition("word").sortWithinPartitions("word").mapInArrow(
        _encode_words(new_encoder), "block bigint, codes binary, counts binary, ids binary"
    )
    ids = sequences.schema["ids"].dataType.elementType.simpleString()

    def assemble(blocks: pa.Table, words: pa.Table) -> pa.Table:
        unpack = lambda name: np.concatenate([np.zeros(0, np.int64), *(unpacked(x.as_py()) for x in words[name])])
        codes, counts, values = unpack("codes"), unpack("counts"), unpack("ids")
        places = np.zeros((2, codes.max(initial=-1) + 1), dtype=np.int64)
        places[:, codes] = np.cumsum(counts) - counts, counts
        tokens = Lists(values.astype(np.int32), *places)
        parts = []
        for ids, rows, own in zip(blocks["ids"], blocks["rows"], blocks["codes"]):
            parts.append(pa.table([ids.values, joined(tokens, unpacked(own.as_py()), rows.values.to_numpy())], ["id", "tokens"]))
        none = pa.table([pa.array([], blocks.schema.field("ids").type.value_type), pa.array([], pa.list_(pa.int32()))], ["id", "tokens"])
        tokens = pa.concat_tables([none, *parts])
        return tokens if finish is None else pa.table([tokens["id"], finish(tokens["tokens"].combine_chunks())], ["id", "tokens"])

    return sequences.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(assemble, f"id {ids}, tokens {kind}")


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text without special tokens, as (id, tokens: array of ids).

    ``ranks`` maps each token's bytes to its id and must hold all single bytes.
    Null and empty texts give no tokens, and a text of any length is encoded
    whole. Every input row gives one row, with repeated and null ids as they
    are; an empty table gives none. Other columns are not read.
    """
    ids = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def new_encoder():
        # A word is a match of the split pattern already, so all of it is one piece here.
        encoding = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=shared.value, special_tokens={})
        return lambda words: [encoding.encode_ordinary(w) for w in words]

    words = texts.mapInArrow(_vocabularies, "block bigint, code int, word string")
    sequences = texts.mapInArrow(_sequences, f"block bigint, ids array<{ids}>, rows array<int>, codes binary")
    return encode_blocks(words, sequences, new_encoder).withColumnRenamed("id", id_column)


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id") -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``tokens`` stand for.

    No tokens give no bytes, and a null list stays null. An id outside the
    vocabulary fails the job.
    """
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(table)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = pa.array(shared.value, pa.binary())
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                found = token_bytes.take(rows["tokens"].flatten())
                _, offsets, data = found.buffers()
                ends = np.frombuffer(offsets, dtype=np.int32)[: len(found) + 1] if len(found) else np.zeros(1, np.int32)
                counts = rows["tokens"].value_lengths().fill_null(0).to_numpy()
                bounds = ends[np.concatenate([[0], np.cumsum(counts)])]
                whole = pa.Array.from_buffers(pa.binary(), rows.num_rows, [None, pa.py_buffer(bounds), data])
                if rows["tokens"].null_count:
                    whole = pa.array([None if t is None else w for t, w in zip(rows["tokens"].to_pylist(), whole.to_pylist())], pa.binary())
                yield pa.RecordBatch.from_arrays([rows[0], rows["tokens"], whole], ["id", "tokens", "decoded"])

    ids = encoded.schema[id_column].dataType.simpleString()
    decoded = encoded.select(id_column, "tokens").mapInArrow(decode, f"id {ids}, tokens array<int>, decoded binary")
    return decoded.withColumnRenamed("id", id_column)


def round_trip_digests_job(spark, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode all ``documents``; return a digest of each one's ids and of its decoded bytes."""
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks)
    return decode_tokens(encoded, ranks).select(
        "doc_id",
        F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
