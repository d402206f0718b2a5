"""Links between similar sets, found by banded sketches and confirmed on the full sets.

A *sketch table* has one row per distinct set: ``node`` (bigint) and
``registers`` (binary, a fixed number of unsigned 16-bit values, two of which
agree with about the probability of the sets' Jaccard similarity). Sets whose
registers agree in a whole band meet in a bucket. Hot buckets are only
aggregated or compared in blocks of bounded size, which return no more links
than it takes to connect their sets; still, every link between sets of a common
bucket ends up inside one component.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlog.llm.components import connected_components
from liftlog.llm.runs import run_starts, whole_runs
from liftlog.llm.work import saved

# Limits of a block: its sets, and the hashes in them.
BLOCK_ROWS = 1024
BLOCK_HASHES = 4 << 20


class Banding(NamedTuple):
    """How registers are grouped into buckets, and which pairs count as links."""

    bands: int
    width: int  # registers in a band
    hashes: int  # independent hashes that the registers of a set stand for
    link_numerator: int  # a link has 100 * |intersection| >= link_numerator * |union|
    chance: float = 0.0  # how often registers of unrelated sets agree

    def may_link(self, agreement: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether sets of these sizes, whose registers agree in this share, can be a link.

        The larger set bounds the similarity. The estimate, corrected for chance
        agreement, may fall six standard errors short; small sets have few
        distinct hashes and so a large error.
        """
        least = self.link_numerator / 100
        smaller, larger = np.minimum(left, right), np.maximum(left, right)
        estimate = (agreement - self.chance) / (1 - self.chance)
        error = np.sqrt(least * (1 - least) / np.minimum(self.hashes, smaller))
        return (100 * smaller >= self.link_numerator * larger) & (estimate >= least - 6 * error)


def _register_matrix(column: pa.Array) -> np.ndarray:
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]].view(np.uint16).reshape(len(column), -1)


def _buckets(sketches: DataFrame, banding: Banding) -> DataFrame:
    """(key, node, size, lead) for every bucket with at least two sets; lead is its smallest node."""
    size = 2 * banding.width
    band = F.explode(F.sequence(F.lit(0), F.lit(banding.bands - 1))).alias("band")
    part = F.expr(f"substring(registers, band * {size} + 1, {size})")
    rows = sketches.select("node", "size", "registers", band).select(F.xxhash64("band", part).alias("key"), "node", F.col("size").cast("int").alias("size"))
    shared = rows.groupBy("key").agg(F.min("node").alias("lead"), F.max("node").alias("last")).where("lead < last")
    return rows.join(shared.drop("last"), "key")


def _with_sketches(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    left = sketches.select(F.col("node").alias("a"), F.col("registers").alias("left"), F.col("size").alias("left_size"))
    right = sketches.select(F.col("node").alias("b"), F.col("registers").alias("right"), F.col("size").alias("right_size"))
    return pairs.join(left, "a").join(right, "b")


def _promising(pairs: DataFrame, sketches: DataFrame, banding: Banding) -> DataFrame:
    """The pairs (a, b) whose estimated similarity comes near a link."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                same = _register_matrix(batch["left"]) == _register_matrix(batch["right"])
                near = banding.may_link(same.mean(axis=1), batch["left_size"].to_numpy(), batch["right_size"].to_numpy())
                yield batch.select(["a", "b"]).filter(pa.array(near))

    return _with_sketches(pairs, sketches).mapInArrow(keep, "a bigint, b bigint")


def _confirmed(pairs: DataFrame, sets: DataFrame, numerator: int) -> DataFrame:
    """The pairs that are links by their full sets (node, items: sorted 64-bit hashes)."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch["left"], batch["right"]):
                left = np.frombuffer(left.as_buffer(), dtype=np.uint64)
                right = np.frombuffer(right.as_buffer(), dtype=np.uint64)
                both = len(np.intersect1d(left, right, assume_unique=True))
                linked.append(100 * both >= numerator * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("items").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("items").alias("right"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(keep, "a bigint, b bigint")


def _split_leftovers(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Blocks of buckets whose sets are still in several components.

    Rows are (key, m, q, node, root, asks): in block (m, q) of a bucket, nodes
    that ask are outside the bucket's largest component, and are compared with
    the others there. The number of blocks follows from the bucket's sets and
    their sizes, so that each block stays within BLOCK_ROWS and BLOCK_HASHES of
    either kind, but for chance and single sets larger than that.
    """
    nodes = buckets.select("key", "node", "size").join(roots, "node", "left")
    nodes = nodes.select("key", "node", "size", F.coalesce("root", "node").alias("root"))
    by_root = nodes.groupBy("key", "root").agg(
        F.count("*").alias("n"), F.sum("size").alias("hashes"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("sum")
    )
    by_key = by_root.groupBy("key").agg(
        F.sum("n").alias("n"), F.sum("hashes").alias("hashes"), F.max(F.struct("n", "root", "hashes")).alias("main"), F.sum("sum").alias("sum")
    )
    # Two sets were compared already; buckets of the same sets need one comparison.
    open_keys = by_key.where("n > 2 AND main.n < n").groupBy("n", "sum").agg(F.min_by(F.struct("key", "main", "hashes"), "key").alias("x"))
    parts = lambda n, hashes: F.ceil(F.greatest(n / BLOCK_ROWS, hashes / BLOCK_HASHES)).cast("int")
    open_keys = open_keys.select(
        "x.key", F.col("x.main.root").alias("main"),
        parts(F.col("n"), F.col("x.hashes")).alias("ms"),
        parts(F.col("n") - F.col("x.main.n"), F.col("x.hashes") - F.col("x.main.hashes")).alias("qs"),
    )
    nodes = nodes.drop("size").join(open_keys, "key")
    own = lambda parts: F.pmod(F.xxhash64("node"), F.col(parts)).cast("int")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    others = nodes.select("key", own("ms").alias("m"), each("qs").alias("q"), "node", "root", F.lit(False).alias("asks"))
    asking = nodes.where("root <> main").select("key", each("ms").alias("m"), own("qs").alias("q"), "node", "root", F.lit(True).alias("asks"))
    return others.unionByName(asking)


def _in_blocks(rows: DataFrame, compare, schema: str) -> DataFrame:
    """Apply ``compare`` to the rows of each block."""
    keys = ["key", "m", "q"]

    def compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in whole_runs(batches, keys):
            starts = [*run_starts(runs, keys).tolist(), runs.num_rows]
            for first, last in zip(starts[:-1], starts[1:]):
                yield from compare(runs.slice(first, last - first)).to_batches()

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare_runs, schema)


def _with_partners(blocks: DataFrame, sketches: DataFrame, banding: Banding) -> DataFrame:
    """The rows of ``blocks`` whose estimated similarity to a set of another component comes near a link."""

    def compare(block: pa.Table) -> pa.Table:
        registers = _register_matrix(block["registers"].combine_chunks())
        root, asks, size = (block[c].to_numpy() for c in ("root", "asks", "size"))
        members, near = np.flatnonzero(~asks), np.zeros(len(asks), dtype=bool)
        for i in np.flatnonzero(asks):
            others = members[root[members] != root[i]]
            found = others[banding.may_link((registers[others] == registers[i]).mean(axis=1), size[others], size[i])]
            near[found] = True
            near[i] = len(found) > 0
        return block.drop_columns(["registers", "size"]).filter(pa.array(near))

    rows = blocks.join(sketches.select("node", "registers", "size"), "node").select(*blocks.columns, "registers", "size")
    return _in_blocks(rows, compare, "key bigint, m int, q int, node bigint, root bigint, asks boolean")


def _shared_counts(items: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many values each of the other sets has in common with ``items``; all are sorted and not empty."""
    values = np.concatenate(others)
    at = np.minimum(np.searchsorted(items, values), len(items) - 1)
    lengths = np.array([len(o) for o in others])
    return np.add.reduceat((items[at] == values).astype(np.int64), np.cumsum(lengths) - lengths)


def _links_across(blocks: DataFrame, sketches: DataFrame, sets: DataFrame, banding: Banding) -> DataFrame:
    """Links (a, b), confirmed on full sets, that connect whatever is linked within a block.

    Each link returned joins two components of the block, so there are fewer
    links than rows, however many pairs of sets are alike.
    """

    def compare(block: pa.Table) -> pa.Table:
        registers = _register_matrix(block["registers"].combine_chunks())
        node, root, asks, size = (block[c].to_numpy().copy() for c in ("node", "root", "asks", "size"))
        items = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in block["items"]]
        members, links = np.flatnonzero(~asks), []
        for i in np.flatnonzero(asks):
            others = members[root[members] != root[i]]
            near = others[banding.may_link((registers[others] == registers[i]).mean(axis=1), size[others], size[i])]
            if not len(near):
                continue
            both = _shared_counts(items[i], [items[j] for j in near])
            linked = near[100 * both >= banding.link_numerator * (size[i] + size[near] - both)]
            joined, first = np.unique(root[linked], return_index=True)
            links += [(int(node[i]), int(node[j])) for j in linked[first]]
            root[np.isin(root, joined)] = root[i]
        a, b = zip(*links) if links else ((), ())
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    rows = blocks.join(sketches.select("node", "registers", "size"), "node").join(sets, "node")
    return _in_blocks(rows, compare, "a bigint, b bigint")


def linked_components(sketches: DataFrame, sets_of, banding: Banding) -> DataFrame:
    """Components of the similarity graph as (node, root); unlinked nodes are absent.

    ``sets_of(nodes)`` returns the full sets (node, items) of a table of nodes.
    First each bucket's sets are compared with its smallest one. Then each set
    outside a bucket's largest component is compared with all sets of other
    components there, so no link is lost.
    """
    buckets = saved(_buckets(sketches, banding), "buckets")
    checked = buckets.where("node <> lead").select(F.col("lead").alias("a"), F.col("node").alias("b")).distinct()
    pairs = saved(_promising(checked, sketches, banding), "pairs")
    sets = saved(sets_of(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()), "sets")
    links = saved(_confirmed(pairs, sets, banding.link_numerator), "links")
    roots = connected_components(links)
    blocks = saved(_with_partners(_split_leftovers(buckets, roots), sketches, banding), "blocks")
    sets = saved(sets_of(blocks.select("node").distinct()), "sets")
    known = roots.select(F.col("root").alias("a"), F.col("node").alias("b"))
    return connected_components(known.unionByName(_links_across(blocks, sketches, sets, banding)))
