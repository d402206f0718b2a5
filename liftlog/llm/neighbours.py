"""Approximate nearest neighbours by inner product, on a graph built by NN-descent.

Every vector keeps a short list of near ones. A first graph comes from sorting
by random hyperplanes and comparing within blocks. Then each round brings the
neighbours of every vector together, in both directions, and offers them to one
another: a neighbour's neighbour is likely to be near. Queries walk the
finished graph greedily, from themselves outwards, until none of their best
vectors has an unvisited neighbour.

Vectors are compared as 8-bit codes, each rounded by a scale of its own, and
only final candidates exactly. A last component, the height, lifts all vectors
to the same length, after which the largest inner product is also the nearest
vector. Vectors much longer than most suit many queries but are in few lists, so
the longest of them are compared with every query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlog.llm.runs import run_starts, whole_runs
from liftlog.llm.work import saved

NEIGHBOURS = 20
ROUNDS = 2
FIRST_ORDERS = 8
FIRST_BLOCK = 8192
MEETING = 64
BEAM = 100
LONG = 1.5
LONGEST = 1024

_LISTS = "node bigint, ids array<bigint>, near array<float>"


def _matrix(column: pa.ChunkedArray | pa.Array, dtype=np.int8) -> np.ndarray:
    column = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]].view(dtype).reshape(len(column), -1)


def _coded(values: np.ndarray, longest: float) -> np.ndarray:
    """A row of bytes for each vector: its components by its own scale, then that scale and its height.

    The height is counted from ``longest`` down, so that it is exact for short vectors.
    """
    scale = np.abs(values).max(axis=1, keepdims=True) / 127
    squares = (values**2).sum(axis=1, keepdims=True)
    height = squares / (longest + np.sqrt(np.maximum(0, longest**2 - squares)))
    return np.hstack([np.rint(values / scale).astype(np.int8), np.hstack([scale, height]).astype(np.float32).view(np.int8)])


def _decoded(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole-number components, whose products are exact, and the scales and heights."""
    scale, height = np.ascontiguousarray(codes[:, -8:]).view(np.float32).astype(np.float64).T
    return codes[:, :-8].astype(np.float32), scale, height


def _lists(node: np.ndarray, counts: np.ndarray, ids: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    bounds = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
    columns = [pa.array(node), pa.ListArray.from_arrays(bounds, pa.array(ids)), pa.ListArray.from_arrays(bounds, pa.array(near.astype(np.float32)))]
    return pa.RecordBatch.from_arrays(columns, ["node", "ids", "near"])


def _nearest_within(nodes: np.ndarray, codes: np.ndarray, least: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """For each node, up to ``most`` of the others that are nearer than its ``least``."""
    values, scale, height = _decoded(codes)
    squares = (values**2).sum(axis=1) * scale**2
    most = min(most, len(nodes) - 1)
    for at in range(0, len(nodes) if most > 0 else 0, 512):
        own = slice(at, at + 512)
        # Each term is the same from either side, so equal pairs get equal values.
        far = squares[own, None] + squares + (height[own, None] - height) ** 2 - 2 * (scale[own, None] * scale) * (values[own] @ values.T)
        far[nodes[own, None] == nodes[None, :]] = np.inf
        best = np.argpartition(far, most - 1, axis=1)[:, :most]
        near = -np.take_along_axis(far, best, axis=1)
        better = near > least[own, None]
        counts = better.sum(axis=1)
        offered = counts > 0
        if offered.any():
            yield _lists(nodes[own][offered], counts[offered], nodes[best][better], near[better])


def _merged(lists: DataFrame, size: int) -> DataFrame:
    """One list per node: the ``size`` nearest distinct ids of all its lists."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, ["node"]):
            ids = table["ids"].combine_chunks() if isinstance(table["ids"], pa.ChunkedArray) else table["ids"]
            node = np.repeat(table["node"].to_numpy(), ids.value_lengths().to_numpy())
            near = np.concatenate([c.flatten().to_numpy() for c in table["near"].chunks]) if table.num_rows else np.zeros(0, np.float32)
            ids = ids.flatten().to_numpy()
            order = np.lexsort((ids, -near, node))
            node, ids, near = node[order], ids[order], near[order]
            # Equal pairs have equal nearness, so copies lie side by side.
            new = np.ones(len(node), dtype=bool)
            new[1:] = (node[1:] != node[:-1]) | (ids[1:] != ids[:-1])
            node, ids, near = node[new], ids[new], near[new]
            first = np.flatnonzero(np.diff(node, prepend=node[:1] - 1))
            counts = np.diff(np.append(first, len(node)))
            keep = np.arange(len(node)) - np.repeat(first, counts) < size
            yield _lists(node[first], np.minimum(counts, size), ids[keep], near[keep])

    return lists.repartition("node").sortWithinPartitions("node").mapInArrow(merge, _LISTS)


def _first_graph(points: DataFrame, neighbours: int) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = _decoded(_matrix(batch["code"]))[0]
                planes = np.random.default_rng(0).standard_normal((codes.shape[1], FIRST_ORDERS, 30))
                for order in range(FIRST_ORDERS):
                    bits = codes @ planes[:, order] > 0
                    columns = [pa.array(np.full(len(codes), order, np.int32)), pa.array(bits @ (1 << np.arange(30))), batch["node"], batch["code"]]
                    yield pa.RecordBatch.from_arrays(columns, ["turn", "place", "node", "code"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, FIRST_BLOCK):
                block = batch.slice(at, FIRST_BLOCK)
                nodes = block["node"].to_numpy()
                yield from _nearest_within(nodes, _matrix(block["code"]), np.full(len(nodes), -np.inf), neighbours)

    placed = points.select("node", "code").mapInArrow(place, "turn int, place bigint, node bigint, code binary")
    ordered = placed.repartitionByRange("turn", "place", "node").sortWithinPartitions("turn", "place", "node")
    return _merged(ordered.mapInArrow(compare, _LISTS), neighbours)


def _both_ways(graph: DataFrame) -> DataFrame:
    edges = graph.select("node", F.explode("ids").alias("other"))
    return edges.union(edges.select("other", "node")).distinct()


def _introduced(graph: DataFrame, points: DataFrame, neighbours: int) -> DataFrame:
    """What the neighbours of each node, in both directions, learn from one another."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, ["node"]):
            others, codes, least = table["other"].to_numpy(), _matrix(table["code"]), table["least"].to_numpy()
            starts = [*run_starts(table, ["node"]).tolist(), table.num_rows]
            for first, last in zip(starts[:-1], starts[1:]):
                for a in range(first, last, MEETING):
                    b = min(last, a + MEETING)
                    yield from _nearest_within(others[a:b], codes[a:b], least[a:b], neighbours // 2)

    worst = graph.select("node", F.when(F.size("ids") >= neighbours, F.array_min("near")).otherwise(F.lit(float("-inf"))).cast("float").alias("least"))
    known = points.select("node", "code").join(worst, "node").withColumnRenamed("node", "other")
    meetings = _both_ways(graph).join(known, "other").select("node", "other", "code", "least")
    order = F.xxhash64("other")
    return meetings.repartition("node").sortWithinPartitions("node", order).mapInArrow(meet, _LISTS)


def neighbour_graph(points: DataFrame, neighbours: int = NEIGHBOURS, rounds: int = ROUNDS) -> DataFrame:
    """(node, ids, near): the approximate nearest neighbours of every point (node, code)."""
    graph = saved(_first_graph(points, neighbours), "graph")
    for _ in range(rounds):
        graph = saved(_merged(graph.unionByName(_introduced(graph, points, neighbours)), neighbours), "graph")
    return graph


def _with_codes(graph: DataFrame, points: DataFrame) -> DataFrame:
    """(node, ids, codes): each node's neighbours in both directions and their codes, end to end."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, ["node"]):
            starts = run_starts(table, ["node"])
            bounds = np.append(starts, table.num_rows)
            codes = _matrix(table["code"])
            offsets = pa.py_buffer((bounds * codes.shape[1]).astype(np.int32))
            packed = pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, pa.py_buffer(np.ascontiguousarray(codes))])
            ids = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), table["other"].combine_chunks())
            yield pa.RecordBatch.from_arrays([pa.array(table["node"].to_numpy()[starts]), ids, packed], ["node", "ids", "codes"])

    edges = _both_ways(graph).join(points.select(F.col("node").alias("other"), "code"), "other").select("node", "other", "code")
    return edges.repartition("node").sortWithinPartitions("node").mapInArrow(pack, "node bigint, ids array<bigint>, codes binary")


def _walk(graph: DataFrame, queries: DataFrame, beam: int, long_nodes: np.ndarray, long_codes: np.ndarray) -> DataFrame:
    """(query, ids): the ``beam`` nearest nodes that each query (node, code) meets on the graph or among the long ones."""

    def products(code: pa.Scalar, codes: np.ndarray) -> np.ndarray:
        # The query's own scale changes nothing in the order.
        values, scale, _ = _decoded(codes)
        return (values @ np.frombuffer(code.as_buffer(), dtype=np.int8)[:-8].astype(np.float32)) * scale

    def look_at_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, code in zip(batch["node"], batch["code"]):
                near = products(code, long_codes)
                best = np.argsort(-near, kind="stable")[:beam]
                best = best[long_nodes[best] != node.as_py()]
                yield _lists(np.array([node.as_py()]), np.array([len(best)]), long_nodes[best], near[best])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, code, ids, codes in zip(batch["query"], batch["code"], batch["ids"], batch["codes"]):
                ids = ids.values.to_numpy()
                near = products(code, np.frombuffer(codes.as_buffer(), dtype=np.int8).reshape(len(ids), -1))
                yield _lists(np.array([query.as_py()]), np.array([len(ids)]), ids, near)

    # Lists are merged per query, so the query stands in the node column.
    best = queries.select("node", F.array("node").alias("ids"), F.array(F.lit(float("inf")).cast("float")).alias("near"))
    if len(long_nodes):
        best = saved(_merged(best.unionByName(queries.select("node", "code").mapInArrow(look_at_long, _LISTS)), beam), "best")
    visited = queries.select(F.col("node").alias("query"), "node").where("false")
    while True:
        seen = visited.groupBy("query").agg(F.collect_set("node").alias("seen"))
        fresh = best.join(seen, best["node"] == seen["query"], "left").select(
            best["node"].alias("query"), F.array_except("ids", F.coalesce("seen", F.array().cast("array<bigint>"))).alias("next")
        )
        frontier = saved(fresh.select("query", F.explode("next").alias("node")), "frontier")
        if frontier.isEmpty():
            return best.select(F.col("node").alias("query"), "ids")
        asked = frontier.join(queries.select(F.col("node").alias("query"), "code"), "query").join(graph, "node")
        found = asked.select("query", "code", "ids", "codes").mapInArrow(look, _LISTS)
        best = saved(_merged(best.unionByName(found), beam), "best")
        visited = visited.unionByName(frontier.select("query", "node"))


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id", vector_column: str = "embedding", beam: int = BEAM
) -> DataFrame:
    """Find the ``k`` rows with the largest inner product for every row where ``is_query`` holds.

    Returns (query_id, rank, id, score), nearest first and ties to the smaller
    id; a row is never its own neighbour. The search is approximate, but scores
    are exact, in double precision. Equal vectors share one place in the graph
    and are all found. Vectors that are null, zero, of another length than
    most, or that hold a null or non-finite component take no part, and neither
    do rows with a null id. Of rows that repeat an id one is used.
    """
    vector = F.col("vector")
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("asks"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda a, x: a + x * x))
    rows = rows.where(F.col("id").isNotNull() & vector.isNotNull()).where(finite).withColumn("norm", norm).where("norm > 0")
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max("norm").alias("norm"), F.exp(F.avg(F.log("norm"))).alias("typical"))
    usual = sizes.orderBy(F.desc("n"), "size").first()
    if usual is None:
        none = "query_id bigint, rank int, id bigint, score double"
        return vectors.sparkSession.createDataFrame([], none).withColumnRenamed("id", id_column)
    rows = saved(rows.where(F.size("vector") == usual["size"]).dropDuplicates(["id"]), "vectors")

    # Only the k + 1 smallest ids of equal vectors can be among a query's k nearest.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    copies = saved(rows.select("vector", "norm", "id").withColumn("place", place).where(F.col("place") <= k + 1), "copies")
    nodes = copies.where("place = 1").select(F.col("id").alias("node"), "vector", "norm")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
                codes = _coded(values / usual["typical"], usual["norm"] / usual["typical"])
                yield pa.RecordBatch.from_arrays([batch["node"], pa.array([bytes(c) for c in codes], pa.binary()), batch["norm"]], ["node", "code", "norm"])

    points = saved(nodes.mapInArrow(code, "node bigint, code binary, norm double"), "points")
    long = points.where(F.col("norm") > LONG * usual["typical"]).orderBy(F.desc("norm"), "node").limit(LONGEST).select("node", "code").toArrow()
    long_codes = _matrix(long["code"]) if long.num_rows else np.zeros((0, 8), dtype=np.int8)
    graph = saved(_with_codes(neighbour_graph(points), points), "index")
    asking = rows.where("asks").select(F.col("id").alias("query_id"), "vector").join(nodes.select("vector", "node"), "vector")
    asking = saved(asking, "queries")
    queries = points.join(asking.select("node").distinct(), "node").select("node", "code")
    found = _walk(graph, queries, beam, long["node"].to_numpy(), long_codes).select(F.col("query").alias("node"), F.explode(F.array_distinct("ids")).alias("near"))

    product = F.aggregate(F.zip_with("asked", "vector", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    exact = found.join(asking.select("node", F.col("vector").alias("asked")).dropDuplicates(["node"]), "node")
    exact = exact.join(nodes.select(F.col("node").alias("near"), "vector"), "near").select("node", "near", "vector", product.alias("score"))
    exact = exact.withColumn("place", F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "near"))).where(F.col("place") <= k + 1)
    members = exact.select("node", "vector", "score").join(copies.select("vector", "id"), "vector")
    answers = asking.select("query_id", "node").join(members.select("node", "id", "score"), "node").where("query_id <> id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    ranked = answers.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")


def nearest_neighbours_job(spark, sf_dir: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every twentieth one."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0, k=20)
