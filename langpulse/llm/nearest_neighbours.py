"""Approximate nearest neighbours: a neighbour graph by NN-descent, searched greedily.

The graph links every vector to its nearest ones found so far. It starts from the
nearest within a few random blocks. Neighbours of neighbours are likely to be neighbours,
so each round brings the neighbours of every vector together, compares them with one
another, and keeps what is nearer than before. Rounds end when few links change.

A query starts from its own neighbours, looks at the neighbours of all that it has found,
and keeps the nearest, until none of those that it keeps leads to a nearer one. All queries
take each step together, as joins with the graph.

Equal vectors are one point of the graph, so that large groups of copies don't fill up
each other's neighbours. Vectors travel as one byte a component, with a scale for each;
the nearest found are ranked by exact distances on the original vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from langpulse.llm.storage import passing_tables, saved

NEIGHBOURS = 24
"""Links of each vector, and as many more that lead to it, that one round compares."""
BLOCKINGS = 4
BLOCK = 1024
ROUNDS = 8
SETTLED = 0.08
"""Rounds end when a smaller share of all links is new."""
WIDTH = 320
"""Nearest points that a query keeps while it searches."""

Save = Callable[[DataFrame, str], DataFrame]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest other rows found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` names rows of it by ``vec_id``.
    ``score`` is the Euclidean distance, in double precision. The nearest come first, the
    smaller ``vec_id`` first among equally near ones. With fewer than ``k`` others, all are returned.

    Rows without an id take no part, nor do vectors that are null, all zero, hold a null or
    non-finite component, or have another length than most. Repeated rows count once.
    """
    component = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
            .where("vec_id is not null and vector is not null")
            .where(~F.exists("vector", component) & F.exists("vector", lambda x: x != 0)).dropDuplicates(["vec_id"]))
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("vector") == (usual["length"] if usual else 0))

    with passing_tables(vectors.sparkSession) as save:
        # Of equal vectors, only the first k and a query itself can be among the nearest.
        place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
        copies = save(rows.withColumn("place", place).where(F.col("place") <= k + 1)
                      .withColumn("point", F.first("vec_id").over(Window.partitionBy("vector").orderBy("vec_id"))), "copies")
        points = copies.where("place = 1").select("point", "vector")
        asked = save(rows.join(queries.select("vec_id").distinct(), "vec_id").join(points, "vector")
                     .select(F.col("vec_id").alias("query_id"), "point", "vector"), "asked")
        codes = save(points.mapInArrow(_encode, "point long, scale float, code binary"), "codes")
        graph = build_graph(codes, save)
        found = save(_walk(graph, codes, asked.select("point").distinct(), max(WIDTH, 4 * k), save)
                     .withColumn("near", F.row_number().over(Window.partitionBy("query").orderBy("distance", "point")))
                     .where(F.col("near") <= 4 * k).select("query", "point"), "found")

        near = asked.withColumnsRenamed({"point": "query", "vector": "from"}).join(found, "query").join(
            copies.select("point", "vec_id", "vector"), "point").where("vec_id != query_id")
        squares = F.zip_with("from", "vector", lambda a, b: (a - b) * (a - b))
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        return saved(near.withColumn("score", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, b: a + b)))
                     .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"), "neighbours")


def build_graph(codes: DataFrame, save: Save) -> DataFrame:
    """Links from each ``point`` to its nearest found, as rows of ``point``, ``other``, ``distance`` and ``new``."""
    n = codes.count()
    blocking = F.explode(F.sequence(F.lit(1), F.lit(BLOCKINGS)))
    blocks = codes.withColumn("blocking", blocking).withColumn("block", F.pmod(F.xxhash64("point", "blocking"), F.lit(-(-n // BLOCK) or 1)))
    link = "point long, other long, distance float"
    links = blocks.groupBy("blocking", "block").applyInArrow(_nearest_in_block, link).withColumn("new", F.lit(True))
    graph = save(_keep_nearest(links), "graph")
    for _ in range(ROUNDS):
        worst = graph.groupBy("point").agg(F.max("distance").alias("worst"), F.count("*").alias("n")).select(
            "point", F.when(F.col("n") >= NEIGHBOURS, F.col("worst")).otherwise(float("inf")).cast("float").alias("worst"))
        chance = F.row_number().over(Window.partitionBy("other").orderBy(F.xxhash64("point", "other")))
        towards = graph.withColumn("chance", chance).where(F.col("chance") <= NEIGHBOURS)
        together = (graph.select(F.col("point").alias("centre"), F.col("other").alias("point"), "new")
                    .union(towards.select(F.col("other").alias("centre"), "point", "new")))
        members = (together.join(codes.join(worst, "point"), "point").groupBy("centre")
                   .agg(F.collect_list(F.struct("point", "new", "worst", "scale", "code")).alias("members")).select("members"))
        nearer = members.mapInArrow(_compare_members, link).withColumn("new", F.lit(True))
        graph = save(_keep_nearest(graph.withColumn("new", F.lit(False)).union(nearer)), "graph")
        if graph.where("new").count() <= SETTLED * NEIGHBOURS * n:
            break
    return graph


def _keep_nearest(links: DataFrame) -> DataFrame:
    """The nearest links of each point; a link found again is not new."""
    nearest = F.row_number().over(Window.partitionBy("point").orderBy("distance", "other"))
    return (links.repartition("point").groupBy("point", "other").agg(F.min("distance").alias("distance"), F.min("new").alias("new"))
            .withColumn("nearest", nearest).where(F.col("nearest") <= NEIGHBOURS).drop("nearest"))


def _walk(graph: DataFrame, codes: DataFrame, queries: DataFrame, width: int, save: Save) -> DataFrame:
    """The ``width`` nearest points found for each query, itself included: ``query``, ``point``, ``distance``, ``open``."""
    held = queries.select(F.col("point").alias("query"), "point", F.lit(0.0).cast("float").alias("distance"), F.lit(True).alias("open"))
    starts = codes.join(queries, "point").withColumnsRenamed({"point": "query", "scale": "query_scale", "code": "query_code"})
    nearest = F.row_number().over(Window.partitionBy("query").orderBy("distance", "point"))
    while not held.where("open").isEmpty():
        reached = (held.where("open").select("query", "point").join(graph.select("point", "other"), "point")
                   .select("query", F.col("other").alias("point")).distinct().join(held, ["query", "point"], "left_anti"))
        measured = (reached.join(codes, "point").join(starts, "query")
                    .mapInArrow(_measure, "query long, point long, distance float").withColumn("open", F.lit(True)))
        held = save(held.withColumn("open", F.lit(False)).union(measured)
                    .withColumn("nearest", nearest).where(F.col("nearest") <= width).drop("nearest"), "held")
    return held


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One signed byte a component, and the scale that restores it."""
    for batch in batches:
        if len(batch):
            vectors = batch.column("vector").flatten().to_numpy().reshape(len(batch), -1)
            scale = np.abs(vectors).max(1) / 127
            code = np.rint(vectors / scale[:, None]).astype(np.int8)
            yield pa.RecordBatch.from_arrays([batch.column("point"), pa.array(scale.astype(np.float32)),
                                              pa.array([row.tobytes() for row in code], pa.binary())], ["point", "scale", "code"])


def _decode(code: pa.Array, scale: pa.Array) -> np.ndarray:
    code = pa.concat_arrays(code.chunks) if isinstance(code, pa.ChunkedArray) else code
    _, offsets, data = code.buffers()
    begin, end = np.frombuffer(offsets, np.int32)[[code.offset, code.offset + len(code)]]
    return np.frombuffer(data, np.int8)[begin:end].reshape(len(code), -1) * np.asarray(scale, np.float32)[:, None]


def _distances(vectors: np.ndarray) -> np.ndarray:
    """Distances between all vectors of each group; ``vectors`` is one group, or has one in each row."""
    squares = np.square(vectors).sum(-1)
    products = vectors @ np.swapaxes(vectors, -1, -2)
    return np.sqrt(np.maximum(0, squares[..., :, None] + squares[..., None, :] - 2 * products))


def _links(point: np.ndarray, other: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(point), pa.array(other), pa.array(distance.astype(np.float32))], ["point", "other", "distance"])


def _nearest_in_block(block: pa.Table) -> pa.Table:
    points = block.column("point").to_numpy()
    distance = _distances(_decode(block.column("code"), block.column("scale")))
    np.fill_diagonal(distance, np.inf)
    n = min(len(points) - 1, NEIGHBOURS if len(points) <= 2 * NEIGHBOURS else 2 * NEIGHBOURS // BLOCKINGS)
    near = np.argpartition(distance, n, 1)[:, :n] if n else np.zeros((len(points), 0), np.int64)
    return pa.Table.from_batches([_links(np.repeat(points, n), points[near].ravel(), np.take_along_axis(distance, near, 1).ravel())])


def _compare_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between members of a group that are nearer than the farthest that a member has, if either link to the group is new."""
    for batch in batches:
        for begin in range(0, len(batch), 512):
            groups = batch.column("members").slice(begin, 512)
            n = groups.value_lengths().to_numpy(zero_copy_only=False)
            point, new, worst, scale, code = groups.flatten().flatten()
            vectors = _decode(code, scale)
            # Groups of different size, side by side: -1 marks the places that a group doesn't fill.
            own = np.arange(n.max()) < n[:, None]
            at = np.full(own.shape, -1)
            at[own] = np.arange(len(vectors))
            point, new, worst = (x.to_numpy(zero_copy_only=False) for x in (point, new, worst))
            distance = _distances(vectors[at])
            good = (own[:, :, None] & own[:, None] & (point[at][:, :, None] != point[at][:, None])
                    & (new[at][:, :, None] | new[at][:, None]) & (distance < worst[at][:, :, None]))
            group, a, b = np.nonzero(good)
            a_point, b_point, distance = point[at[group, a]], point[at[group, b]], distance[group, a, b]
            once = np.unique(np.stack([a_point, b_point]), axis=1, return_index=True)[1] if len(group) else group
            yield _links(a_point[once], b_point[once], distance[once])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            apart = _decode(batch.column("query_code"), batch.column("query_scale")) - _decode(batch.column("code"), batch.column("scale"))
            distance = np.sqrt(np.square(apart).sum(1))
            yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("point"), pa.array(distance)], ["query", "point", "distance"])
