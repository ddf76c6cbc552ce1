"""Approximate nearest neighbours by largest inner product: a neighbour graph, searched greedily.

The graph gives each vector its NEIGHBOURS nearest ones. It starts from cells around
random pivots (taken from a sample of POOL vectors; large sets are divided
repeatedly), within which vectors are compared directly, and is then
refined by NN-descent: whoever is a neighbour of my neighbour is probably mine.
Each round joins every vector's neighbours, in both directions, and compares
those that have not met there before. Rounds go on until no more than FEW of
the edges change.

A query walks the graph from its own place: it looks at the neighbours of the
nearest vectors found so far, until it has looked at those of all EXPANDED nearest.

Equal vectors are one point of the graph, so a vector that occurs very often
fills nobody's list. Cells that are too full are cut into blocks, in each tree
differently; the rounds find the neighbours that this parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from tripgraph.llm.words import groups, stored
from tripgraph.operators.skew import join_split
from tripgraph.sources.tables import read_table

NEIGHBOURS = 24
TREES = 12
CELL = 4000
MOST_IN_CELL = 12000
FAN = 16
POOL = 256
FEW = 0.001
EXPANDED = 16
EDGES = "id long, other long, score double"


def matrix(vectors: pa.Array) -> np.ndarray:
    """A list array without nulls, of lists of one length, as rows of doubles."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 1)


@F.arrow_udf(DoubleType())
def inner_product(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array((matrix(left) * matrix(right)).sum(1), pa.float64())


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without null, zero or non-finite vectors and those not of the usual length."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    usual = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("embedding") == (usual.n if usual else 0))


def best(edges: DataFrame, key: str, other: str, most: int) -> DataFrame:
    """The ``most`` rows of highest score for each ``key``; each task cuts its own rows before they are shuffled."""
    order = Window.partitionBy(key).orderBy(F.desc("score"), other)
    return edges.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most).drop("_rank")


def _pairs(ids: np.ndarray, rows: np.ndarray, worst: np.ndarray | None = None, fresh: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Each row's NEIGHBOURS best partners among the others, if better than the ``worst`` it has; 512 rows at a time.

    Of two rows, one must be ``fresh``, if given.
    """
    most = min(NEIGHBOURS, len(ids))
    for k in range(0, len(ids), 512):
        own = ids[k:k + 512]
        scores = rows[k:k + 512] @ rows.T
        scores[own[:, None] == ids] = -np.inf
        if fresh is not None:
            scores[~(fresh[k:k + 512, None] | fresh)] = -np.inf
        top = np.argpartition(-scores, most - 1, axis=1)[:, :most]
        found = np.take_along_axis(scores, top, 1)
        good = found > (worst[k:k + 512, None] if worst is not None else -np.inf)
        yield pa.record_batch({"id": np.repeat(own, most)[good.ravel()], "other": ids[top][good], "score": found[good].astype(np.float64)})


def _cells(points: DataFrame) -> DataFrame:
    """(cell, id, vector): each point in one cell of each tree."""
    ratio = max(1.0, points.count() / CELL)
    levels = int(np.ceil(np.log(ratio) / np.log(FAN))) if ratio > 1 else 0
    fan = int(np.ceil(ratio ** (1 / levels))) if levels else 1
    pool = np.array([row.vector for row in points.orderBy(F.xxhash64("id"), "id").limit(POOL).collect()], np.float64)

    @F.arrow_udf(ArrayType(LongType()))
    def cells(vectors: pa.Array) -> pa.Array:
        rows = matrix(vectors)
        choice = np.random.Generator(np.random.PCG64(11))
        near = rows @ pool.T if len(rows) else np.empty((0, len(pool)))
        codes = np.tile(np.arange(TREES) << 40, (len(rows), 1))
        for tree in range(TREES):
            place = np.zeros(len(rows), np.int64)
            for _ in range(levels):
                place = place * fan + near[:, choice.permutation(len(pool))[:fan]].argmax(1)
            codes[:, tree] += place
        return pa.array(list(codes), pa.list_(pa.int64()))

    placed = points.select("id", "vector", F.explode(cells("vector")).alias("cell"))
    full = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / MOST_IN_CELL).alias("blocks"))
    return (join_split(placed, full, "cell", spread_by="id")
            .select(F.xxhash64("cell", F.pmod(F.xxhash64("cell", "id"), F.col("blocks"))).alias("cell"), "id", "vector"))


def _compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for cell in groups(batches, "cell"):
        if len(cell["id"]) > 1:
            yield from _pairs(cell["id"], np.stack(cell["vector"]).astype(np.float32))


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for point in groups(batches, "at"):
        yield from _pairs(point["id"], np.stack(point["vector"]).astype(np.float32), point["worst"], point["fresh"])


def neighbour_graph(points: DataFrame) -> DataFrame:
    """(id, other, score, fresh): the NEIGHBOURS nearest others of each of ``points`` (id, vector), nearly always.

    ``fresh`` tells the edges that the last round found.
    """
    cells = _cells(points).repartition("cell").sortWithinPartitions("cell")
    found = cells.mapInArrow(_compare_cells, EDGES).groupBy("id", "other").agg(F.max("score").alias("score"))
    graph = stored(best(found, "id", "other", NEIGHBOURS).withColumn("fresh", F.lit(True)), "graph")
    few = FEW * graph.count()
    while graph.where("fresh").count() > few:
        around = stored(both_ways(graph).withColumnRenamed("next", "id"), "around")
        changed = around.where("fresh").select("at").distinct()
        worst = graph.groupBy("id").agg(F.when(F.count(F.lit(1)) < NEIGHBOURS, float("-inf")).otherwise(F.min("score")).alias("worst"))
        met = (around.join(changed, "at", "left_semi").join(points.join(worst, "id"), "id").select("at", "id", "vector", "worst", "fresh")
               .repartition("at").sortWithinPartitions("at"))
        closer = met.mapInArrow(_compare_neighbours, EDGES).withColumn("fresh", F.lit(True))
        joined = (graph.withColumn("fresh", F.lit(False)).unionByName(closer)
                  .groupBy("id", "other").agg(F.max("score").alias("score"), F.min("fresh").alias("fresh")))
        graph = stored(best(joined, "id", "other", NEIGHBOURS), "graph")
    return graph


def both_ways(graph: DataFrame) -> DataFrame:
    """(at, next, fresh): the graph's edges, and its best 2 * NEIGHBOURS from the other end, as a far-off point is in nobody's list."""
    back = best(graph.select(F.col("other").alias("at"), F.col("id").alias("next"), "score", "fresh"), "at", "next", 2 * NEIGHBOURS)
    return (graph.select(F.col("id").alias("at"), F.col("other").alias("next"), "fresh").unionByName(back.drop("score"))
            .groupBy("at", "next").agg(F.max("fresh").alias("fresh")))


def search(graph: DataFrame, points: DataFrame, queries: DataFrame, most: int) -> DataFrame:
    """(id, other, score): the ``most`` nearest points that a greedy walk finds for each of ``queries`` (id), itself excluded.

    The graph's scores are in single precision; here every pair is scored in double precision.
    """
    edges = stored(both_ways(graph).select("at", "next"), "edges")
    own = points.join(queries, "id", "left_semi").select("id", F.col("vector").alias("own"))
    others = points.select(F.col("id").alias("other"), "vector")

    def scored(pairs: DataFrame) -> DataFrame:
        return pairs.join(others, "other").join(own, "id").select("id", "other", inner_product("vector", "own").alias("score"))

    found = stored(scored(graph.join(queries, "id", "left_semi").select("id", "other")), "found")
    looked = None
    while True:
        front = best(found, "id", "other", EXPANDED).select("id", F.col("other").alias("at"))
        front = stored(front if looked is None else front.join(looked, ["id", "at"], "left_anti"), "front")
        if front.isEmpty():
            return best(found, "id", "other", most)
        reached = (front.join(edges, "at").select("id", F.col("next").alias("other")).where("id != other").distinct()
                   .join(found.select("id", "other"), ["id", "other"], "left_anti"))
        looked = front if looked is None else looked.unionByName(front)
        found = stored(best(found.unionByName(scored(reached)), "id", "other", most + EXPANDED), "found")


def nearest(vectors: DataFrame, asks: F.Column, most: int) -> DataFrame:
    """(query_id, rank, vec_id, score) for the rows of ``vectors`` (vec_id, embedding) where ``asks`` holds.

    The ``most`` nearest other rows that are found, nearest first, equal scores
    by vec_id. Rows repeated under one vec_id count as one.
    """
    rows = usable(vectors).dropDuplicates(["vec_id"])
    rows = stored(rows.withColumn("a", F.xxhash64("embedding")).withColumn("b", F.xxhash64(F.lit(1), "embedding")), "vectors")
    points = stored(rows.groupBy("a", "b").agg(F.min("vec_id").alias("id"), F.first("embedding").alias("vector")), "points")
    of_point = rows.join(points.select("a", "b", "id"), ["a", "b"]).select("vec_id", "id")
    members = stored(of_point.withColumn("nth", F.row_number().over(Window.partitionBy("id").orderBy("vec_id")))
                     .where(F.col("nth") <= most + 1).select(F.col("id").alias("other"), "vec_id"), "members")
    queries = stored(of_point.where(asks).select(F.col("vec_id").alias("query_id"), "id"), "queries")
    points = points.select("id", "vector")
    found = search(neighbour_graph(points), points, queries.select("id").distinct(), most)
    same = (points.join(queries, "id", "left_semi").select("id", F.col("id").alias("other"), inner_product("vector", "vector").alias("score")))
    lists = stored(found.unionByName(same).join(members, "other").select("id", "vec_id", "score"), "lists")
    lists = best(lists, "id", "vec_id", most + 1)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (join_split(queries, lists, "id", spread_by="query_id").where("query_id != vec_id")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest stored vectors of each whose id is divisible by 20."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)
