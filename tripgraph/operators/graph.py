"""Connected parts of a graph, and friend circles: those of the friendship graph taken without direction.

Alternating large-star and small-star steps: every link points from an id to a
smaller one. A large-star step ties each id's larger neighbours to the smallest
id it knows; a small-star step does so for its smaller neighbours. Both keep
what is connected, and the links end as stars around each part's smallest id.
The number of steps grows with the logarithm of the graph's size, not with its
longest path.

Links are checkpointed in the shared folder after each pair of steps, so a lost
executor costs one pair. An id with very many neighbours (a hub, or the root of
a giant part) is split over many tasks (:mod:`tripgraph.operators.skew`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.operators.skew import join_split


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    best = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("best"))
    larger = both.where(F.col("low") > F.col("high"))
    return (join_split(larger, best, "high", spread_by="low")
            .select(F.col("low").alias("high"), F.col("best").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    best = links.groupBy("high").agg(F.min("low").alias("best"))
    moved = (join_split(links, best, "high", spread_by="low").where(F.col("low") != F.col("best"))
             .select(F.col("low").alias("high"), F.col("best").alias("low")))
    return moved.unionByName(best.withColumnRenamed("best", "low")).distinct()


def connected_parts(links: DataFrame, one: str, other: str) -> DataFrame:
    """(id, root) for every id in the links ``one`` - ``other``; root is the smallest id of its part."""
    ids = links.select(F.col(one).alias("id")).unionByName(links.select(F.col(other).alias("id"))).distinct()
    current = (links.where(F.col(one) != F.col(other))
               .select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low")).distinct().checkpoint())
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return (ids.join(current, ids["id"] == current["high"], "left")
                    .select("id", F.coalesce("low", "id").alias("root")))
        before = state
        current = _small_star(_large_star(current)).checkpoint()


def friend_circles(edges: DataFrame) -> DataFrame:
    """(passenger_id, circle_id, circle_size) for every id appearing in an edge."""
    members = connected_parts(edges, "self_id", "friend_id")
    sizes = members.groupBy("root").agg(F.count(F.lit(1)).alias("circle_size"))
    return (join_split(members, sizes, "root", spread_by="id")
            .select(F.col("id").alias("passenger_id"), F.col("root").alias("circle_id"), "circle_size"))
