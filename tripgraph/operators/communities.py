"""Closely knit communities of a graph, by local moves that raise its modularity.

Modularity compares the links inside communities with what chance would put
there, given how many links each id has. Every id starts on its own. In a round, an
id moves to the neighbouring community where this gains most. As all decide at
once, only half of the ids, drawn anew by a hash in each round, may move; two
neighbours then do not swap places forever. When hardly any id moves, communities
become the ids of a smaller graph, and the rounds start again on that one, until
modularity stops rising.

The state is one row for each id, written to the shared folder after each round. Ids and communities with very many links are split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.functions.money import TOTALS
from tripgraph.operators import skew
from tripgraph.sources.tables import written

JOB = "communities"
FEW_MOVES = 0.01
MOST_ROUNDS = 12
LEAST_GAIN = 1e-3


def weighted_links(edges: DataFrame) -> DataFrame:
    """(a, b, w), each link in both directions; friends who name each other are linked twice as strongly."""
    pairs = edges.where("self_id != friend_id").distinct()
    both = pairs.select(F.col("self_id").alias("a"), F.col("friend_id").alias("b")).unionByName(pairs.select(F.col("friend_id").alias("a"), F.col("self_id").alias("b")))
    return both.groupBy("a", "b").agg(F.count(F.lit(1)).cast("double").alias("w"))


def moved(links: DataFrame, nodes: DataFrame, popular: DataFrame, total: float, turn: int) -> DataFrame:
    """``nodes`` (id, strength, home) after one round, with ``moves``: whether the id changed its community."""
    homes = nodes.select(F.col("id").alias("b"), F.col("home").alias("to"))
    toward = skew.join_split(links.where("a != b"), homes, "b", "a", frequent=popular).groupBy(F.col("a").alias("id"), "to").agg(F.sum("w").alias("w"))
    stay = nodes.select("id", F.col("home").alias("to"), F.lit(0.0).alias("w"))
    options = toward.unionByName(stay).groupBy("id", "to").agg(F.sum("w").alias("w"))
    size = nodes.groupBy(F.col("home").alias("to")).agg(F.sum("strength").alias("size"))
    priced = options.join(size, "to").join(nodes, "id")
    others = F.col("size") - F.when(F.col("to") == F.col("home"), F.col("strength")).otherwise(0.0)
    gain = F.round(F.col("w") - F.col("strength") * others / total, 9)
    best = (priced.groupBy("id").agg(F.first("strength").alias("strength"), F.first("home").alias("home"),
                                     F.max(F.when(F.col("to") == F.col("home"), gain)).alias("own"),
                                     F.max(F.struct(gain.alias("gain"), (-F.col("to")).alias("to"))).alias("best")))
    free = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(2)) == 0
    goes = free & (F.col("best.gain") > F.col("own"))
    return best.select("id", "strength", F.when(goes, -F.col("best.to")).otherwise(F.col("home")).alias("home"), goes.alias("moves"))


def settled(links: DataFrame, total: float) -> DataFrame:
    """(id, home) once hardly any id moves."""
    popular = written(skew.frequent_keys(links, "b"), JOB)
    nodes = written(links.groupBy(F.col("a").alias("id")).agg(F.sum("w").alias("strength")).withColumn("home", F.col("id")), JOB)
    for turn in range(MOST_ROUNDS):
        nodes = written(moved(links, nodes, popular, total, turn), JOB)
        share = nodes.agg(F.avg(F.col("moves").cast("double"))).first()[0]
        nodes = nodes.drop("moves")
        if turn and share <= FEW_MOVES:
            break
    return nodes.select("id", "home")


def modularity(links: DataFrame, total: float) -> float:
    """Of the graph whose ids are the communities."""
    sizes = links.groupBy("a").agg(F.sum("w").alias("size"), F.sum(F.when(F.col("a") == F.col("b"), F.col("w")).otherwise(0.0)).alias("inside"))
    return sizes.agg(F.sum(F.col("inside") / total - (F.col("size") / total) ** 2)).first()[0]


def communities(edges: DataFrame) -> DataFrame:
    """(id, community) of every id that has a friend or is one; an id whose only friend is itself has none.

    A community is named by its smallest id. Reruns on the same graph agree.
    """
    links = written(weighted_links(edges), JOB)
    members = links.select(F.col("a").alias("id")).distinct().withColumn("home", F.col("id"))
    total = links.agg(F.sum("w")).first()[0]
    quality = modularity(links, total) if total else 0.0
    while total:
        homes = settled(links, total)
        joined = skew.join_split(links, homes.withColumnsRenamed({"id": "a", "home": "to_a"}), "a", "b")
        merged = written(skew.join_split(joined, homes.withColumnsRenamed({"id": "b", "home": "to_b"}), "b", "a", counted=links)
                         .groupBy(F.col("to_a").alias("a"), F.col("to_b").alias("b")).agg(F.sum("w").alias("w")), JOB)
        better = modularity(merged, total)
        if better < quality + LEAST_GAIN:
            break
        members = written(skew.join_split(members.withColumnRenamed("home", "before"), homes.withColumnRenamed("id", "before"), "before", "id")
                          .select("id", "home"), JOB)
        links, quality = merged, better
    names = members.groupBy("home").agg(F.min("id").alias("community"))
    return skew.join_split(members, names, "home", "id").select("id", "community")


def community_spend(members: DataFrame, edges: DataFrame, valid: DataFrame) -> DataFrame:
    """(community_id, members, spenders, spend, inner_share), one row for each community.

    ``inner_share`` is the share of its members' friendships that stay inside. Spend of
    passengers without friends belongs to no community.
    """
    spend = valid.groupBy(F.col("passenger_id").alias("id")).agg(F.sum("total_amount").cast(TOTALS).alias("spend"))
    totals = (members.join(spend, "id", "left").groupBy(F.col("community").alias("community_id"))
              .agg(F.count(F.lit(1)).alias("members"), F.count("spend").alias("spenders"), F.coalesce(F.sum("spend"), F.lit(0)).cast(TOTALS).alias("spend")))
    friends = edges.where("self_id != friend_id").distinct()
    named = skew.join_split(friends, members.withColumnsRenamed({"id": "self_id", "community": "community_id"}), "self_id", "friend_id")
    named = skew.join_split(named, members.withColumnsRenamed({"id": "friend_id", "community": "other"}), "friend_id", "self_id", counted=friends)
    inner = named.groupBy("community_id").agg(F.avg((F.col("community_id") == F.col("other")).cast("double")).alias("inner_share"))
    return totals.join(inner, "community_id", "left")
