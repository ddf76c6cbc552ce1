"""How valuable a passenger's network is when friends of friends, and theirs in turn, count too.

Every id holds a value, and the values of all sum to 1. In a step, each id hands
HANDED of its value, in equal parts, to those who have it as a friend; what ids hand on that
are nobody's friend, and the rest of all values, goes to passengers by
their share of all spend. The values that a step leaves as they are (its fixed
point) are reached by repeating it: errors sum to zero and shrink at least by
HANDED in each step, in a well-knit graph much faster.

The state of a step is one row for each id, written as a table to the shared folder; a step is thus computed once.
An id whom very many have as a friend is split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.functions.money import TOTALS
from tripgraph.operators import skew
from tripgraph.sources.tables import written

HANDED = 0.85


def network_values(valid: DataFrame, edges: DataFrame, error: float = 1e-6) -> DataFrame:
    """(passenger_id, spend, value) of every passenger with a valid trip.

    Repeats the step until no value changes by more than ``error`` of itself, which
    leaves an error of a few times that. Duplicate edges and self-loops change nothing.
    """
    spend = valid.groupBy("passenger_id").agg(F.sum("total_amount").cast(TOTALS).alias("spend"))
    friends = written(edges.where("self_id != friend_id").distinct(), "friends")
    popularity = friends.groupBy("friend_id").agg(F.count(F.lit(1)).alias("followers"))
    ids = friends.select(F.explode(F.array("self_id", "friend_id")).alias("id")).distinct()
    state = written(ids.join(spend.withColumnRenamed("passenger_id", "id"), "id", "full")
                    .join(popularity.withColumnRenamed("friend_id", "id"), "id", "left"), "values")
    total = state.agg(F.sum("spend").cast("double")).first()[0]
    if not total:
        return spend.withColumn("value", F.lit(0.0))
    share = F.coalesce(F.col("spend").cast("double"), F.lit(0.0)) / total
    state = state.select("id", "spend", "followers", share.alias("share"), share.alias("value"))
    popular = written(skew.frequent_keys(friends, "friend_id"), "popular")
    unheld = F.sum(F.when(F.col("followers").isNull(), F.col("value")).otherwise(0.0))
    back, change = state.agg(unheld).first()[0], 1.0
    while change > error:
        handed = (skew.join_split(friends, state.where("followers > 0").select(F.col("id").alias("friend_id"), (F.col("value") / F.col("followers")).alias("part")),
                                  "friend_id", "self_id", frequent=popular)
                  .groupBy(F.col("self_id").alias("id")).agg(F.sum("part").alias("received")))
        value = (1 - HANDED + HANDED * back) * F.col("share") + HANDED * F.coalesce("received", F.lit(0.0))
        state = written(state.withColumnRenamed("value", "before").join(handed, "id", "left")
                        .select("id", "spend", "followers", "share", value.alias("value"), "before"), "values")
        change, back = state.agg(F.max(F.when(F.col("value") > 0, F.abs(F.col("value") - F.col("before")) / F.col("value")).otherwise(0.0)), unheld).first()
        state = state.drop("before")
    return state.where(F.col("spend").isNotNull()).select(F.col("id").alias("passenger_id"), "spend", "value")
