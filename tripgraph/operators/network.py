"""Network spend: each passenger's own daily spend and the same-day spend of their friends.

Plan shape (one lazy plan, no intermediate files):

    valid trips -> daily spend (date, passenger)           aggregate, partial before the shuffle
    daily spend JOIN edges ON passenger_id = self_id       "expanded spend": one row per edge per active day
    expanded    JOIN daily spend ON (date, friend_id)      "friend pairs": both spent that day
    pairs -> (date, passenger): own spend, sum of friends' spend

Both joins are inner: a passenger gets a row only if they and at least one
friend spent that day; nothing is zero-filled. Daily spend is aggregated before
joining, which bounds the fan-out to active passenger-days. The daily-spend
side of the second join is already hash-partitioned on (date, passenger_id) by
its own aggregation, so Spark reuses that shuffle. A hub passenger with very
many friends is a hot key of the first join, a friend of very many passengers
one of the second; both are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgraph.functions.money import TOTALS
from tripgraph.operators import skew

FRIEND_PAIRS_ORDER = ("date", "passenger_id", "friend_id")


def daily_passenger_spend(valid: DataFrame) -> DataFrame:
    """(date, passenger_id, sum_total_amount): exact sum of a passenger's valid totals per drop-off day."""
    return (valid.groupBy("date", "passenger_id")
            .agg(F.sum("total_amount").cast(TOTALS).alias("sum_total_amount")))


def expand_spend_to_edges(daily: DataFrame, edges: DataFrame, split_hot: bool = True) -> DataFrame:
    """Each passenger-day of spend repeated once per outgoing edge (duplicates count twice).

    A passenger with very many edges is a hot key; their edges are spread over
    many tasks by friend (see :mod:`tripgraph.operators.skew`). Without
    ``split_hot``, edges stored in buckets of ``self_id`` are joined where they are.
    """
    outgoing = edges.select(F.col("self_id").alias("passenger_id"), "friend_id")
    joined = (skew.join_split(outgoing, daily, "passenger_id", spread_by="friend_id") if split_hot
              else daily.join(outgoing, "passenger_id"))
    return joined.select("date", "passenger_id", "sum_total_amount", "friend_id")


def friend_pairs(expanded: DataFrame, daily: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """Same-day pairs of a spending passenger and a spending friend, with both amounts.

    With ``edges``, the friends that most of them lead to are split over many tasks.
    """
    friend_daily = daily.select("date", F.col("passenger_id").alias("friend_id"),
                                F.col("sum_total_amount").alias("friend_amount"))
    joined = (expanded.join(friend_daily, ["date", "friend_id"]) if edges is None
              else skew.join_split(expanded, friend_daily, "friend_id", "passenger_id", also=("date",), counted=edges))
    return joined.select("date", "passenger_id", F.col("sum_total_amount").alias("passenger_amount"),
                         "friend_id", "friend_amount")


def sort_friend_pairs(pairs: DataFrame) -> DataFrame:
    """Friend pairs in export order (range-partitioned global sort)."""
    return pairs.orderBy(*FRIEND_PAIRS_ORDER)


def network_spend_from_pairs(pairs: DataFrame) -> DataFrame:
    """(date, passenger_id, self_spend, friend_spend) from friend pairs.

    ``passenger_amount`` is constant within a group, so ``max`` takes it once.
    """
    return (pairs.groupBy("date", "passenger_id")
            .agg(F.max("passenger_amount").cast(TOTALS).alias("self_spend"),
                 F.sum("friend_amount").cast(TOTALS).alias("friend_spend")))


def network_spend(daily: DataFrame, edges: DataFrame) -> DataFrame:
    """Own and friends' spend of each day on which a passenger and a friend of theirs spent.

    An edge takes the list of its passenger's days to the friend, so it is one row there,
    not one for each day. What the friend spent on these days is summed up before it moves on.
    """
    # nulls match nothing below, and a sum of valid totals is none; stated once, all uses read the same rows and columns, so Spark computes daily spend once
    daily = daily.where("date IS NOT NULL AND passenger_id IS NOT NULL AND sum_total_amount IS NOT NULL")
    days = daily.groupBy("passenger_id").agg(F.collect_list("date").alias("days"))
    dated = skew.join_split(edges.select(F.col("self_id").alias("passenger_id"), "friend_id"), days, "passenger_id", spread_by="friend_id")
    friend_daily = daily.select("date", F.col("passenger_id").alias("friend_id"), F.col("sum_total_amount").alias("friend_amount"))
    friends = (skew.join_split(dated, friend_daily, "friend_id", "passenger_id", counted=edges).where(F.array_contains("days", F.col("date")))
               .groupBy("date", "passenger_id").agg(F.sum("friend_amount").cast(TOTALS).alias("friend_spend")))
    return (daily.join(friends, ["date", "passenger_id"])
            .select("date", "passenger_id", F.col("sum_total_amount").cast(TOTALS).alias("self_spend"), "friend_spend"))


def period_network_spend(network: DataFrame, first, last) -> DataFrame:
    """Network spend summed per passenger over the dates first..last (inclusive)."""
    return (network.where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
            .groupBy("passenger_id")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.sum("self_spend").cast(TOTALS).alias("self_spend"),
                 F.sum("friend_spend").cast(TOTALS).alias("friend_spend")))


def daily_spend_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily spend per date.

    ``percentile_approx`` keeps a bounded sketch per date (relative rank error
    about ``1 / accuracy``), merged across tasks, so no date is ever collected.
    """
    q = F.percentile_approx("sum_total_amount", [0.5, 0.9, 0.99], accuracy)
    return (daily.groupBy("date")
            .agg(F.count(F.lit(1)).alias("passengers"), q.alias("_q"))
            .select("date", "passengers",
                    F.col("_q")[0].cast(TOTALS).alias("p50"),
                    F.col("_q")[1].cast(TOTALS).alias("p90"),
                    F.col("_q")[2].cast(TOTALS).alias("p99")))


def top_contributing_friends(daily: DataFrame, edges: DataFrame, leaders: DataFrame, m: int = 5) -> DataFrame:
    """For each leader (date, passenger_id), the m friends contributing most to their friend spend.

    A friend contributes its daily spend times the number of edges from the
    leader to it. ``leaders`` holds at most k rows per date (a ranking
    parameter), so its ids are broadcast and the edge side is cut down by a
    semi-join before anything is aggregated.
    """
    leader_ids = leaders.select("date", "passenger_id")
    leader_set = F.broadcast(leader_ids.select(F.col("passenger_id").alias("self_id")).distinct())
    leader_edges = (edges.join(leader_set, "self_id", "left_semi")
                    .groupBy("self_id", "friend_id").agg(F.count(F.lit(1)).alias("edges")))
    friend_daily = daily.select("date", F.col("passenger_id").alias("friend_id"),
                                F.col("sum_total_amount").alias("amount"))
    contributions = (leader_ids
                     .join(leader_edges, leader_ids["passenger_id"] == leader_edges["self_id"])
                     .join(friend_daily, ["date", "friend_id"])
                     .select("date", "passenger_id", "friend_id",
                             (F.col("amount") * F.col("edges")).cast(TOTALS).alias("contribution")))
    w = Window.partitionBy("date", "passenger_id").orderBy(F.desc("contribution"), "friend_id")
    return (contributions.withColumn("friend_rank", F.row_number().over(w))
            .where(F.col("friend_rank") <= m)
            .select("date", "passenger_id", "friend_rank", "friend_id", "contribution"))


def daily_network_reach(daily: DataFrame, network: DataFrame) -> DataFrame:
    """Per date: passengers who spent, how many of them had a spending friend that day, and both
    groups' own spend. Both inputs are keyed by (date, passenger_id), so the left join reuses
    their partitioning and the result is one partially aggregated row per date."""
    flagged = daily.join(network.select("date", "passenger_id", F.lit(1).alias("_net")),
                         ["date", "passenger_id"], "left")
    return (flagged.groupBy("date")
            .agg(F.count(F.lit(1)).alias("spenders"),
                 F.count("_net").alias("networked"),
                 F.sum("sum_total_amount").cast(TOTALS).alias("spend"),
                 F.sum(F.when(F.col("_net").isNotNull(), F.col("sum_total_amount"))).cast(TOTALS)
                 .alias("networked_spend")))


def friend_spend_likeness(daily: DataFrame, edges: DataFrame) -> DataFrame:
    """Per date, how alike friends' spend is: their correlation and mean gap, next to the mean gap of all passengers.

    A friend pair is a distinct directed edge between two passengers who both
    spent that day. The gap of all passengers needs no pairs: in order of spend,
    an amount lies above each lower one, so counts and sums of those suffice.
    Equal amounts are counted first, which bounds a day by its different amounts.
    """
    simple = edges.where(F.col("self_id") != F.col("friend_id")).distinct()
    own, friends = F.col("passenger_amount").cast("double"), F.col("friend_amount").cast("double")
    varied = (F.min(own) < F.max(own)) & (F.min(friends) < F.max(friends))
    correlation = F.when(varied, F.try_divide(F.covar_pop(own, friends), F.stddev_pop(own) * F.stddev_pop(friends)))
    pairs = (friend_pairs(expand_spend_to_edges(daily, simple), daily, simple).groupBy("date")
             .agg(F.count(F.lit(1)).alias("pairs"), correlation.alias("correlation"),
                  F.avg(F.abs(own - friends)).alias("friend_gap")))
    amounts = (daily.groupBy("date", F.col("sum_total_amount").cast("double").alias("amount"))
               .agg(F.count(F.lit(1)).cast("double").alias("n")))
    lower = Window.partitionBy("date").orderBy("amount").rowsBetween(Window.unboundedPreceding, -1)
    above = F.col("amount") * F.sum("n").over(lower) - F.sum(F.col("amount") * F.col("n")).over(lower)
    everyone = (amounts.withColumn("above", F.col("n") * F.coalesce(above, F.lit(0.0))).groupBy("date")
                .agg((F.sum("above") / (F.sum("n") * F.greatest(F.sum("n") - 1, F.lit(1.0)) / 2)).alias("general_gap")))
    return pairs.join(everyone, "date").select("date", "pairs", "correlation", "friend_gap", "general_gap")


def rolling_network_spend(network: DataFrame, days: int = 7) -> DataFrame:
    """Per network-spend row: the passenger's own and friends' spend summed over the ``days``
    calendar days ending that date (dates without a row add nothing).

    The window is per passenger over its dates, so a group holds at most one
    row per date, however active the passenger is.
    """
    w = (Window.partitionBy("passenger_id").orderBy(F.unix_date("date"))
         .rangeBetween(-(days - 1), Window.currentRow))
    return network.select(
        "date", "passenger_id",
        F.count(F.lit(1)).over(w).alias("days_with_rows"),
        F.sum("self_spend").over(w).cast(TOTALS).alias("self_spend_window"),
        F.sum("friend_spend").over(w).cast(TOTALS).alias("friend_spend_window"))
