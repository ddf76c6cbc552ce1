"""Leaderboards of network spend.

Ranking is friend_spend descending, ties to the smaller passenger_id. Top-k per
date is ``row_number`` over a window partitioned by date and filtered to
``<= k``; Spark plans this as a window group limit that keeps only k rows per
date in every task before the shuffle, so a busy date never moves whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def leaderboard_order():
    """friend_spend descending, ties to the smaller passenger_id."""
    return F.desc("friend_spend"), F.asc("passenger_id")


def rank_by_friend_spend(network: DataFrame, k: int) -> DataFrame:
    """The k highest friend spenders of every date, numbered 1..k in ``rank``."""
    w = Window.partitionBy("date").orderBy(*leaderboard_order())
    return network.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def daily_leaderboard(network: DataFrame, date, k: int = 10) -> DataFrame:
    """The k passengers of ``date`` whose friends spent the most (fewer if fewer exist)."""
    one_day = network.where(F.col("date") == F.lit(date).cast("date"))
    return rank_by_friend_spend(one_day, k).select("rank", "date", "passenger_id", "self_spend", "friend_spend")


def leaderboard_all_dates(network: DataFrame, k: int = 10) -> DataFrame:
    return rank_by_friend_spend(network, k).select("rank", "date", "passenger_id", "self_spend", "friend_spend")


def high_value_cohort(network: DataFrame, date, n: int = 1000) -> DataFrame:
    """(rank, passenger_id): the top n passengers by friend spend on ``date``."""
    return daily_leaderboard(network, date, n).select("rank", "passenger_id")


def spend_history(network: DataFrame, passengers: DataFrame) -> DataFrame:
    """Network spend rows, on every date, of the passengers listed in ``passengers``."""
    ids = passengers.select("passenger_id").distinct()
    return network.join(ids, "passenger_id", "left_semi").select("date", "passenger_id", "self_spend", "friend_spend")


def cohort_overlap_by_date(network: DataFrame, n: int = 1000) -> DataFrame:
    """Per date: the top-n cohort's size and how many of it were in the previous day's top n.

    Shows how fast a cohort fixed at stream start goes stale. Both sides hold at
    most n rows per date, so the join moves at most n rows per date.
    """
    cohorts = rank_by_friend_spend(network, n).select("date", "passenger_id")
    previous = cohorts.select(F.date_add("date", 1).alias("date"), "passenger_id", F.lit(1).alias("_was"))
    return (cohorts.join(previous, ["date", "passenger_id"], "left")
            .groupBy("date")
            .agg(F.count(F.lit(1)).alias("cohort_size"),
                 F.count("_was").alias("carried_over"))
            .withColumn("new_members", F.col("cohort_size") - F.col("carried_over")))
