"""Batch jobs over the typed trip tables and the edge tables of a data folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgraph.operators import communities
from tripgraph.operators import edges as edge_ops
from tripgraph.operators import graph
from tripgraph.operators import network as net
from tripgraph.operators import ranking
from tripgraph.operators import trips as trip_ops
from tripgraph.operators import two_hop, value
from tripgraph.session import shared_dir, use_utc, work_dir
from tripgraph.sinks import files, serving
from tripgraph.sources.tables import fleet_trips, read_table

FRIEND_PAIRS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("passenger_id", T.LongType()),
    T.StructField("passenger_amount", T.DecimalType(38, 2)),
    T.StructField("friend_id", T.LongType()),
    T.StructField("friend_amount", T.DecimalType(38, 2)),
])

# The last full day of trips; the default date of the leaderboards and the cohort.
DEFAULT_DATE = "2025-05-31"
DEFAULT_PERIOD = ("2025-03-01", "2025-05-31")


# ---- inputs -------------------------------------------------------------------------------

def load_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trips of both fleets with a ``fleet`` column; pins the session to UTC."""
    use_utc(spark)
    return fleet_trips(spark, folder)


def load_valid_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips of both fleets (see :func:`tripgraph.operators.trips.valid_trips`)."""
    return trip_ops.valid_trips(load_trips(spark, folder))


def load_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The directed edge bag: typed edges plus the text edges whose fields are integers."""
    return edge_ops.edge_union(read_table(spark, folder, "friend_edges"), read_table(spark, folder, "friend_edges_text"))


def load_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Each passenger's spend per drop-off day over valid trips."""
    return net.daily_passenger_spend(load_valid_trips(spark, folder))


def load_network_spend_on(spark: SparkSession, folder: str, date: str) -> DataFrame:
    """Network spend of one date. Daily spend is cut to that date before both joins, so only
    that day's trips are aggregated on the passenger side and on the friend side."""
    daily = load_daily_spend(spark, folder).where(F.col("date") == F.lit(date).cast("date"))
    return net.network_spend(daily, load_edges(spark, folder))


def load_network_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Own and same-day friends' spend per date and passenger (lazy, nothing written)."""
    return net.network_spend(load_daily_spend(spark, folder), load_edges(spark, folder))


# ---- trips --------------------------------------------------------------------------------

def valid_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips of both fleets, typed, with their drop-off date and total in cents."""
    return load_valid_trips(spark, folder)


def trip_rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Trip rows of each fleet failing validation, counted under their first failing check."""
    return trip_ops.trip_rejects_by_reason(load_trips(spark, folder))


def spend_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips narrowed to drop-off time, 7-character drop-off cell, total and passenger."""
    return trip_ops.spend_facts(load_valid_trips(spark, folder))


def trip_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Both time texts of every trip row parsed in either accepted layout, with the drop-off date."""
    return trip_ops.trip_time_parse(load_trips(spark, folder))


def fleet_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per fleet and drop-off day: valid trips, distinct passengers and spend."""
    return trip_ops.fleet_daily_summary(load_valid_trips(spark, folder))


def daily_cell_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and 7-character drop-off cell: spend, trips and distinct passengers."""
    return trip_ops.daily_cell_spend(load_valid_trips(spark, folder))


def duplicate_trip_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per fleet: rows, distinct rows, repeated rows and rows that occur more than once."""
    return trip_ops.duplicate_trip_report(load_trips(spark, folder))


def trip_location_text(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup and drop-off ``"lat, lon"`` text built from the coordinates at full precision."""
    return trip_ops.location_texts(load_trips(spark, folder))


def location_text_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Location text of every trip parsed back to numbers and checked against the coordinates."""
    return trip_ops.location_text_parse(load_trips(spark, folder))


# ---- edges --------------------------------------------------------------------------------

def friend_edge_union(spark: SparkSession, folder: str) -> DataFrame:
    """One directed edge bag from the typed edge table and the text edge file."""
    return load_edges(spark, folder)


def friend_degree_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Out- and in-degree and distinct friends of every id in the edge bag."""
    return edge_ops.friend_degree_counts(load_edges(spark, folder))


def edge_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of the edge sources: rows, rejects, duplicates, self-loops, reciprocity, ids."""
    return edge_ops.edge_quality_report(read_table(spark, folder, "friend_edges"),
                                        read_table(spark, folder, "friend_edges_text"))


# ---- network spend ------------------------------------------------------------------------

def daily_passenger_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Each passenger's total spend per drop-off day over both fleets' valid trips."""
    return load_daily_spend(spark, folder)


def spend_edge_expansion(spark: SparkSession, folder: str) -> DataFrame:
    """Each passenger-day of spend repeated once per outgoing edge: the first network join."""
    return net.expand_spend_to_edges(load_daily_spend(spark, folder), load_edges(spark, folder))


def friend_pairs_by_day(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Friend pairs exported as CSV files sorted by (date, passenger_id, friend_id).

    The global sort range-partitions the pairs, so part files hold consecutive
    key ranges, in order. Returns the written pairs, in that order.
    """
    out = out or work_dir(spark, "friend_pairs")
    daily = load_daily_spend(spark, folder)
    edges = load_edges(spark, folder)
    pairs = net.friend_pairs(net.expand_spend_to_edges(daily, edges), daily, edges)
    # the global sort samples its input first; persist so the joins run once
    pairs = pairs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        files.write_csv(net.sort_friend_pairs(pairs), out)
    finally:
        pairs.unpersist()
    return files.read_sorted_csv(spark, out, FRIEND_PAIRS, *net.FRIEND_PAIRS_ORDER)


def register_views(spark: SparkSession, folder: str, prefix: str = "") -> dict[str, DataFrame]:
    """Expose trips, daily spend, edges, expanded spend and friend pairs as SQL views.

    Views: ``{prefix}trips``, ``{prefix}valid_trips``, ``{prefix}daily_spend``,
    ``{prefix}friend_edges``, ``{prefix}expanded_spend``, ``{prefix}friend_pairs``.
    """
    trips = load_trips(spark, folder)
    valid = trip_ops.valid_trips(trips)
    daily = net.daily_passenger_spend(valid)
    edges = load_edges(spark, folder)
    expanded = net.expand_spend_to_edges(daily, edges)
    pairs = net.friend_pairs(expanded, daily, edges)
    views = {"trips": trips, "valid_trips": valid, "daily_spend": daily, "friend_edges": edges,
             "expanded_spend": expanded, "friend_pairs": pairs}
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return views


# Network spend over the registered views; the SQL route of the same plan.
NETWORK_SPEND_FROM_VIEWS_SQL = """
SELECT date, passenger_id,
       CAST(max(passenger_amount) AS DECIMAL(38,2)) AS self_spend,
       CAST(sum(friend_amount) AS DECIMAL(38,2)) AS friend_spend
FROM {prefix}friend_pairs
GROUP BY date, passenger_id
"""


def network_spend_sql(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Network spend computed by Spark SQL over the registered views."""
    register_views(spark, folder, prefix)
    return spark.sql(NETWORK_SPEND_FROM_VIEWS_SQL.format(prefix=prefix))


def delivered_days(trips: DataFrame) -> DataFrame:
    """(date) of every trip row, valid or not: the days that a run replaces, even if they have no result now."""
    return trip_ops.checked_trips(trips).select(F.to_date("_dropoff_ts").alias("date"))


def publish_network_spend(network: DataFrame, out: str, delivered: DataFrame) -> tuple[str, str]:
    """Write both serving layouts below ``out``, replacing the ``delivered`` days; returns (by_date, by_passenger) paths."""
    by_date, by_passenger = f"{out}/spend_by_date", f"{out}/spend_by_passenger"
    serving.write_spend_by_date(network, by_date, delivered)
    spark = network.sparkSession
    serving.write_spend_by_passenger(serving.read_spend_by_date(spark, by_date), by_passenger)
    return by_date, by_passenger


def network_spend_batch(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The batch job: network spend per date and passenger, published to both serving layouts.

    Returns the rows read back from the by-date layout.
    """
    out = out or work_dir(spark, "network_spend")
    network = network_spend_sql(spark, folder)
    by_date, _ = publish_network_spend(network, out, delivered_days(load_trips(spark, folder)))
    return serving.read_spend_by_date(spark, by_date)


def network_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Network spend as a lazy DataFrame, without writing anything."""
    return load_network_spend(spark, folder)


# ---- leaderboards -------------------------------------------------------------------------

def daily_leaderboard(spark: SparkSession, folder: str, date: str = DEFAULT_DATE, k: int = 10) -> DataFrame:
    """The k passengers of ``date`` whose friends spent the most, with their own spend."""
    return ranking.daily_leaderboard(load_network_spend_on(spark, folder, date), date, k)


def high_value_cohort(spark: SparkSession, folder: str, date: str = DEFAULT_DATE, n: int = 1000) -> DataFrame:
    """The cohort followed by the live job: the top n passengers by friend spend on ``date``."""
    return ranking.high_value_cohort(load_network_spend_on(spark, folder, date), date, n)


def leaderboard_all_dates(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The top-k leaderboard of friend spend for every date at once."""
    return ranking.leaderboard_all_dates(load_network_spend(spark, folder), k)


def passenger_spend_history(spark: SparkSession, folder: str, passengers: DataFrame | None = None,
                            date: str = DEFAULT_DATE, out: str | None = None) -> DataFrame:
    """Network spend on every date of the given passengers (default: the leaderboard of ``date``),
    served from the by-passenger layout."""
    out = out or work_dir(spark, "spend_history")
    network = load_network_spend(spark, folder)
    by_passenger = f"{out}/spend_by_passenger"
    serving.write_spend_by_passenger(network, by_passenger)
    if passengers is None:
        passengers = ranking.daily_leaderboard(spark.read.schema(serving.SPEND_BY_PASSENGER).parquet(by_passenger), date, 10)
    return serving.lookup_spend_by_passenger(spark, by_passenger, passengers)


def passenger_period_network_spend(spark: SparkSession, folder: str, first: str = DEFAULT_PERIOD[0],
                                   last: str = DEFAULT_PERIOD[1]) -> DataFrame:
    """Network spend summed per passenger over the dates ``first``..``last``."""
    return net.period_network_spend(load_network_spend(spark, folder), first, last)


def top_contributing_friends(spark: SparkSession, folder: str, date: str = DEFAULT_DATE,
                             k: int = 10, m: int = 5) -> DataFrame:
    """For each of the k leaders of ``date``, the m friends contributing most to their friend spend."""
    daily = load_daily_spend(spark, folder).where(F.col("date") == F.lit(date).cast("date"))
    edges = load_edges(spark, folder)
    leaders = ranking.daily_leaderboard(net.network_spend(daily, edges), date, k)
    return net.top_contributing_friends(daily, edges, leaders, m)


def two_hop_friend_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and passenger, the same-day spend of friends of friends who are not direct friends."""
    return two_hop.two_hop_friend_spend(load_daily_spend(spark, folder), load_edges(spark, folder))


def approx_daily_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily spend for every date."""
    return net.daily_spend_quantiles(load_daily_spend(spark, folder))


def friend_circles(spark: SparkSession, folder: str) -> DataFrame:
    """Connected friend circles of the undirected friendship graph (see :mod:`tripgraph.operators.graph`)."""
    shared_dir(spark)  # the rounds checkpoint into the shared folder
    return graph.friend_circles(load_edges(spark, folder))


def friend_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Closely knit communities of the friendship graph, each with its members, their spend and how far friendships stay inside."""
    shared_dir(spark)  # the rounds checkpoint into the shared folder
    edges = load_edges(spark, folder)
    return communities.community_spend(communities.communities(edges), edges, load_valid_trips(spark, folder))


def network_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per passenger with a valid trip: their spend, and the value of their network of friends, friends of friends and so on."""
    shared_dir(spark)  # the steps checkpoint into the shared folder
    return value.network_values(load_valid_trips(spark, folder), load_edges(spark, folder))


def cohort_overlap_by_date(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """Per date, the top-n cohort's size and how many of it were in the previous day's cohort."""
    return ranking.cohort_overlap_by_date(load_network_spend(spark, folder), n)


def daily_network_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per date, spenders, how many had a friend who spent that day, and both groups' spend."""
    daily = load_daily_spend(spark, folder)
    return net.daily_network_reach(daily, net.network_spend(daily, load_edges(spark, folder)))


def friend_spend_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per date, how close friends' daily spend is to each other, compared with passengers at large."""
    return net.friend_spend_likeness(load_daily_spend(spark, folder), load_edges(spark, folder))


def rolling_network_spend(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Per date and passenger with network spend, own and friends' spend over the last ``days`` days."""
    return net.rolling_network_spend(load_network_spend(spark, folder), days)


# ---- serving-table upserts ----------------------------------------------------------------

def upsert_network_spend(trips: DataFrame, edges: DataFrame, by_date: str) -> DataFrame:
    """Compute network spend from a trip delivery and replace exactly the dates it holds.

    ``trips`` must hold complete days (every trip of each date it touches);
    other dates in the table are left untouched, and repeating a delivery
    changes nothing. Returns the whole table after the upsert.
    """
    network = net.network_spend(net.daily_passenger_spend(trip_ops.valid_trips(trips)), edges)
    serving.write_spend_by_date(network, by_date, delivered_days(trips))
    return serving.read_spend_by_date(trips.sparkSession, by_date)
