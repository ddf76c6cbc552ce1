"""Streaming jobs over the message table of a data folder, run to completion.

The stored table is read as a stream (``availableNow`` trigger), which
processes everything present and stops; a real deployment runs the same
queries on a processing-time trigger against files or Kafka.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgraph.functions import geohash, messages
from tripgraph.functions.times import format_message_time, parse_trip_time
from tripgraph.operators import network as net
from tripgraph.plans import spend
from tripgraph.session import use_utc, work_dir
from tripgraph.sources.tables import fleet_trips, written
from tripgraph.streaming import cohorts, dedup, live, network
from tripgraph.streaming.sources import table_stream

AVAILABLE_NOW = {"availableNow": True}


def live_cell_counts(spark: SparkSession, folder: str, date: str = spend.DEFAULT_DATE, n: int = 1000,
                     out: str | None = None, clock: str = live.ARRIVAL, delay: str = "10 minutes") -> DataFrame:
    """Run the live job over the whole message table and return the live-cells table.

    Messages the job cannot count are set aside, with their reason, in
    ``{out}/rejects`` by a second query over the same source.
    """
    use_utc(spark)
    out = out or work_dir(spark, f"live_cells_{clock}")
    cohort = live.snapshot_cohort(spend.high_value_cohort(spark, folder, date, n), f"{out}/cohort")
    rejects = live.start_rejects(table_stream(spark, folder), f"{out}/rejects", f"{out}/rejects_checkpoint",
                                 trigger=AVAILABLE_NOW)
    query = live.start_live_cells(table_stream(spark, folder), cohort, f"{out}/cells", f"{out}/checkpoint",
                                  clock=clock, delay=delay, trigger=AVAILABLE_NOW)
    live.run_to_completion(rejects)
    live.run_to_completion(query)
    return live.read_live_cells(spark, f"{out}/cells", clock)


def live_cell_counts_event_time(spark: SparkSession, folder: str, date: str = spend.DEFAULT_DATE, n: int = 1000,
                                out: str | None = None, delay: str = "10 minutes") -> DataFrame:
    """The live job windowed on drop-off time: replays give the same windows; messages later than
    the watermark (``delay`` behind the newest drop-off seen) are not counted."""
    return live_cell_counts(spark, folder, date, n, out, clock=live.EVENT, delay=delay)


def trip_event_dedup_stream(spark: SparkSession, folder: str, out: str | None = None,
                            delay: str | None = None) -> DataFrame:
    """Pass every log message on once; the job is run twice on one checkpoint to show a restart
    emits nothing again."""
    use_utc(spark)
    out = out or work_dir(spark, "dedup")
    for _ in range(2):
        query = dedup.start_dedup(table_stream(spark, folder), f"{out}/messages", f"{out}/checkpoint",
                                  delay=delay, trigger=AVAILABLE_NOW)
        live.run_to_completion(query)
    return dedup.read_dedup_output(spark, f"{out}/messages")


def retained_live_cells(log: DataFrame, cohort: DataFrame, as_of: str, out: str) -> DataFrame:
    """Live cells that a log stream leaves below ``out`` at ``as_of``, once the batches that have expired by then are deleted."""
    spark = log.sparkSession
    retention = live.BatchRetention(spark, f"{out}/cells")
    query = live.start_live_cells(log, live.snapshot_cohort(cohort, f"{out}/cohort"), f"{out}/cells", f"{out}/checkpoint",
                                  trigger=AVAILABLE_NOW, retention=retention)
    live.run_to_completion(query)
    retention.run(as_of)
    return live.read_live_cells(spark, f"{out}/cells").where(F.col("expires_at") > F.lit(as_of).cast("timestamp")).drop("batch_id")


def refreshed_cell_counts(log: DataFrame, daily: DataFrame, edges: DataFrame, out: str, n: int = 1000) -> DataFrame:
    """Drop-offs per window and cell of a log stream, counted for the cohort that each midnight's ranking puts in force.

    Every batch that passes midnight ranks the days that have ended, so what it ranks them by is written once.
    """
    daily, edges = written(daily, "daily_spend"), written(edges, "edges")

    def network_spend(after: dt.date | None, before: dt.date) -> DataFrame:
        later = F.lit(True) if after is None else F.col("date") >= F.lit(after)
        return net.network_spend(daily.where(later & (F.col("date") < F.lit(before))), edges)

    live.run_to_completion(cohorts.start_refreshed_cells(log, network_spend, out, n, trigger=AVAILABLE_NOW))
    return cohorts.read_refreshed_cells(log.sparkSession, out)


def live_network_spend(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each passenger's fares and their friends' fares by drop-off date, after the stream has read the whole message table."""
    use_utc(spark)
    out = out or work_dir(spark, "live_spend")
    live.run_to_completion(network.start_live_spend(table_stream(spark, folder), spend.load_edges(spark, folder), out, trigger=AVAILABLE_NOW))
    return network.read_live_spend(spark, out)


def live_friend_meetups(spark: SparkSession, folder: str, out: str | None = None, gap: int = 300) -> DataFrame:
    """Friends dropped off in one cell within ``gap`` seconds, after the stream has read the whole message table."""
    use_utc(spark)
    out = out or work_dir(spark, "live_meetups")
    live.run_to_completion(network.start_live_meetups(table_stream(spark, folder), spend.load_edges(spark, folder), out, gap, trigger=AVAILABLE_NOW))
    return network.read_live_meetups(spark, out)


# ---- publishing trips as messages ---------------------------------------------------------

def trip_messages(trips: DataFrame, key_col: str = "fleet", precision: int = 6) -> DataFrame:
    """(msg_key, msg_value, dropoff_ts) of every trip whose drop-off time parses and whose fare and
    drop-off coordinates are present: a six-field JSON drop-off message keyed by ``key_col``."""
    base = trips.select(
        F.col(key_col).alias("msg_key"),
        parse_trip_time(F.col("dropoff_time")).alias("dropoff_ts"),
        F.round("fare", 2).alias("fare"),
        F.round("dropoff_lon", 5).alias("dropoff_lon"),
        F.round("dropoff_lat", 5).alias("dropoff_lat"),
        F.col("passenger_id").cast("bigint").alias("passenger_id"),
    ).where(F.col("dropoff_ts").isNotNull() & F.col("fare").isNotNull()
            & F.col("dropoff_lon").isNotNull() & F.col("dropoff_lat").isNotNull())
    with_cell = geohash.with_geohash(base, "dropoff_lat", "dropoff_lon", precision, "geo_hash")
    value = F.to_json(F.struct(
        format_message_time(F.col("dropoff_ts")).alias("dropoff_time"),
        "fare", "dropoff_lon", "dropoff_lat", "passenger_id", "geo_hash"))
    return with_cell.select("msg_key", value.alias("msg_value"), "dropoff_ts")


def write_messages(messages_df: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Send messages as (key, value) text: to a folder of files, or to Kafka with ``fmt="kafka"``."""
    kv = messages_df.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
    if fmt == "kafka":
        kv.write.format("kafka").options(**(options or {})).save()
    else:
        kv.write.mode("overwrite").format(fmt).save(target)


def read_published(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Published messages with the value's fields parsed back."""
    rows = spark.read.format(fmt).load(target)
    decoded = messages.with_decoded(rows.select(F.col("key").alias("msg_key"), F.col("value")), "value", "m")
    return decoded.select(
        "msg_key", F.col("m.dropoff_time_text").alias("dropoff_time"), F.col("m.fare").alias("fare"),
        F.col("m.dropoff_lon").alias("dropoff_lon"), F.col("m.dropoff_lat").alias("dropoff_lat"),
        F.col("m.passenger_id").alias("passenger_id"), F.col("m.geo_hash").alias("geo_hash"))


def publish_trip_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every publishable trip sent as a six-field JSON drop-off message keyed by fleet; returns the messages read back."""
    use_utc(spark)
    out = out or work_dir(spark, "published")
    write_messages(trip_messages(fleet_trips(spark, folder)), out)
    return read_published(spark, out)
