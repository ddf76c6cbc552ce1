"""Reports and cohort queries over the drop-off message log.

The log is ``(src_partition, src_offset, msg_key, msg_value, arrived_at)``.
Redelivered copies share partition and offset and are identical; reports that
speak of messages rather than deliveries drop them by that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.functions import geohash, messages

MESSAGE_FIELDS = ("dropoff_time", "fare", "dropoff_lon", "dropoff_lat", "passenger_id", "geo_hash")
ZOOM_LEVELS = (4, 5, 6)

# Lateness bands (upper bounds in seconds, exclusive) for choosing a watermark.
LATENESS_BANDS = (("ahead", 0), ("under_10s", 10), ("under_1m", 60), ("under_10m", 600), ("under_1h", 3600))
LATEST_BAND = "over_1h"


def decoded_events(log: DataFrame) -> DataFrame:
    """Log rows with a ``m`` struct of the decoded message (see :func:`messages.decode`)."""
    return messages.with_decoded(log, "msg_value", "m")


def trip_event_decode(log: DataFrame) -> DataFrame:
    """Every delivery, decoded into typed fields, flagged ``usable`` for the live job."""
    d = decoded_events(log)
    return d.select("src_partition", "src_offset", "arrived_at",
                    *[F.col(f"m.{f}").alias(f) for f in MESSAGE_FIELDS], F.col("m.usable").alias("usable"))


def usable_events(log: DataFrame, fields: tuple[str, ...] = ("passenger_id", "geo_hash", "dropoff_time")) -> DataFrame:
    """Deliveries the live job can count: (src_partition, src_offset, arrived_at) and ``fields`` of the message."""
    d = messages.with_decoded(log.select("src_partition", "src_offset", "arrived_at", "msg_value"), only=("passenger_id", "geo_hash", *fields))
    # what makes a message usable, of the fields as decoded: the flag would decode both once more
    return d.where(F.col("m.passenger_id").isNotNull() & geohash.is_valid(F.col("m.geo_hash"))).select("src_partition", "src_offset", "arrived_at", *(f"m.{f}" for f in fields))


def trip_event_rejects_by_reason(log: DataFrame) -> DataFrame:
    rejected = messages.with_reject_reason(log.select("msg_value")).where(F.col("reason").isNotNull())
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def event_geohash_check(log: DataFrame, precision: int = 6) -> DataFrame:
    """Per message (not delivery) with both coordinates: sent cell vs the cell of its coordinates."""
    d = decoded_events(log.select("src_partition", "src_offset", "msg_value"))
    located = (d.where(F.col("m.decoded") & F.col("m.dropoff_lat").isNotNull() & F.col("m.dropoff_lon").isNotNull())
               .select("src_partition", "src_offset", F.col("m.geo_hash").alias("sent_geo_hash"),
                       F.col("m.dropoff_lat").alias("lat"), F.col("m.dropoff_lon").alias("lon"))
               .dropDuplicates(["src_partition", "src_offset"]))
    checked = geohash.with_geohash(located, "lat", "lon", precision, "computed_geo_hash")
    return checked.select("src_partition", "src_offset", "sent_geo_hash", "computed_geo_hash",
                          F.coalesce(F.col("sent_geo_hash") == F.col("computed_geo_hash"), F.lit(False)).alias("agrees"))


def geohash_cell_decode(log: DataFrame) -> DataFrame:
    """Every distinct cell text among decoded messages, with its center and half-widths.

    Distinct first (partially aggregated), then decoded once per cell.
    """
    d = decoded_events(log.select("msg_value"))
    cells = d.select(F.col("m.geo_hash").alias("geo_hash")).where(F.col("geo_hash").isNotNull()).distinct()
    cells = cells.withColumn("valid", geohash.is_valid(F.col("geo_hash")))
    return geohash.with_cell_center(cells, "geo_hash", "lat", "lon", "lat_err", "lon_err")


def cohort_events(log: DataFrame, cohort: DataFrame) -> DataFrame:
    """Deliveries whose passenger_id (a JSON integer) is in the cohort; geo_hash as sent.

    The cohort holds at most n ids (a parameter of its ranking), so it is broadcast.
    """
    d = decoded_events(log.select("src_partition", "src_offset", "arrived_at", "msg_value"))
    sent = d.select("src_partition", "src_offset", "arrived_at", "m.passenger_id", "m.geo_hash")
    return sent.join(F.broadcast(cohort.select("passenger_id")), "passenger_id", "left_semi") \
        .select("src_partition", "src_offset", "arrived_at", "passenger_id", "geo_hash")


def counted_cohort_events(log: DataFrame, cohort: DataFrame) -> DataFrame:
    """Usable deliveries of cohort passengers: the messages the live map counts."""
    return usable_events(log).join(F.broadcast(cohort.select("passenger_id")), "passenger_id", "left_semi")


def cell_counts(counted: DataFrame) -> DataFrame:
    """(geo_hash, lat, lon, count): trips per cell, decoded after counting."""
    counts = counted.groupBy("geo_hash").agg(F.count(F.lit(1)).alias("count"))
    return geohash.with_cell_center(counts, "geo_hash").select("geo_hash", "lat", "lon", "count")


def windowed_cell_counts(counted: DataFrame, length: str = "10 seconds", time_col: str = "arrived_at") -> DataFrame:
    """(geo_hash, window_end, count) per tumbling window of ``time_col``."""
    return (counted.groupBy(F.window(time_col, length).alias("w"), "geo_hash")
            .agg(F.count(F.lit(1)).alias("count"))
            .select("geo_hash", F.col("w.end").alias("window_end"), "count"))


def cell_count_zoom_levels(counted: DataFrame, levels=ZOOM_LEVELS) -> DataFrame:
    """Counts rolled up to coarser cells, one pass over the messages for all levels."""
    per_level = counted.select("geo_hash", F.explode(F.array(*[F.lit(p) for p in levels])).alias("precision"))
    return (per_level.where(F.length("geo_hash") >= F.col("precision"))
            .groupBy("precision", F.substr("geo_hash", F.lit(1), F.col("precision")).alias("cell"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("precision").cast("int"), "cell", "count"))


def approx_cell_distinct_passengers(log: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Approximate distinct passengers per cell, from sketches that grow with what they hold:
    a cell with one rider costs a few bytes, a busy one at most ``2 ** log_buckets``."""
    sketch = F.hll_sketch_agg("passenger_id", F.lit(log_buckets))
    return (usable_events(log).groupBy("geo_hash")
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("passengers")))


def cohort_event_share_by_minute(log: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per arrival minute: all deliveries, usable ones, and usable ones of the cohort."""
    d = decoded_events(log.select("arrived_at", "msg_value")).select(
        F.date_trunc("minute", "arrived_at").alias("minute"), F.col("m.usable").alias("usable"),
        F.col("m.passenger_id").alias("passenger_id"))
    members = F.broadcast(cohort.select("passenger_id", F.lit(True).alias("member")))
    flagged = d.join(members, "passenger_id", "left")
    return (flagged.groupBy("minute")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("usable"), 1)).alias("usable"),
                 F.count(F.when(F.col("usable") & F.col("member").isNotNull(), 1)).alias("cohort")))


def event_log_continuity(log: DataFrame) -> DataFrame:
    """Per log partition: deliveries, distinct offsets, gaps, redeliveries and arrival span.

    Distinct offsets are counted with a two-level aggregation (per offset,
    then per partition), so a large partition is never gathered in one task.
    """
    per_offset = (log.groupBy("src_partition", "src_offset")
                  .agg(F.count(F.lit(1)).alias("copies"), F.min("msg_key").alias("kmin"), F.max("msg_key").alias("kmax"),
                       F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last")))
    agg = (per_offset.groupBy("src_partition")
           .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_offsets"),
                F.min("src_offset").alias("min_offset"), F.max("src_offset").alias("max_offset"),
                F.min("kmin").alias("kmin"), F.max("kmax").alias("kmax"),
                F.min("first").alias("first_arrival"), F.max("last").alias("last_arrival")))
    return agg.select(
        "src_partition",
        F.when(F.col("kmin") == F.col("kmax"), F.col("kmin")).alias("msg_key"),
        "rows", "distinct_offsets", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing_offsets"),
        (F.col("rows") - F.col("distinct_offsets")).alias("redelivered_rows"),
        "first_arrival", "last_arrival")


def late_event_profile(log: DataFrame) -> DataFrame:
    """Deliveries by lateness band (arrival minus drop-off time), with the band's largest lateness."""
    d = decoded_events(log.select("arrived_at", "msg_value"))
    micros = F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("m.dropoff_time"))
    measured = d.where(F.col("m.dropoff_time").isNotNull()).select(micros.alias("late_us"))
    (first_name, first_bound), *rest = LATENESS_BANDS
    band = F.when(F.col("late_us") < first_bound * 1_000_000, first_name)
    for name, bound in rest:
        band = band.when(F.col("late_us") < bound * 1_000_000, name)
    band = band.otherwise(LATEST_BAND)
    return (measured.groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("rows"), F.max("late_us").alias("_max_us"))
            .select("band", "rows", F.floor(F.col("_max_us") / 1_000_000).cast("bigint").alias("max_seconds")))


def live_cells(windowed: DataFrame, ttl: str = "10 seconds") -> DataFrame:
    """Windowed counts as live cells: center, written_at (the window end) and expires_at."""
    cells = geohash.with_cell_center(windowed, "geo_hash")
    return cells.select("geo_hash", "lat", "lon", "count", "window_end",
                        F.col("window_end").alias("written_at"),
                        (F.col("window_end") + F.expr(f"INTERVAL {ttl}")).alias("expires_at"))
