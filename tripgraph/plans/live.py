"""Batch jobs over the drop-off message log: decoding, validation reports, the
cohort's drop-offs, and the batch backfill of the live map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripgraph.operators import events as ev
from tripgraph.plans import spend
from tripgraph.session import use_utc
from tripgraph.sources.tables import read_table

DEFAULT_AS_OF = "2025-06-01 08:30:05"
WINDOW = "10 seconds"
TTL = "10 seconds"
SPARSE_BELOW = 2


def load_log(spark: SparkSession, folder: str) -> DataFrame:
    """The stored message log; pins the session to UTC."""
    use_utc(spark)
    return read_table(spark, folder, "trip_events")


def load_cohort(spark: SparkSession, folder: str, date: str = spend.DEFAULT_DATE, n: int = 1000) -> DataFrame:
    """The high-value cohort of ``date`` (top n by friend spend)."""
    return spend.high_value_cohort(spark, folder, date, n)


def trip_event_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery decoded into typed fields and flagged ``usable`` for the live job."""
    return ev.trip_event_decode(load_log(spark, folder))


def trip_event_rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries the live job must set aside, counted by first failing reason."""
    return ev.trip_event_rejects_by_reason(load_log(spark, folder))


def event_geohash_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per message with coordinates: the sent cell against the 6-character cell of its coordinates."""
    return ev.event_geohash_check(load_log(spark, folder))


def geohash_cell_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct cell text among decoded messages, with validity, center and half-widths."""
    return ev.geohash_cell_decode(load_log(spark, folder))


def event_log_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Per log partition: deliveries, distinct offsets, gaps, redeliveries and arrival span."""
    return ev.event_log_continuity(load_log(spark, folder))


def late_event_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries by lateness band (arrival minus drop-off), to choose a watermark."""
    return ev.late_event_profile(load_log(spark, folder))


def approx_cell_distinct_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct passengers per cell among usable messages."""
    return ev.approx_cell_distinct_passengers(load_log(spark, folder))


def cohort_event_filter(spark: SparkSession, folder: str, date: str = spend.DEFAULT_DATE, n: int = 1000) -> DataFrame:
    """Deliveries whose passenger (a JSON integer) is in the cohort, cell as sent."""
    return ev.cohort_events(load_log(spark, folder), load_cohort(spark, folder, date, n))


def cohort_cell_counts(spark: SparkSession, folder: str, date: str = spend.DEFAULT_DATE, n: int = 1000) -> DataFrame:
    """Usable cohort messages counted per cell over the whole log, with cell centers."""
    return ev.cell_counts(ev.counted_cohort_events(load_log(spark, folder), load_cohort(spark, folder, date, n)))


def cohort_event_share_by_minute(spark: SparkSession, folder: str, date: str = spend.DEFAULT_DATE,
                                 n: int = 1000) -> DataFrame:
    """Per arrival minute: all deliveries, usable ones and cohort ones."""
    return ev.cohort_event_share_by_minute(load_log(spark, folder), load_cohort(spark, folder, date, n))


def cell_count_zoom_levels(spark: SparkSession, folder: str, date: str = spend.DEFAULT_DATE, n: int = 1000) -> DataFrame:
    """Cohort drop-off counts rolled up to coarser cells of 4, 5 and 6 characters."""
    return ev.cell_count_zoom_levels(ev.counted_cohort_events(load_log(spark, folder), load_cohort(spark, folder, date, n)))


def cohort_dropoffs_windowed_batch(spark: SparkSession, folder: str, date: str = spend.DEFAULT_DATE,
                                   n: int = 1000) -> DataFrame:
    """The live map's windowed counts, computed in batch over the whole log."""
    counted = ev.counted_cohort_events(load_log(spark, folder), load_cohort(spark, folder, date, n))
    return ev.windowed_cell_counts(counted, WINDOW)


def live_map(cells: DataFrame, as_of, sparse_below: int = SPARSE_BELOW) -> DataFrame:
    """The map at ``as_of``: each cell's latest unexpired count, classed sparse or busy.

    A newer count replaces an older one; it is never added to it.
    """
    t = F.lit(as_of).cast("timestamp")
    visible = cells.where((F.col("written_at") <= t) & (t < F.col("expires_at")))
    latest = Window.partitionBy("geo_hash").orderBy(F.desc("written_at"), F.desc("window_end"))
    return (visible.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1)
            .select("geo_hash", "lat", "lon", "count",
                    F.when(F.col("count") < sparse_below, "sparse").otherwise("busy").alias("class")))


def live_map_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, ttl: str = TTL,
                   date: str = spend.DEFAULT_DATE, n: int = 1000) -> DataFrame:
    """The live map at ``as_of``: each cell's newest unexpired count, classed sparse or busy."""
    end = F.lit(as_of).cast("timestamp")
    recent = load_log(spark, folder).where(
        (F.col("arrived_at") >= end - F.expr(f"INTERVAL {ttl}") - F.expr(f"INTERVAL {WINDOW}")) & (F.col("arrived_at") < end))
    counted = ev.counted_cohort_events(recent, load_cohort(spark, folder, date, n))
    return live_map(ev.live_cells(ev.windowed_cell_counts(counted, WINDOW), ttl), as_of)
