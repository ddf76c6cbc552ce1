"""Streaming jobs: restart without loss or recount, exactly-once de-duplication, publishing."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests import bisection
from tests.conftest import scale_folder
from tripgraph.plans import live as live_plans
from tripgraph.plans import spend, streams
from tripgraph.session import work_dir
from tripgraph.sources.tables import read_table
from tripgraph.streaming import dedup, live
from tripgraph.streaming.sources import log_stream


def _write_parts(df, folder, parts):
    """Write a log table as several files, in arrival order, to be read one file per batch."""
    slices = df.withColumn("_k", F.pmod(F.unix_seconds("arrived_at") / 900, F.lit(parts)).cast("int"))
    for k in range(parts):
        slices.where(F.col("_k") == k).drop("_k").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{k}")


def test_live_cells_resume_after_stop_equal_batch(spark):
    folder = scale_folder("sf0.01")
    log = read_table(spark, folder, "trip_events")
    out = work_dir(spark, "test_live_restart")
    parts = 3
    _write_parts(log, f"{out}/staging", parts)
    cohort = live.snapshot_cohort(spend.high_value_cohort(spark, folder), f"{out}/cohort")
    # the source folder grows between runs; each run resumes from the checkpoint
    for k in range(parts):
        spark.read.parquet(f"{out}/staging/part{k}").coalesce(1).write.mode("append").parquet(f"{out}/log")
        q = live.start_live_cells(log_stream(spark, f"{out}/log", pattern="*.parquet", max_files_per_trigger=1), cohort, f"{out}/cells", f"{out}/checkpoint",
                                  trigger={"availableNow": True})
        live.run_to_completion(q)
    streamed = live.read_live_cells(spark, f"{out}/cells").select("geo_hash", "window_end", "count")
    batch = live_plans.cohort_dropoffs_windowed_batch(spark, folder)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    cells = live.read_live_cells(spark, f"{out}/cells")
    assert cells.where("written_at != window_end OR expires_at != window_end + INTERVAL 10 SECONDS").count() == 0


def test_cohort_stays_fixed_after_start(spark):
    out = work_dir(spark, "test_cohort")
    first = live.snapshot_cohort(spark.createDataFrame([(1,), (2,)], "passenger_id bigint"), out)
    again = live.snapshot_cohort(spark.createDataFrame([(3,)], "passenger_id bigint"), out)
    assert sorted(r[0] for r in first.collect()) == sorted(r[0] for r in again.collect()) == [1, 2]


def test_dedup_stream_is_exactly_once_across_restarts(spark):
    folder = scale_folder("odd")
    log = read_table(spark, folder, "trip_events")
    out = work_dir(spark, "test_dedup")
    _write_parts(log, f"{out}/staging", 3)
    for k in range(3):
        spark.read.parquet(f"{out}/staging/part{k}").coalesce(1).write.mode("append").parquet(f"{out}/log")
        # the same part arrives again later: a redelivered file
        spark.read.parquet(f"{out}/staging/part{k}").coalesce(1).write.mode("append").parquet(f"{out}/log")
        q = dedup.start_dedup(log_stream(spark, f"{out}/log", pattern="*.parquet", max_files_per_trigger=1),
                              f"{out}/messages", f"{out}/checkpoint", trigger={"availableNow": True})
        live.run_to_completion(q)
    got = dedup.read_dedup_output(spark, f"{out}/messages")
    assert got.count() == log.select("src_partition", "src_offset").distinct().count()
    assert got.exceptAll(log.distinct()).count() == 0 and log.distinct().exceptAll(got).count() == 0


def test_published_messages(spark):
    folder = scale_folder("sf0.001")
    rows = streams.publish_trip_events(spark, folder).collect()
    trips = spend.load_trips(spark, folder)
    from tripgraph.functions.times import parse_trip_time
    expected = trips.where(parse_trip_time(F.col("dropoff_time")).isNotNull() & F.col("fare").isNotNull()
                           & F.col("dropoff_lat").isNotNull() & F.col("dropoff_lon").isNotNull()).count()
    assert len(rows) == expected
    for r in rows:
        assert r.geo_hash == bisection.encode(r.dropoff_lat, r.dropoff_lon, 6)
        assert round(r.dropoff_lat, 5) == r.dropoff_lat and len(r.dropoff_time) == 19
        assert r.msg_key in ("yellow", "green")


def test_live_job_sets_rejected_messages_aside(spark):
    folder = scale_folder("odd")
    out = work_dir(spark, "test_rejects")
    streams.live_cell_counts(spark, folder, out=out)
    aside = spark.read.parquet(f"{out}/rejects").groupBy("reason").count()
    expected = live_plans.trip_event_rejects_by_reason(spark, folder)
    got = {(r.reason, r["count"]) for r in aside.collect()}
    assert got == {(r.reason, r.rows) for r in expected.collect()} and got


def test_event_time_windows_drop_only_messages_behind_the_watermark(spark):
    import datetime as dt
    import json as js

    from tripgraph.schemas import LOG_RECORD

    # made-up drop-off messages for the test; arrival order is given by the file they are in
    def message(offset, dropoff, cell, passenger=1):
        value = js.dumps({"dropoff_time": dropoff, "fare": 10.0, "dropoff_lon": -73.98, "dropoff_lat": 40.75,
                          "passenger_id": passenger, "geo_hash": cell})
        return (0, offset, "src-000", value, dt.datetime(2025, 6, 1, 9, 0, 0) + dt.timedelta(seconds=offset))

    first = [message(0, "2025-06-01 08:20:03", "dr5ru7"), message(1, "2025-06-01 08:20:05", "dr5ru7"),
             message(2, "2025-06-01 08:20:07", "dr5ru7", passenger=2)]
    second = [message(3, "2025-06-01 08:05:00", "dr5ru7"),   # 15 minutes behind: dropped
              message(4, "2025-06-01 08:15:00", "dr5reg")]   # 5 minutes behind: counted
    out = work_dir(spark, "test_event_time")
    for k, rows in enumerate((first, second)):
        spark.createDataFrame(rows, LOG_RECORD).coalesce(1).write.mode("append").parquet(f"{out}/log")
        cohort = spark.createDataFrame([(1,)], "passenger_id bigint")
        q = live.start_live_cells(log_stream(spark, f"{out}/log", pattern="*.parquet", max_files_per_trigger=1),
                                  cohort, f"{out}/cells", f"{out}/checkpoint", clock=live.EVENT,
                                  delay="10 minutes", trigger={"availableNow": True})
        live.run_to_completion(q)
    rows = live.read_live_cells(spark, f"{out}/cells", live.EVENT).collect()
    got = sorted((r.geo_hash, r.window_end.strftime("%H:%M:%S"), r["count"]) for r in rows)
    assert got == [("dr5reg", "08:15:10", 1), ("dr5ru7", "08:20:10", 2)]
