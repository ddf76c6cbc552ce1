"""Expiry of live-cell batches and changes of the live map's cohort, across restarts."""

from __future__ import annotations

import datetime as dt
import os
import threading

from pyspark.sql import functions as F

from tripgraph.plans import live as live_plans
from tripgraph.plans import streams
from tripgraph.session import local_path, work_dir
from tripgraph.streaming import cohorts, live
from tripgraph.streaming.sources import log_stream

AVAILABLE_NOW = {"availableNow": True}


def messages(spark, rows, path):
    """Made-up log messages (offset, arrival, passenger, cell), a file for each call."""
    text = F.format_string('{"passenger_id": %d, "geo_hash": "%s"}', "passenger_id", "geo_hash")
    log = (spark.createDataFrame(rows, "src_offset bigint, at string, passenger_id bigint, geo_hash string")
           .select(F.lit(0).alias("src_partition"), "src_offset", F.lit("TX").alias("msg_key"), text.alias("msg_value"), F.col("at").cast("timestamp").alias("arrived_at")))
    log.coalesce(1).write.mode("append").parquet(path)
    return log_stream(spark, path, pattern="*.parquet", max_files_per_trigger=1)


def test_expired_batches_go_and_stay_away(spark):
    out, cohort = work_dir(spark, "test_retention"), spark.createDataFrame([(1,)], "passenger_id bigint")
    cells, sink = ("dr5rsq", "dr5rsr"), f"{out}/cells"

    def run(log, retention):
        live.run_to_completion(live.start_live_cells(log, cohort, sink, f"{out}/checkpoint", trigger=AVAILABLE_NOW, retention=retention))

    def stored():
        return sorted(name for name in os.listdir(local_path(sink)) if name.startswith("batch_id"))

    first = live.BatchRetention(spark, sink)
    run(messages(spark, [(0, "2025-06-01 08:00:01", 1, cells[0])], f"{out}/log"), first)
    # the second batch holds an expired cell and a live one; the third adds a late message to the first one's window
    run(messages(spark, [(1, "2025-06-01 08:00:02", 1, cells[1]), (2, "2025-06-01 08:00:31", 1, cells[0])], f"{out}/log"), first)
    log = messages(spark, [(3, "2025-06-01 08:00:03", 1, cells[0]), (4, "2025-06-01 08:00:04", 2, cells[0])], f"{out}/log")
    # retention runs while the stream writes
    moment = "2025-06-01 08:00:20"
    beside = threading.Thread(target=first.run, args=(moment,))
    beside.start()
    run(log, first)
    beside.join()
    before = live_plans.live_map(live.read_live_cells(spark, sink), "2025-06-01 08:00:45").collect()
    first.run(moment)
    assert stored() == ["batch_id=1"] and first.run(moment) == []
    assert live_plans.live_map(live.read_live_cells(spark, sink), "2025-06-01 08:00:45").collect() == before and len(before) == 1
    # a batch replayed after a restart does not come back, and another run's batches are left alone
    live.upsert_batch(sink, count_windows="10 seconds")(spark.createDataFrame([(dt.datetime(2025, 6, 1, 8), cells[0])], "arrived_at timestamp, geo_hash string"), 0)
    assert live.BatchRetention(spark, sink).run("2025-06-02 00:00:00") == [] and stored() == ["batch_id=1"]


def test_cohort_changes_at_midnight_and_survives_restarts(spark):
    out, asked = work_dir(spark, "test_refresh"), []
    network = [("2025-05-01", 1, 9), ("2025-05-01", 2, 5), ("2025-05-02", 3, 1), ("2025-05-02", 1, 0), ("2025-05-04", 2, 7)]

    def ranking(first, end):
        asked.append((first, end))
        # made-up ranking: a later call would put other passengers first, so a stored cohort must not be ranked again
        rows = [(dt.date.fromisoformat(d), p, 0, s) for d, p, s in network if (first is None or d >= str(first)) and d < str(end)]
        return spark.createDataFrame(rows, "date date, passenger_id bigint, self_spend int, friend_spend int")

    def run(*rows):
        log = messages(spark, [(k, *row, "dr5rsq") for k, row in enumerate(rows)], f"{out}/log")
        live.run_to_completion(cohorts.start_refreshed_cells(log, ranking, out, n=1, trigger=AVAILABLE_NOW))

    run(("2025-05-01 23:59:59", 1), ("2025-05-02 00:00:00", 1), ("2025-05-02 00:00:03", 1), ("2025-05-02 00:00:03", 2))
    run(("2025-05-03 10:00:00", 3), ("2025-05-03 10:00:00", 1))
    # no spend on the 3rd, so the cohort stays; a message from the 2nd comes late
    run(("2025-05-04 10:00:00", 3), ("2025-05-05 00:00:00", 2), ("2025-05-05 00:00:00", 3), ("2025-05-02 00:00:09", 1))
    got = {(str(r.window_end), r["count"], str(r.cohort_date), str(r.switched_at)) for r in cohorts.read_refreshed_cells(spark, out).collect()}
    assert got == {("2025-05-02 00:00:10", 3, "2025-05-01", "2025-05-02 00:00:00"), ("2025-05-03 10:00:10", 1, "2025-05-02", "2025-05-03 00:00:00"),
                   ("2025-05-04 10:00:10", 1, "2025-05-02", "2025-05-03 00:00:00"), ("2025-05-05 00:00:10", 1, "2025-05-04", "2025-05-05 00:00:00")}
    assert asked == [(None, dt.date(2025, 5, 2)), (dt.date(2025, 5, 2), dt.date(2025, 5, 3)), (dt.date(2025, 5, 3), dt.date(2025, 5, 5))]
    assert sorted(r.members for r in cohorts.read_switches(spark, out).collect()) == [1, 1, 1]


def test_daily_spend_is_computed_once_for_all_midnights(spark):
    out, computed = work_dir(spark, "test_refresh_once"), spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(passenger):
        computed.add(1)
        return passenger

    spent = [(dt.date(2025, 5, day), passenger, 10 * passenger) for day in (1, 2, 3) for passenger in (1, 2)]
    daily = spark.createDataFrame(spent, "date date, id bigint, amount int").select(
        "date", counted("id").alias("passenger_id"), F.col("amount").cast("decimal(38,2)").alias("sum_total_amount"))
    edges = spark.createDataFrame([(1, 2), (2, 1)], "self_id bigint, friend_id bigint")
    for day in (2, 3, 4):
        log = messages(spark, [(day, f"2025-05-0{day} 10:00:00", 1, "dr5rsq")], f"{out}/log")
    got = streams.refreshed_cell_counts(log, daily, edges, f"{out}/cells", n=1).collect()
    assert sorted((str(r.cohort_date), r["count"]) for r in got) == [("2025-05-01", 1), ("2025-05-02", 1), ("2025-05-03", 1)]
    assert computed.value == len(spent)
