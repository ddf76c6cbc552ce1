"""Live network spend and friend meetups: equal to a count over the whole log, after restarts, in any order of arrival, with copies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_for, scale_folder
from tripgraph.plans import live_sql, spend, streams
from tripgraph.session import work_dir
from tripgraph.sources.tables import read_table
from tripgraph.streaming import changes, live, network
from tripgraph.streaming.sources import log_stream

AVAILABLE_NOW = {"availableNow": True}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_live_results_equal_a_count_over_the_log(spark, scale):
    folder = scale_folder(scale)
    assert assert_same_rows(streams.live_network_spend(spark, folder), duck_for(folder), live_sql.LIVE_NETWORK_SPEND_SQL)
    assert_same_rows(streams.live_friend_meetups(spark, folder), duck_for(folder), live_sql.LIVE_FRIEND_MEETUPS_SQL)


def deliver(spark, log, folder, runs=2, files=3):
    """Adds the log to a stream's folder in ``runs`` parts of several files, log partitions far apart, each part delivered twice."""
    late = log.withColumn("_part", F.pmod(F.xxhash64("src_partition", F.floor(F.col("src_offset") / 50)), F.lit(runs * files)))
    for run in range(runs):
        for k in range(files):
            late.where(F.col("_part") == run * files + k).drop("_part").coalesce(1).write.mode("append").parquet(folder)
        late.where(F.col("_part") == run * files).drop("_part").coalesce(1).write.mode("append").parquet(folder)
        yield run


def test_restarts_late_and_repeated_messages_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(changes, "FAN", 2)
    folder, out = scale_folder("odd"), work_dir(spark, "test_live_network")
    edges = spend.load_edges(spark, folder)
    for run in deliver(spark, read_table(spark, folder, "trip_events"), f"{out}/log"):
        def log():
            return log_stream(spark, f"{out}/log", pattern="*.parquet", max_files_per_trigger=1)
        # the graph given to a restart is ignored: the one of the first start stays in force
        now = edges if run == 0 else edges.limit(0)
        live.run_to_completion(network.start_live_spend(log(), now, f"{out}/spend", trigger=AVAILABLE_NOW))
        live.run_to_completion(network.start_live_meetups(log(), now, f"{out}/meetups", trigger=AVAILABLE_NOW))
    con = duck_for(folder)
    assert_same_rows(network.read_live_spend(spark, f"{out}/spend"), con, live_sql.LIVE_NETWORK_SPEND_SQL)
    assert_same_rows(network.read_live_meetups(spark, f"{out}/meetups"), con, live_sql.LIVE_FRIEND_MEETUPS_SQL)
    rejected = spark.read.parquet(f"{out}/spend/rejects")
    assert rejected.select("src_partition", "src_offset").distinct().count() == rejected.count() > 0


def test_meetings_of_equal_and_distant_times(spark):
    """Made-up messages: exactly five minutes apart meet, a second more does not; a message never meets itself."""
    def message(offset, passenger, time, cell="dr5rsq"):
        return (0, offset, "TX", f'{{"passenger_id": {passenger}, "dropoff_time": "2025-06-01 {time}", "fare": 5, "geo_hash": "{cell}"}}')

    rows = [message(0, 1, "00:04:59"), message(1, 2, "00:09:59"), message(2, 3, "00:10:00"), message(3, 1, "00:05:00", "dr5rsr"), message(4, 2, "00:04:59"), message(5, 2, "00:04:59")]
    out = work_dir(spark, "test_meetings")
    log = spark.createDataFrame(rows, "src_partition int, src_offset bigint, msg_key string, msg_value string").withColumn("arrived_at", F.lit("2025-06-01 01:00:00").cast("timestamp"))
    log.write.parquet(f"{out}/log")
    edges = spark.createDataFrame([(1, 2), (1, 2), (2, 1), (3, 1), (1, 1), (3, 9)], "self_id bigint, friend_id bigint")
    live.run_to_completion(network.start_live_meetups(log_stream(spark, f"{out}/log", pattern="*.parquet"), edges, out, trigger=AVAILABLE_NOW))
    got = {(r.self_id, r.friend_id): (r.meetings, str(r.first_at)[11:]) for r in network.read_live_meetups(spark, out).collect()}
    assert got == {(1, 2): (3, "00:04:59"), (2, 1): (3, "00:04:59")}


def test_stored_ranges_cover_each_batch_once():
    ranges = [(k, k) for k in range(11)] + [(k, k + 1) for k in range(0, 10, 2)] + [(0, 3), (4, 7), (0, 7)]
    assert changes.covering(ranges) == [(0, 7), (8, 9), (10, 10)]
    assert changes.covering(ranges, 4, 7) == [(4, 7)] and changes.covering([r for r in ranges if r != (4, 7)], 4, 7) == [(4, 5), (6, 7)]
    assert changes.covering([]) == []


def test_meetings_of_busy_friends_are_counted_not_listed(spark):
    """400 million meetings of two friends with 20000 messages each; stored messages do not meet each other again."""
    n = 20000
    busy = spark.range(2 * n).selectExpr("id % 2 + 1 AS passenger_id", "'dr5rsq' AS geo_hash", "1000 + id % 2 AS at", "true AS new")
    links = spark.createDataFrame([(1, 2)], "low bigint, high bigint")
    popular = spark.createDataFrame([(1,)], "_frequent bigint")
    assert [(r.meetings, r.first_at.second) for r in network.meetings(busy, links, popular, 300).collect()] == [(n * n, 1001 % 60)]
    one_new = busy.withColumn("new", F.col("passenger_id") == 3).unionByName(busy.where("passenger_id = 1").limit(1))
    assert [r.meetings for r in network.meetings(one_new, links, popular, 300).collect()] == [n]
