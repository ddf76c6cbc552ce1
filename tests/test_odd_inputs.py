"""Inputs that differ from one small, tidy file: part files, late partitions, corrected days, odd text."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from tests.conftest import scale_folder
from tripgraph.functions import geohash, messages
from tripgraph.functions.location import parse_location
from tripgraph.functions.numbers import parse_bigint_text
from tripgraph.operators import graph
from tripgraph.operators import trips as trip_ops
from tripgraph.plans import spend
from tripgraph.schemas import LOG_RECORD
from tripgraph.session import work_dir
from tripgraph.sources.json_arrays import invalid_files, scan_json_array_files
from tripgraph.sources.raw_csv import read_raw_trip_csv
from tripgraph.sources.tables import read_table
from tripgraph.streaming import live
from tripgraph.streaming.sources import log_stream, table_stream


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_table_of_part_files_streams_like_one_file(spark):
    folder = work_dir(spark, "test_parts")
    log = read_table(spark, scale_folder("odd"), "trip_events")
    log.repartition(4).write.parquet(f"{folder}/trip_events.parquet")
    query = (table_stream(spark, folder).writeStream.format("parquet").option("path", f"{folder}/out")
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    live.run_to_completion(query)
    assert same(spark.read.schema(LOG_RECORD).parquet(f"{folder}/out"), log.select(*LOG_RECORD.fieldNames()))


def test_a_partition_that_lags_by_hours_is_counted_in_full(spark):
    # made-up messages for the test: after each restart, partition 1 still delivers messages of 08:00
    out = work_dir(spark, "test_lag")
    value = json.dumps({"dropoff_time": "2025-06-01 08:00:00", "fare": 9.5, "passenger_id": 1, "geo_hash": "dr5ru7"})
    cohort = spark.createDataFrame([(1,)], "passenger_id bigint")
    for k in range(3):
        rows = [(0, k, "a", value, dt.datetime(2025, 6, 1, 9 + 4 * k)), (1, k, "b", value, dt.datetime(2025, 6, 1, 8, 0, k))]
        spark.createDataFrame(rows, LOG_RECORD).coalesce(1).write.mode("append").parquet(f"{out}/log")
        query = live.start_live_cells(log_stream(spark, f"{out}/log", pattern="*.parquet"), cohort, f"{out}/cells", f"{out}/checkpoint",
                                      trigger={"availableNow": True})
        live.run_to_completion(query)
    cells = live.read_live_cells(spark, f"{out}/cells")
    assert dict(cells.dtypes)["batch_id"] == "bigint"
    assert sorted(r["count"] for r in cells.collect()) == [1, 1, 1, 3]


def test_a_corrected_day_keeps_nothing_of_the_first_delivery(spark):
    # made-up trips for the test: on the corrected day, the friend no longer rode
    edges = spark.createDataFrame([(1, 2)], "self_id bigint, friend_id bigint")

    def trips(*rows):
        return spark.createDataFrame([("green", f"2025-03-0{day} 10:00:00", 40.7, -73.9, 10.0, p) for day, p in rows],
                                     "fleet string, dropoff_time string, dropoff_lat double, dropoff_lon double, total_amount double, passenger_id bigint")

    table = f"{work_dir(spark, 'test_corrected')}/by_date"
    first = spend.upsert_network_spend(trips((1, 1), (1, 2), (2, 1), (2, 2)), edges, table)
    assert first.count() == 2
    for _ in range(2):
        again = spend.upsert_network_spend(trips((2, 1)), edges, table)
        assert [str(r.date) for r in again.collect()] == ["2025-03-01"]


def test_a_shuffled_chain_and_a_giant_part(spark):
    ids = list(range(1, 1201))
    random.Random(3).shuffle(ids)
    links = list(zip(ids, ids[1:])) + [(5000, 5000 + k) for k in range(3000)] + [(9001, 9002)]
    got = {r.passenger_id: (r.circle_id, r.circle_size)
           for r in graph.friend_circles(spark.createDataFrame(links, "self_id bigint, friend_id bigint")).collect()}
    assert len(got) == 1200 + 3000 + 2
    assert {got[k] for k in ids} == {(1, 1200)} and got[7999] == (5000, 3000) and got[9002] == (9001, 2)


def test_text_after_a_json_value_is_malformed(spark):
    good = '{"passenger_id": 5, "geo_hash": "dr5ru7"}'
    texts = [good, f" {good}\n", f"{good} trailing", good + good, f"{good}, {good}", f"{good}]", "", "nul"]
    df = spark.createDataFrame([(t,) for t in texts], "v string").select(messages.reject_reason(F.col("v")).alias("r"))
    assert [r.r for r in df.collect()] == [None, None] + ["malformed"] * 6
    bodies = {"ok": '[{"fare": 1.5}, {"fare": "x"}]', "junk": '[{"fare": 1}] junk', "two": '[{"fare": 1}][{"fare": 2}]', "cut": '[{"fare": 1}, {"fa',
              "numbers": "[1, 2]", "object": '{"fare": 1}', "none": "[]"}
    files = spark.createDataFrame(list(bodies.items()), "file_name string, body string")
    assert [(r.file_name, r.fare) for r in scan_json_array_files(files).orderBy("position").collect()] == [("ok", 1.5), ("ok", None)]
    assert {r.file_name: r.reason for r in invalid_files(files).collect()} == {
        "junk": "not_json", "two": "not_json", "cut": "not_json", "numbers": "not_array_of_objects", "object": "not_array_of_objects"}


def test_a_large_json_array_file_keeps_every_record(spark, tmp_path):
    record = json.dumps({"fare": 2.5, "note": "x" * 1000})
    (tmp_path / "large.json").write_text("[" + ",\n".join([record] * 140_000) + "]")
    files = spark.read.text(str(tmp_path), wholetext=True).select(F.lit("large").alias("file_name"), F.col("value").alias("body"))
    assert files.select(F.length("body")).first()[0] > 140_000_000
    assert scan_json_array_files(files).where("fare = 2.5").count() == 140_000


def test_odd_text_is_trimmed_or_rejected(spark, tmp_path):
    df = spark.createDataFrame([("\t7", "dr5ru7\n", "\t40.5,\n-73.5 "), ("7\n", "!", "1,2,3")], "n string, cell string, place string")
    rows = df.select(parse_bigint_text(F.col("n")).alias("n"), geohash.is_valid(F.col("cell")).alias("ok"),
                     geohash.decode(F.col("cell")).alias("c"), parse_location(F.col("place")).alias("p")).collect()
    assert [(r.n, r.ok, r.c.lat, r.p.lat) for r in rows] == [(7, False, None, 40.5), (7, False, None, None)]
    (tmp_path / "trips.csv").write_text('"N ""a"", b",2025-03-01 10:00:00\n')
    row = read_raw_trip_csv(spark, str(tmp_path), "green").first()
    assert (row.vendor, row.pickup_at) == ('N "a", b', "2025-03-01 10:00:00")


def test_totals_that_are_no_money_are_set_aside(spark):
    trips = spark.createDataFrame([("green", "2025-03-01 10:00:00", 40.7, -73.9, t, 1) for t in (float("nan"), 1e12, float("inf"), 5.0)],
                                  "fleet string, dropoff_time string, dropoff_lat double, dropoff_lon double, total_amount double, passenger_id bigint")
    assert [float(r.total_amount) for r in trip_ops.valid_trips(trips).collect()] == [5.0]
    assert [(r.reason, r.rows) for r in trip_ops.trip_rejects_by_reason(trips).collect()] == [("bad_amount", 3)]
