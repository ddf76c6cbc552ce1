"""Ingest and export jobs: reference SQL, round trips, and the laws of passenger ids."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_for, scale_folder
from tripgraph.operators import records as rec
from tripgraph.plans import files
from tripgraph.plans import files_sql as q
from tripgraph.session import local_path, work_dir
from tripgraph.sources.tables import read_table

CASES = [
    (files.raw_record_rejects_by_reason, q.RAW_RECORD_REJECTS_BY_REASON_SQL),
    (files.edge_csv_to_jsonl, q.EDGE_CSV_TO_JSONL_SQL),
    (files.json_array_trip_scan, q.JSON_ARRAY_TRIP_SCAN_SQL),
    (files.trip_json_array_split, q.TRIP_JSON_ARRAY_SPLIT_SQL),
    (files.trips_csv_export, q.TRIPS_EXPORT_SQL),
    (files.trips_jsonl_export, q.TRIPS_EXPORT_SQL),
    (files.trips_json_array_export, q.TRIPS_EXPORT_SQL),
    (files.typed_trip_tables_load, q.TYPED_TRIPS_TABLE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    folder = scale_folder(scale)
    assert_same_rows(job(spark, folder), duck_for(folder), sql)


@pytest.mark.parametrize("fleet,sql", [("green", q.NORMALIZED_GREEN_TRIPS_WITHOUT_IDS_SQL),
                                       ("yellow", q.NORMALIZED_YELLOW_TRIPS_WITHOUT_IDS_SQL)])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_normalized_records_match_sql(spark, scale, fleet, sql):
    folder = scale_folder(scale)
    trips = files.normalize_fleet_records(spark, folder, fleet)
    cols = [c for c in trips.columns if c not in ("passenger_id", "pickup_location", "dropoff_location")]
    assert_same_rows(trips.select(*cols), duck_for(folder), sql)
    # the location text parses back to exactly the coordinate columns
    bad = trips.where(
        (F.split("pickup_location", ", ")[0].cast("double") != F.col("pickup_lat"))
        | (F.split("pickup_location", ", ")[1].cast("double") != F.col("pickup_lon"))
        | (F.split("dropoff_location", ", ")[0].cast("double") != F.col("dropoff_lat"))
        | (F.split("dropoff_location", ", ")[1].cast("double") != F.col("dropoff_lon")))
    assert bad.count() == 0


def test_passenger_ids_follow_their_laws(spark):
    folder = scale_folder("sf0.01")
    ids = files.passenger_id_assignment(spark, folder, seed=7)
    assert_same_rows(ids.select("fleet", "src_file", "src_line"), duck_for(folder), q.ID_ASSIGNMENT_LINES_SQL)
    stats = ids.agg(F.min("passenger_id"), F.max("passenger_id"), F.countDistinct("passenger_id")).first()
    assert 1 <= stats[0] and stats[1] <= rec.PASSENGER_POPULATION
    again = files.passenger_id_assignment(spark, folder, seed=7).repartition(13)
    other = files.passenger_id_assignment(spark, folder, seed=8)
    joined = ids.alias("a").join(again.alias("b"), ["fleet", "src_file", "src_line"])
    assert joined.where("a.passenger_id != b.passenger_id").count() == 0
    moved = ids.alias("a").join(other.alias("b"), ["fleet", "src_file", "src_line"]).where(
        "a.passenger_id != b.passenger_id").count()
    assert moved > 0.99 * ids.count()


def test_equal_lines_get_equal_ids(spark):
    # made-up raw lines for the test: two lines with equal fields in different files
    fields = ["1", "2025-03-07 09:05:00", "2025-03-07 09:20:00", "N", "1", "-73.9", "40.7", "-73.95", "40.75",
              "1", "2.5", "10", "0.5", "0.5", "2", "0", None, "0.3", "13.3", "1", "1"]
    rows = [("a.csv", 2, *fields), ("b.csv", 9, *fields), ("b.csv", 10, *(fields[:11] + ["11"] + fields[12:]))]
    schema = "src_file string, src_line bigint, " + ", ".join(f"{c} string" for c in rec.GREEN_LAYOUT)
    df = spark.createDataFrame(rows, schema)
    out = {(r.src_file, r.src_line): r.passenger_id for r in rec.assign_passenger_ids(df, "green").collect()}
    assert out[("a.csv", 2)] == out[("b.csv", 9)]
    assert out[("b.csv", 10)] != out[("a.csv", 2)]


def test_odd_raw_lines_are_quarantined(spark):
    # made-up raw lines for the test: header, blank, padded number, NaN, bad time, duplicated line
    good = ["1", "25-3-7 9:5", "2025-03-07 09:20:00", "N", "1", " -73.9 ", "40.7", "-73.95", "40.75",
            "1", "2.5", "10", "0.5", "0.5", "2", "0", None, "0.3", "13.3", "1", "a long note, with \"quotes\""]
    rows = [
        ("f.csv", 1, *rec.GREEN_LAYOUT),
        ("f.csv", 2, *([None] * 21)),
        ("f.csv", 3, *good),
        ("f.csv", 3, *good),
        ("f.csv", 4, *(good[:11] + ["NaN"] + good[12:])),
        ("f.csv", 5, *(good[:1] + ["0000-00-00 00:00:00"] + good[2:])),
        ("f.csv", 6, *(good[:9] + [""] + good[10:])),
    ]
    schema = "src_file string, src_line bigint, " + ", ".join(f"{c} string" for c in rec.GREEN_LAYOUT)
    df = spark.createDataFrame(rows, schema)
    reasons = {(r.reason, r.lines) for r in rec.record_rejects_by_reason(df, "green").collect()}
    assert reasons == {("header", 1), ("blank", 1), ("bad_number", 2), ("bad_time", 1)}
    trips = rec.normalize_records(df, "green").collect()
    assert len(trips) == 1
    t = trips[0]
    assert (t.pickup_lon, str(t.pickup_time), str(t.total_amount)) == (-73.9, "2025-03-07 09:05:00", "13.30")


def test_json_array_chunks_are_valid_arrays(spark):
    folder = scale_folder("sf0.01")
    out = work_dir(spark, "test_split")
    chunks = files.trip_json_array_split(spark, folder, chunk_size=700, out=out).collect()
    n = len(chunks)
    root = local_path(f"{out}/chunks")
    total = 0
    for k in range((n + 699) // 700):
        folder_k = os.path.join(root, f"chunk={k}")
        parts = [p for p in os.listdir(folder_k) if p.startswith("part-")]
        assert len(parts) == 1
        records = json.load(open(os.path.join(folder_k, parts[0])))
        expected = 700 if k < (n - 1) // 700 else n - 700 * k
        assert len(records) == expected
        first = min(c.ordinal for c in chunks if c.chunk == k)
        first_row = [c for c in chunks if c.ordinal == first][0]
        assert records[0]["pickup_time"] == first_row.pickup_time
        total += len(records)
    assert total == n


def test_json_array_export_files_are_arrays(spark):
    folder = scale_folder("sf0.001")
    out = work_dir(spark, "test_arrays")
    back = files.trips_json_array_export(spark, folder, max_records=77, out=out)
    assert back.count() == read_table(spark, folder, "yellow_trips").count() + read_table(spark, folder, "green_trips").count()
    root = local_path(out)
    for d in os.listdir(root):
        if d.startswith("chunk="):
            parts = [p for p in os.listdir(os.path.join(root, d)) if p.startswith("part-")]
            assert len(parts) == 1
            data = json.load(open(os.path.join(root, d, parts[0])))
            assert isinstance(data, list) and 1 <= len(data) <= 77


def test_exports_overwrite(spark):
    folder = scale_folder("sf0.001")
    out = work_dir(spark, "test_overwrite")
    first = files.trips_csv_export(spark, folder, out=out).count()
    second = files.trips_csv_export(spark, folder, out=out).count()
    assert first == second


def test_typed_tables_rerun_replaces(spark):
    folder = scale_folder("sf0.001")
    location = work_dir(spark, "test_tables")
    n1 = files.typed_trip_tables_load(spark, folder, location=location, database="rerun_check").count()
    n2 = files.typed_trip_tables_load(spark, folder, location=location, database="rerun_check").count()
    edges = spark.table("rerun_check.friend_edges").count()
    assert n1 == n2 == read_table(spark, folder, "yellow_trips").count() + read_table(spark, folder, "green_trips").count()
    assert edges == files.edge_ops.edge_union(read_table(spark, folder, "friend_edges"),
                                              read_table(spark, folder, "friend_edges_text")).count()


def test_network_spend_from_catalog_does_not_shuffle_the_graph(spark):
    folder = scale_folder("sf0.001")
    location = work_dir(spark, "test_catalog")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = files.network_spend_from_catalog(spark, folder, location=location, database="catalog_check")
        plan = got._jdf.queryExecution().executedPlan().toString()
        expected = duck_for(folder)
        from tripgraph.plans.spend_sql import NETWORK_SPEND_SQL
        assert_same_rows(got, expected, NETWORK_SPEND_SQL)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scan = [line for line in plan.splitlines() if "catalog_check.friend_edges" in line]
    assert scan and "Bucketed: true" in scan[0]
    # nothing between the join and the bucketed edge scan re-partitions the graph
    lines = plan.splitlines()
    i = next(k for k, line in enumerate(lines) if "catalog_check.friend_edges" in line)
    depth = len(lines[i]) - len(lines[i].lstrip(" :+-"))
    above = [line for line in lines[max(0, i - 4):i] if "Exchange" in line
             and len(line) - len(line.lstrip(" :+-")) == depth - 3]
    assert not above
