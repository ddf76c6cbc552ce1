"""Jobs on interchange files, and how alike friends spend, against reference SQL."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same_rows, duck_for, scale_folder
from tripgraph.plans import files_sql, interchange, spend, spend_sql
from tripgraph.session import local_path, work_dir
from tripgraph.sinks import files
from tripgraph.sources import header_csv


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_trip_lines_are_typed_by_column_name(spark, scale):
    folder, out = scale_folder(scale), work_dir(spark, "test_typed")
    kept = assert_same_rows(interchange.trip_csv_to_jsonl(spark, folder, out), duck_for(folder), files_sql.TRIP_CSV_TO_JSONL_SQL)
    aside = spark.read.text([f"{out}/quarantine/yellow", f"{out}/quarantine/green"]).count()
    assert kept + aside == len(duck_for(folder).sql(files_sql.ID_ASSIGNMENT_LINES_SQL).fetchall())


@pytest.mark.parametrize("file_format", ["jsonl", "csv"])
def test_network_spend_from_files(spark, file_format):
    # made-up trips and edges for the test; columns stand in another order than in the stored tables
    out, write = work_dir(spark, "test_files"), files.write_csv if file_format == "csv" else files.write_jsonl
    trips = "total_amount double, passenger_id bigint, dropoff_lon double, dropoff_lat double, note string, dropoff_time string"
    write(spark.createDataFrame([(5.5, 1, -73.9, 40.7, 'a "b", c', "2025-05-01 10:00:00"), (2.0, 2, -73.9, 40.7, None, "2025-05-01 11:00:00"),
                                 (9.0, 2, None, 40.7, "", "2025-05-01 11:00:00")], trips), f"{out}/trips")
    write(spark.createDataFrame([(" 2", "1 "), ("2", "1"), ("x", "1"), (None, "2")], "friend_id string, self_id string"), f"{out}/edges")
    got = interchange.network_spend_from_files(spark, {"yellow": f"{out}/trips"}, [f"{out}/edges"], file_format, f"{out}/rejected")
    assert [(str(r.date), r.passenger_id, float(r.self_spend), float(r.friend_spend)) for r in got.collect()] == [("2025-05-01", 1, 5.5, 4.0)]
    assert spark.read.text(f"{out}/rejected").count() == 2


def test_unknown_format_is_refused(spark):
    with pytest.raises(ValueError, match="jsonl or csv"):
        interchange.read_text_columns(spark, "unused", "xml", ["a"])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_friend_spend_likeness(spark, scale):
    folder = scale_folder(scale)
    got = {r.date: tuple(r)[1:] for r in spend.friend_spend_likeness(spark, folder).collect()}
    expected = {r[0]: r[1:] for r in duck_for(folder).sql(spend_sql.FRIEND_SPEND_LIKENESS_SQL).fetchall()}
    assert got.keys() == expected.keys() and got
    for date, row in expected.items():
        for value, wanted in zip(got[date], row, strict=True):
            assert value == (wanted if wanted is None else pytest.approx(wanted, rel=1e-6, abs=1e-6)), date


def test_each_csv_file_is_read_by_its_own_header(spark):
    # made-up files: swapped, missing and further columns, a quoted name, a byte-order mark, an empty file and one without records
    out = work_dir(spark, "test_headers")
    texts = ["a,b\n1,2\n", '﻿b,a,"c, d"\n2,1,"x ""y"", z"\n,"",\n', "b\n2\n", "", "a,b"]
    os.makedirs(local_path(out))
    for k, text in enumerate(texts):
        with open(f"{local_path(out)}/{k}.csv", "w", encoding="utf-8") as file:
            file.write(text)
    rows = header_csv.read_csv_by_header(spark, out)
    assert rows.columns == ["a", "b", "c, d"]
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([("1", "2", None), ("1", "2", 'x "y", z'), ("", None, None), (None, "2", None)], key=str)
    assert header_csv.read_csv_by_header(spark, f"{out}/3.csv").columns == []
    with open(f"{local_path(out)}/5.csv", "w") as file:
        file.write("a,a\n1,2\n")
    with pytest.raises(ValueError, match="twice"):
        header_csv.read_csv_by_header(spark, out)


def test_swapped_edge_columns_keep_their_ids(spark):
    out = work_dir(spark, "test_swapped")
    edges = spark.createDataFrame([("1", "2")], "self_id string, friend_id string")
    files.write_csv(edges, f"{out}/a")
    files.write_csv(edges.select("friend_id", "self_id"), f"{out}/b")
    got = interchange.read_text_columns(spark, f"{out}/*", "csv", ["self_id", "friend_id"])
    assert [tuple(r) for r in got.collect()] == [("1", "2")] * 2


def test_rerun_of_the_batch_job_clears_a_day_that_lost_its_result(spark):
    """Made-up trips of two friends: the corrected delivery has only refunds on one of the two days."""
    out, base = work_dir(spark, "test_corrected"), scale_folder("sf0.001")
    for run, total in enumerate((5.0, -5.0)):
        folder = f"{out}/tables{run}"
        empty = spark.read.parquet(f"{base}/yellow_trips.parquet").limit(0)
        rows = [(f"2025-05-0{day} 10:00:00", 40.7, -73.9, total if day == 2 else 5.0, p) for day in (1, 2) for p in (1, 2)]
        trips = spark.createDataFrame(rows, "dropoff_time string, dropoff_lat double, dropoff_lon double, total_amount double, passenger_id bigint")
        empty.write.parquet(f"{folder}/green_trips.parquet")
        empty.unionByName(trips, allowMissingColumns=True).write.parquet(f"{folder}/yellow_trips.parquet")
        spark.createDataFrame([(1, 2)], "self_id bigint, friend_id bigint").write.parquet(f"{folder}/friend_edges.parquet")
        spark.createDataFrame([], "self_id string, friend_id string").write.parquet(f"{folder}/friend_edges_text.parquet")
        got = spend.network_spend_batch(spark, folder, f"{out}/serving")
        assert sorted(str(r.date) for r in got.collect()) == ["2025-05-01", "2025-05-02"][:2 - run]
