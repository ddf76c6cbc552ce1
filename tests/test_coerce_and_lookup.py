"""Casting by name with each error mode, and point lookups on the by-passenger layout."""

from __future__ import annotations

import pytest

from tests.conftest import scale_folder
from tripgraph.operators.coerce import BAD_COLUMNS, coerce_columns
from tripgraph.plans import spend
from tripgraph.session import work_dir
from tripgraph.sinks import serving


def _rows(spark):
    # made-up text values for the test, with padding, a decimal id and junk
    return spark.createDataFrame([(" 7 ", "1.5", "x"), ("8", "NaNx", None), ("9.0", " 2 ", "y")],
                                 "id string, fare string, note string")


def test_null_and_flag_modes(spark):
    types = {"id": "bigint", "fare": "double"}
    nulls = [(r.id, r.fare, r.note) for r in coerce_columns(_rows(spark), types, "null").collect()]
    assert nulls == [(7, 1.5, "x"), (8, None, None), (None, 2.0, "y")]
    flags = [r[BAD_COLUMNS] for r in coerce_columns(_rows(spark), types, "flag").collect()]
    assert flags == [[], ["fare"], ["id"]]


def test_fail_mode_stops_on_bad_value(spark):
    with pytest.raises(Exception):
        coerce_columns(_rows(spark), {"fare": "double"}, "fail").collect()
    with pytest.raises(ValueError):
        coerce_columns(_rows(spark), {"fare": "double"}, "skip")


def test_point_lookup_returns_the_leaderboard_rows(spark):
    folder = scale_folder("sf0.001")
    path = f"{work_dir(spark, 'test_lookup')}/by_passenger"
    network = spend.network_spend(spark, folder)
    serving.write_spend_by_passenger(network, path)
    board = spend.daily_leaderboard(spark, folder)
    got = serving.lookup_spend(spark, path, board)
    expected = board.select("date", "passenger_id", "self_spend", "friend_spend")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
