"""Friend circles against union-find; approximate reports within their error bounds; message kinds."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_folder
from tripgraph.functions import messages
from tripgraph.operators import graph
from tripgraph.plans import live, spend


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_friend_circles_match_union_find(spark, scale):
    folder = scale_folder(scale)
    edges = spend.load_edges(spark, folder)
    expected = _union_find([(r.self_id, r.friend_id) for r in edges.collect()])
    got = {r.passenger_id: (r.circle_id, r.circle_size) for r in spend.friend_circles(spark, folder).collect()}
    assert got == expected


def test_friend_circles_long_chain_and_self_loop(spark):
    chain = [(i + 1, i) for i in range(1, 60)] + [(100, 100), (7, 7), (200, 201), (201, 200)]
    edges = spark.createDataFrame(chain, "self_id bigint, friend_id bigint")
    got = {r.passenger_id: (r.circle_id, r.circle_size) for r in graph.friend_circles(edges).collect()}
    assert got == _union_find(chain)
    assert got[100] == (100, 1) and got[60] == (1, 60)


def test_daily_spend_quantiles_within_rank_error(spark):
    folder = scale_folder("sf0.01")
    approx = {r.date: r for r in spend.approx_daily_spend_quantiles(spark, folder).collect()}
    per_day = defaultdict(list)
    for r in spend.daily_passenger_spend(spark, folder).collect():
        per_day[r.date].append(r.sum_total_amount)
    for day, values in per_day.items():
        values.sort()
        n = len(values)
        row = approx[day]
        assert row.passengers == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_approx_distinct_passengers_within_error(spark):
    folder = scale_folder("sf0.01")
    approx = {r.geo_hash: r.passengers for r in live.approx_cell_distinct_passengers(spark, folder).collect()}
    usable = live.trip_event_decode(spark, folder).where("usable")
    exact = {r.geo_hash: r.n for r in usable.groupBy("geo_hash").agg(F.countDistinct("passenger_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for cell, n in exact.items():
        assert abs(approx[cell] - n) <= (2 if n < 40 else 0.05 * n)


def test_message_kinds(spark):
    # made-up messages for the test: quoted id, cut-off text, extra field, bad cells, other JSON values
    values = [
        '{"dropoff_time": "2025-06-01 08:00:10", "fare": 23, "dropoff_lon": -73.9, "dropoff_lat": 40.7, "passenger_id": 5, "geo_hash": "dr5ru7"}',
        '{"dropoff_time": "2025-06-01 08:00:10", "fare": "23.5", "passenger_id": "5", "geo_hash": "dr5ru7"}',
        '{"dropoff_time": "2025-06-01 08:00:10", "passenger_id": 5, "geo_hash": "DR5RU7", "note": "x, \\"y\\""}',
        '{"passenger_id": 5.0, "geo_hash": "dr5ru"}',
        '{"passenger_id": 7, "geo_hash": "dr5ruo"}',
        '{"passenger_id": 7',
        '[1, 2]',
        None,
        '{"passenger_id": 8, "geo_hash": "dr5ru", "dropoff_time": "2025-6-1 8:0:10"}',
    ]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(messages.decode(F.col("v")).alias("m"), messages.reject_reason(F.col("v")).alias("r")).collect()
    got = [(r.m.decoded, r.m.passenger_id, r.m.fare, r.m.geo_hash, r.m.usable, r.r) for r in rows]
    assert got == [
        (True, 5, 23.0, "dr5ru7", True, None),
        (True, None, None, "dr5ru7", False, "bad_passenger"),
        (True, 5, None, "DR5RU7", False, "bad_geo_hash"),
        (True, None, None, "dr5ru", False, "bad_passenger"),
        (True, 7, None, "dr5ruo", False, "bad_geo_hash"),
        (False, None, None, None, False, "malformed"),
        (False, None, None, None, False, "malformed"),
        (False, None, None, None, False, "empty"),
        (True, 8, None, "dr5ru", True, None),
    ]
    assert rows[8].m.dropoff_time is None and str(rows[0].m.dropoff_time) == "2025-06-01 08:00:10"
