"""Small hand-built inputs with odd rows: the network-spend rules and the live map."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tripgraph.operators import network as net
from tripgraph.operators import ranking
from tripgraph.operators import trips as trip_ops
from tripgraph.plans import live as live_plans

TRIP_SCHEMA = ("fleet string, dropoff_time string, dropoff_lat double, dropoff_lon double, "
               "total_amount double, passenger_id bigint")


def test_network_spend_worked_case(spark):
    # made-up trips for the test, each row exercising one rule
    trips = spark.createDataFrame([
        ("yellow", "2016-01-01 08:00:00", 40.758, -73.9855, 10.10, 1),   # two trips in one day
        ("yellow", "2016-01-01 23:59:59", 40.758, -73.9855, 5.20, 1),    # last second of the day
        ("green", "2016-01-02 00:00:00", 40.758, -73.9855, 4.00, 1),     # no friend is active that day
        ("yellow", "2016-01-01 09:00:00", 40.7128, -74.0059, 20.00, 2),  # has a duplicate edge
        ("yellow", "2016-01-01 09:30:00", 40.7128, -74.0059, -6.00, 2),  # a refund is dropped
        ("green", "16-1-1 10:0", 40.7128, -74.0059, 7.50, 3),            # short layout; only friend idle
        ("yellow", "2016-01-01 11:00:00", 40.7128, -74.0059, 3.00, 4),   # has a self-loop
        ("yellow", "2016-01-01 12:00:00", 38.0, -74.0059, 9.00, 5),      # on the latitude bound
        ("yellow", "2016-01-01 12:10:00", 40.7128, -70.0, 9.00, 5),      # on the longitude bound
        ("yellow", "2016-01-01 12:20:00", None, -74.0059, 9.00, 5),      # null coordinate
        ("yellow", "2016-01-01 12:30:00", 40.7128, -74.0059, 0.00, 5),   # zero amount
        ("yellow", "0000-00-00 00:00:00", 40.7128, -74.0059, 9.00, 5),   # bad time
    ], TRIP_SCHEMA)
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 1), (2, 1), (3, 5), (4, 4), (5, 1)],
                                  "self_id bigint, friend_id bigint")
    network = net.network_spend(net.daily_passenger_spend(trip_ops.valid_trips(trips)), edges)
    board = ranking.leaderboard_all_dates(network, 10).orderBy("date", "rank").collect()
    got = [(r.rank, str(r.date), r.passenger_id, r.self_spend, r.friend_spend) for r in board]
    assert got == [
        (1, "2016-01-01", 2, Decimal("20.00"), Decimal("30.60")),
        (2, "2016-01-01", 1, Decimal("15.30"), Decimal("27.50")),
        (3, "2016-01-01", 4, Decimal("3.00"), Decimal("3.00")),
    ]
    rejects = {(r.reason, r.rows) for r in trip_ops.trip_rejects_by_reason(trips).collect()}
    assert rejects == {("out_of_bounds", 2), ("no_coordinates", 1), ("non_positive_amount", 2), ("bad_time", 1)}


def test_live_map_worked_case(spark):
    base = dt.datetime(2016, 1, 1, 8, 0, 0)
    cells = spark.createDataFrame([
        ("dr5ru7", 2, base + dt.timedelta(seconds=10)),   # seconds 1 and 4 of the first window
        ("dr5reg", 1, base + dt.timedelta(seconds=10)),   # a sparse cell
        ("dr5ru7", 1, base + dt.timedelta(seconds=20)),   # second 10 opens the next window
    ], "geo_hash string, count bigint, window_end timestamp")

    def visible(as_of_second: int, ttl: str):
        from tripgraph.operators import events as ev
        live = ev.live_cells(cells, ttl)
        rows = live_plans.live_map(live, base + dt.timedelta(seconds=as_of_second)).collect()
        return sorted((r.geo_hash, r["count"], r["class"]) for r in rows)

    assert visible(15, "10 seconds") == [("dr5reg", 1, "sparse"), ("dr5ru7", 2, "busy")]
    assert visible(20, "10 seconds") == [("dr5ru7", 1, "sparse")]
    assert visible(30, "10 seconds") == []
    # a newer count replaces the older one, it is not added to it
    assert visible(20, "30 seconds") == [("dr5reg", 1, "sparse"), ("dr5ru7", 1, "sparse")]


def test_windows_follow_arrival_and_boundary(spark):
    from tripgraph.operators import events as ev
    base = dt.datetime(2016, 1, 1, 8, 0, 0)
    counted = spark.createDataFrame([
        (1, "dr5ru7", base + dt.timedelta(seconds=1)),
        (1, "dr5ru7", base + dt.timedelta(seconds=4)),
        (2, "dr5reg", base + dt.timedelta(seconds=9)),
        (2, "dr5ru7", base + dt.timedelta(seconds=10)),
    ], "passenger_id bigint, geo_hash string, arrived_at timestamp")
    rows = sorted((r.geo_hash, r.window_end.second, r["count"]) for r in ev.windowed_cell_counts(counted).collect())
    assert rows == [("dr5reg", 10, 1), ("dr5ru7", 10, 2), ("dr5ru7", 20, 1)]


def test_location_text_parses_back_to_the_coordinates(spark):
    import os

    from tripgraph.plans import spend
    for scale in ("sf0.001", "odd"):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
        rows = spend.trip_location_text(spark, folder).collect()
        assert rows
        for r in rows:
            for lat, lon, text in ((r.pickup_lat, r.pickup_lon, r.pickup_text),
                                   (r.dropoff_lat, r.dropoff_lon, r.dropoff_text)):
                if lat is None or lon is None:
                    assert text is None
                    continue
                a, b = text.split(", ")
                assert "e" not in text.replace("NaN", "").lower()
                for written, value in ((a, lat), (b, lon)):
                    assert float(written) == value or (value != value and written == "NaN")


def test_missing_ids_and_dates_add_nothing_to_network_spend(spark):
    daily = spark.sql("""SELECT CAST(date AS DATE) AS date, CAST(passenger_id AS BIGINT) AS passenger_id, CAST(amount AS DECIMAL(38,2)) AS sum_total_amount
        FROM VALUES ('2025-05-01', 1, 5), ('2025-05-01', 2, 4), ('2025-05-01', NULL, 7), (NULL, 1, 8), (NULL, 2, 9) AS days(date, passenger_id, amount)""")
    edges = spark.createDataFrame([(1, 2), (1, 2), (1, None), (None, 1), (None, None)], "self_id bigint, friend_id bigint")
    assert [(str(r.date), r.passenger_id, r.self_spend, r.friend_spend) for r in net.network_spend(daily, edges).collect()] == [("2025-05-01", 1, 5, 8)]
