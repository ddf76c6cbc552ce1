"""Batch jobs against their reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_for, scale_folder
from tripgraph.plans import spend
from tripgraph.plans import spend_sql as q

CASES = [
    (spend.valid_trips, q.VALID_TRIPS_SQL),
    (spend.trip_rejects_by_reason, q.TRIP_REJECTS_BY_REASON_SQL),
    (spend.daily_passenger_spend, q.DAILY_PASSENGER_SPEND_SQL),
    (spend.friend_edge_union, q.FRIEND_EDGE_UNION_SQL),
    (spend.spend_edge_expansion, q.SPEND_EDGE_EXPANSION_SQL),
    (spend.friend_pairs_by_day, q.FRIEND_PAIRS_BY_DAY_SQL),
    (spend.network_spend, q.NETWORK_SPEND_SQL),
    (spend.network_spend_sql, q.NETWORK_SPEND_SQL),
    (spend.network_spend_batch, q.NETWORK_SPEND_SQL),
    (spend.daily_leaderboard, q.DAILY_LEADERBOARD_SQL),
    (spend.high_value_cohort, q.HIGH_VALUE_COHORT_SQL),
    (spend.leaderboard_all_dates, q.LEADERBOARD_ALL_DATES_SQL),
    (spend.passenger_spend_history, q.PASSENGER_SPEND_HISTORY_SQL),
    (spend.passenger_period_network_spend, q.PASSENGER_PERIOD_NETWORK_SPEND_SQL),
    (spend.top_contributing_friends, q.TOP_CONTRIBUTING_FRIENDS_SQL),
    (spend.two_hop_friend_spend, q.TWO_HOP_FRIEND_SPEND_SQL),
    (spend.trip_time_parse, q.TRIP_TIME_PARSE_SQL),
    (spend.fleet_daily_summary, q.FLEET_DAILY_SUMMARY_SQL),
    (spend.duplicate_trip_report, q.DUPLICATE_TRIP_REPORT_SQL),
    (spend.friend_degree_counts, q.FRIEND_DEGREE_COUNTS_SQL),
    (spend.edge_quality_report, q.EDGE_QUALITY_REPORT_SQL),
    (spend.location_text_parse, q.LOCATION_TEXT_PARSE_SQL),
    (spend.cohort_overlap_by_date, q.COHORT_OVERLAP_BY_DATE_SQL),
    (spend.daily_network_reach, q.DAILY_NETWORK_REACH_SQL),
    (spend.spend_facts, q.SPEND_FACTS_SQL),
    (spend.daily_cell_spend, q.DAILY_CELL_SPEND_SQL),
    (spend.friend_circles, q.FRIEND_CIRCLES_SQL),
    (spend.rolling_network_spend, q.ROLLING_NETWORK_SPEND_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    folder = scale_folder(scale)
    assert_same_rows(job(spark, folder), duck_for(folder), sql)


def test_friend_pairs_are_sorted(spark):
    folder = scale_folder("sf0.001")
    rows = spend.friend_pairs_by_day(spark, folder).collect()
    keys = [(r.date, r.passenger_id, r.friend_id) for r in rows]
    assert keys == sorted(keys)


def test_friend_pairs_keep_the_order_of_their_files(spark):
    """Many part files are read back in order, each row once: a global sort would first scan them all for its ranges."""
    folder, coalesce = scale_folder("sf0.001"), "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        pairs = spend.friend_pairs_by_day(spark, folder)
        rows = pairs.collect()
    finally:
        spark.conf.set(coalesce, "true")
    keys = [(r.date, r.passenger_id, r.friend_id) for r in rows]
    assert len(pairs.inputFiles()) > 4 and keys == sorted(keys)
    assert "rangepartitioning" not in pairs._jdf.queryExecution().executedPlan().toString()
