"""Plan shape: no Python row UDFs or cartesian products, filters and projections pushed to the scan."""

from __future__ import annotations

import pytest

from tests.conftest import scale_folder
from tripgraph.plans import live, spend


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [spend.valid_trips, spend.daily_passenger_spend, spend.network_spend, spend.daily_leaderboard,
              spend.leaderboard_all_dates, spend.spend_facts, spend.two_hop_friend_spend,
              spend.edge_quality_report, spend.friend_degree_counts, live.trip_event_decode,
              live.cohort_cell_counts, live.cohort_dropoffs_windowed_batch, live.event_log_continuity]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_udf_or_cartesian(spark, job):
    plan = _plan(job(spark, scale_folder("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_trip_scan_reads_only_needed_columns_and_pushes_bounds(spark):
    plan = _formatted(spend.daily_passenger_spend(spark, scale_folder("sf0.001")))
    assert ("ReadSchema: struct<dropoff_time:string,dropoff_lon:double,dropoff_lat:double,"
            "total_amount:double,passenger_id:bigint>") in plan
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and all("GreaterThan(dropoff_lat,38.0)" in p and "LessThan(dropoff_lon,-70.0)" in p
                          and "GreaterThan(total_amount,0.0)" in p for p in pushed)


def test_leaderboard_limits_rows_per_date_before_shuffle(spark):
    plan = _plan(spend.leaderboard_all_dates(spark, scale_folder("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_one_day_queries_read_only_that_day_on_both_join_sides(spark):
    plan = spend.high_value_cohort(spark, scale_folder("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    trip_filters = [line for line in plan.splitlines() if "Filter" in line and "dropoff_time" in line]
    # both fleets, on the passenger side (hot and cold branches) and on the friend side
    assert len(trip_filters) >= 4
    assert all("2025-05-31" in line for line in trip_filters)


def test_network_spend_computes_daily_spend_once(spark):
    network = spend.network_spend(spark, scale_folder("sf0.001"))
    assert network.collect()
    executed = _plan(network).split("== Initial Plan ==")[0]
    assert sum("FileScan" in line and "dropoff_time" in line for line in executed.splitlines()) == 2  # one for each fleet
