"""Network values against a direct solution of the equations that define them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_for, scale_folder
from tripgraph.operators.value import network_values
from tripgraph.plans import spend
from tripgraph.plans.spend_sql import DAILY_CTE, FRIEND_EDGE_UNION_SQL


def solved(spends: dict[int, float], edges: set[tuple[int, int]]) -> dict[int, float]:
    """v = 0.15 s + 0.85 (A v + (sum of v over ids that are nobody's friend) s), as one linear system."""
    ids = sorted({i for e in edges for i in e} | spends.keys())
    at = {p: k for k, p in enumerate(ids)}
    share = np.array([spends.get(p, 0.0) for p in ids]) / sum(spends.values())
    flow = np.zeros((len(ids), len(ids)))
    for p, f in edges:
        if p != f:
            flow[at[p], at[f]] = 1
    followers = flow.sum(0)
    flow[:, followers > 0] /= followers[followers > 0]
    flow[:, followers == 0] = share[:, None]
    values = np.linalg.solve(np.eye(len(ids)) - 0.85 * flow, 0.15 * share)
    assert values.sum() == pytest.approx(1)
    return {p: values[at[p]] for p in spends}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_values_solve_their_equations(spark, scale):
    con = duck_for(scale_folder(scale))
    spends = {p: float(s) for p, s in con.sql(f"WITH {DAILY_CTE} SELECT passenger_id, sum(sum_total_amount) FROM daily GROUP BY 1").fetchall()}
    expected = solved(spends, set(con.sql(FRIEND_EDGE_UNION_SQL).fetchall()))
    got = {r.passenger_id: r for r in spend.network_value_scores(spark, scale_folder(scale)).collect()}
    assert got.keys() == expected.keys()
    for p, value in expected.items():
        assert got[p].value == pytest.approx(value, rel=1e-5) and float(got[p].spend) == pytest.approx(spends[p])


def test_values_of_a_ring_a_star_and_nobody(spark):
    trips = [(k, float(k)) for k in range(1, 7)]
    ring = [(1, 2), (2, 3), (3, 1), (1, 2), (2, 2)] + [(k, 9) for k in range(20, 60)]
    valid = spark.createDataFrame(trips, "passenger_id bigint, total_amount double").selectExpr("passenger_id", "CAST(total_amount AS DECIMAL(12,2)) AS total_amount")
    edges = spark.createDataFrame(ring, "self_id bigint, friend_id bigint")
    got = {r.passenger_id: r.value for r in network_values(valid, edges).collect()}
    assert got == pytest.approx(solved(dict(trips), set(ring)), rel=1e-5)
    assert network_values(valid.limit(0), edges).count() == 0


def test_the_graph_is_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(friend):
        read.add(1)
        return friend

    edges = spark.createDataFrame([(1, 2), (3, 2), (4, 2)], "self_id bigint, friend_id bigint").select("self_id", counted.asNondeterministic()("friend_id").alias("friend_id"))
    valid = spark.createDataFrame([(1, 5)], "passenger_id bigint, total_amount int").selectExpr("passenger_id", "CAST(total_amount AS DECIMAL(12,2)) AS total_amount")
    assert network_values(valid, edges).count() == 1
    assert read.value == 3
