"""Communities of graphs with planted groups, their modularity, and their spend."""

from __future__ import annotations

import random

from tests.conftest import duck_for, scale_folder
from tripgraph.operators.communities import communities
from tripgraph.plans import spend
from tripgraph.plans.spend_sql import FRIEND_EDGE_UNION_SQL

EDGE = "self_id bigint, friend_id bigint"


def test_planted_communities_are_recovered(spark):
    """Made-up friendships: dense groups, few links between them, and a hub that everyone follows."""
    rng = random.Random(11)
    group = {k: (k - 1) // 15 for k in range(1, 181)}
    edges = [(a, b) for a in group for b in group if a != b and rng.random() < (0.5 if group[a] == group[b] else 0.004)]
    edges += [(a, 1000) for a in group] + edges[:50] + [(3, 3), (2000, 2000)]
    found = {r.id: r.community for r in communities(spark.createDataFrame(edges, EDGE)).collect()}
    assert found.keys() == group.keys() | {1000}
    by_group = {}
    for k, g in group.items():
        by_group.setdefault(g, set()).add(found[k])
    assert all(len(names) == 1 for names in by_group.values()) and len({min(n) for n in by_group.values()}) == len(by_group)
    assert all(name == min(k for k in found if found[k] == name) for name in found.values())


def test_graphs_without_friends_have_no_communities(spark):
    assert communities(spark.createDataFrame([(5, 5)], EDGE)).count() == 0
    assert communities(spark.createDataFrame([], EDGE)).count() == 0


def test_stored_communities_beat_connected_parts_and_add_up(spark):
    folder = scale_folder("sf0.01")
    con = duck_for(folder)
    rows = spend.friend_communities(spark, folder).collect()
    edges = {(a, b) for a, b in con.sql(FRIEND_EDGE_UNION_SQL).fetchall() if a != b}
    ids = {i for e in edges for i in e}
    assert sum(r.members for r in rows) == len(ids) and len({r.community_id for r in rows}) == len(rows) > 1
    assert all(r.members >= 2 and 0 <= r.spenders <= r.members and (r.spenders > 0) == (r.spend > 0) for r in rows)
    members = {r.id: r.community for r in communities(spend.load_edges(spark, folder)).collect()}
    inside = sum(members[a] == members[b] for a, b in edges) / len(edges)
    degree = {}
    for a, b in edges:
        degree[members[a]] = degree.get(members[a], 0) + 1
        degree[members[b]] = degree.get(members[b], 0) + 1
    modularity = inside - sum((d / (2 * len(edges))) ** 2 for d in degree.values())
    parts = {r.passenger_id: r.circle_id for r in spend.friend_circles(spark, folder).collect()}
    assert modularity > 0.15 and len(set(parts[i] for i in ids)) < len(rows)

