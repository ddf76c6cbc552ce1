"""The friendship graph: a directed bag of (self_id, friend_id) edges.

Two sources feed it: a typed edge table and a text edge file read from CSV.
A text row is kept when both fields, trimmed, are optionally signed integers
within bigint. Duplicates and self-loops stay (a duplicated edge counts the
friend twice); no reverse edges are added and no id is checked against trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.functions.numbers import parse_bigint_text


def parse_text_edges(text_edges: DataFrame) -> DataFrame:
    """Text edges with parsed ids and an ``accepted`` flag; original text kept."""
    return text_edges.select(
        F.col("self_id").alias("self_text"), F.col("friend_id").alias("friend_text"),
        parse_bigint_text(F.col("self_id")).alias("self_id"),
        parse_bigint_text(F.col("friend_id")).alias("friend_id"),
    ).withColumn("accepted", F.col("self_id").isNotNull() & F.col("friend_id").isNotNull())


def accepted_text_edges(text_edges: DataFrame) -> DataFrame:
    return parse_text_edges(text_edges).where("accepted").select("self_id", "friend_id")


def rejected_text_edges(text_edges: DataFrame) -> DataFrame:
    """Text rows that are not edges, with their original text (the quarantine)."""
    return parse_text_edges(text_edges).where(~F.col("accepted")).select(
        F.col("self_text").alias("self_id"), F.col("friend_text").alias("friend_id"))


def edge_union(typed_edges: DataFrame, text_edges: DataFrame) -> DataFrame:
    """One directed edge bag from the typed edges and the accepted text edges."""
    typed = typed_edges.select(F.col("self_id").cast("bigint"), F.col("friend_id").cast("bigint"))
    return typed.unionByName(accepted_text_edges(text_edges))


def friend_degree_counts(edges: DataFrame) -> DataFrame:
    """Out- and in-degree of every id, and its number of distinct friends.

    Both directions are stacked into one narrow stream and aggregated once, so
    a hub id costs one partially aggregated group rather than a skewed join.
    """
    outgoing = edges.select(F.col("self_id").alias("passenger_id"), F.lit(1).alias("out_row"),
                            F.lit(0).alias("in_row"), "friend_id")
    incoming = edges.select(F.col("friend_id").alias("passenger_id"), F.lit(0).alias("out_row"),
                            F.lit(1).alias("in_row"), F.lit(None).cast("bigint").alias("friend_id"))
    return (outgoing.unionByName(incoming).groupBy("passenger_id")
            .agg(F.sum("out_row").cast("bigint").alias("out_rows"),
                 F.sum("in_row").cast("bigint").alias("in_rows"),
                 F.countDistinct("friend_id").alias("distinct_friends")))


def _metrics(df: DataFrame, names: list[str]) -> DataFrame:
    """One (metric, value) row per named column of a one-row DataFrame."""
    stacked = F.stack(F.lit(len(names)), *[x for n in names for x in (F.lit(n), F.col(n).cast("bigint"))])
    return df.select(stacked.alias("metric", "value"))


def edge_quality_report(typed_edges: DataFrame, text_edges: DataFrame) -> DataFrame:
    """Quality figures of the edge sources as (metric, value) rows.

    Each figure comes from one global aggregate (partial per task, a single
    tiny final row); the rows are stacked with a union, never joined.
    """
    parsed = parse_text_edges(text_edges)
    typed_rows = typed_edges.agg(F.count(F.lit(1)).alias("typed_rows"))
    text_stats = parsed.agg(F.count(F.lit(1)).alias("text_rows"),
                            F.sum(F.when(~F.col("accepted"), 1).otherwise(0)).alias("text_rejected"))
    union = edge_union(typed_edges, text_edges)
    pairs = union.groupBy("self_id", "friend_id").agg(F.count(F.lit(1)).alias("copies"))
    pair_stats = (pairs.agg(F.sum("copies").alias("union_rows"),
                            F.count(F.lit(1)).alias("distinct_edges"),
                            F.sum(F.when(F.col("self_id") == F.col("friend_id"), F.col("copies")).otherwise(0))
                            .alias("self_loops"))
                  .withColumn("duplicate_rows", F.col("union_rows") - F.col("distinct_edges")))
    # a -> b is reciprocated when b -> a is present: a semi-join of the distinct pairs with their reverses
    distinct_pairs = pairs.select("self_id", "friend_id").where(F.col("self_id") != F.col("friend_id"))
    reversed_pairs = distinct_pairs.select(F.col("friend_id").alias("self_id"), F.col("self_id").alias("friend_id"))
    reciprocated = distinct_pairs.join(reversed_pairs, ["self_id", "friend_id"], "left_semi").agg(
        F.count(F.lit(1)).alias("reciprocated_edges"))
    ids = (pairs.select(F.col("self_id").alias("id")).unionByName(pairs.select(F.col("friend_id").alias("id")))
           .distinct().agg(F.count(F.lit(1)).alias("passengers")))
    return (_metrics(typed_rows, ["typed_rows"])
            .unionByName(_metrics(text_stats, ["text_rows", "text_rejected"]))
            .unionByName(_metrics(pair_stats, ["union_rows", "distinct_edges", "duplicate_rows", "self_loops"]))
            .unionByName(_metrics(reciprocated, ["reciprocated_edges"]))
            .unionByName(_metrics(ids, ["passengers"])))
