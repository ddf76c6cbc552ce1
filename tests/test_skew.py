"""A join with split hot keys gives the plain join's rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripgraph.operators import skew


@pytest.mark.parametrize("how", ["inner", "left"])
def test_key_holding_a_third_of_rows_is_split(spark, how):
    # made-up rows for the test: key 1 holds a third of them, some have no key
    many = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 100 == 1, None).otherwise(F.col("id") % 997 + 2).cast("bigint").alias("k"), F.col("id").alias("v"))
    few = spark.createDataFrame([(1, "a"), (1, "b"), (5, "c"), (999999, "d"), (None, "e")], "k bigint, tag string")
    split = skew.join_split(many, few, "k", spread_by="v", how=how, salts=8)
    plain = many.join(few, "k", how)
    assert split.columns == plain.columns
    assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0


def test_empty_sides(spark):
    empty = spark.createDataFrame([], "k bigint, v bigint")
    assert skew.join_split(empty, empty.withColumnRenamed("v", "w"), "k", spread_by="v").count() == 0
