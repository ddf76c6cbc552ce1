"""Joins with hot keys.

A key that holds a large share of one join side (the shared house account with
a huge number of friends) would put all of its rows, and all of their output,
in one task. The most frequent keys' rows are spread over sub-keys by a hash of
another column, and their few rows on the other side are repeated for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 32
MOST_FREQUENT = 64


def frequent_keys(df: DataFrame, key: str) -> DataFrame:
    """(_frequent): the MOST_FREQUENT values of a column."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
            .orderBy(F.desc("_rows"), key).limit(MOST_FREQUENT).select(F.col(key).alias("_frequent")))


def join_split(many: DataFrame, few: DataFrame, key: str, spread_by: str, how: str = "inner", salts: int = DEFAULT_SALTS,
               also: tuple[str, ...] = (), counted: DataFrame | None = None, frequent: DataFrame | None = None) -> DataFrame:
    """``many JOIN few USING (key, *also)`` where a key may hold a large share of ``many`` and has few rows in ``few``.

    The MOST_FREQUENT keys of ``many`` (a list of fixed size, so it can be
    broadcast) are spread over ``salts`` sub-keys by a hash of ``spread_by``;
    their rows in ``few`` are repeated once for each. It is one join, and
    nothing runs while the plan is built. ``how`` is inner or left. Frequencies
    are taken from ``counted`` if given, where ``many`` is costly to compute; a
    job that joins often finds its ``frequent_keys`` once and passes them.
    """
    frequent = F.broadcast(frequent_keys(many if counted is None else counted, key) if frequent is None else frequent)

    def salted(side: DataFrame, salt) -> DataFrame:
        return (side.join(frequent, side[key] == frequent["_frequent"], "left")
                .withColumn("_salt", F.when(F.col("_frequent").isNull(), salt[0]).otherwise(salt[1])).drop("_frequent"))

    left = salted(many, (F.lit(0), F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int")))
    right = salted(few, (F.array(F.lit(0)), F.sequence(F.lit(0), F.lit(salts - 1)))).withColumn("_salt", F.explode("_salt"))
    return left.join(right, [key, *also, "_salt"], how).drop("_salt")
