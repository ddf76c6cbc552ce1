"""Serving layouts of network spend.

Two copies of the same rows, one per access path:

* by date: ``date=...`` folders, each range-sorted by friend_spend descending,
  so "top k of a day" reads one folder and stops early. A rerun replaces the
  date folders of its delivery (dynamic partition overwrite); other dates are
  untouched, and repeating a run changes nothing. A delivered date without any
  result gets a row without passenger, which readers skip, so that nothing of
  an earlier run stays there.
* by passenger: ``passenger_bucket=...`` folders (a hash of the id), sorted by
  passenger_id then date, so a lookup of a few passengers reads only their
  buckets and skips row groups by the id statistics. It is rebuilt from the
  by-date copy, which is the source of truth.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PASSENGER_BUCKETS = 64

# Declared schemas of the two layouts (the partition column last), so an empty table reads back.
SPEND_BY_DATE = "passenger_id bigint, self_spend decimal(38,2), friend_spend decimal(38,2), date date"
SPEND_BY_PASSENGER = ("date date, passenger_id bigint, self_spend decimal(38,2), friend_spend decimal(38,2), "
                      "passenger_bucket int")


def passenger_bucket(passenger_id, buckets: int = PASSENGER_BUCKETS):
    return F.pmod(F.xxhash64(passenger_id), F.lit(buckets)).cast("int")


def write_spend_by_date(network: DataFrame, path: str, delivered: DataFrame | None = None) -> None:
    """Upsert whole dates: replace the date folders present in ``network`` and in ``delivered`` (date).

    Range partitioning on (date, friend_spend) splits a busy date over several
    tasks (each writes one sorted file of that date). It samples its input
    first, so the input is persisted (memory, spilling to disk) to be computed
    once; lost blocks are recomputed from lineage.
    """
    if delivered is not None:
        marks = delivered.where(F.col("date").isNotNull()).select("date").distinct()
        network = network.unionByName(marks, allowMissingColumns=True)
    network = network.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (network.repartitionByRange("date", F.desc("friend_spend"), "passenger_id")
         .sortWithinPartitions("date", F.desc("friend_spend"), "passenger_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date").parquet(path))
    finally:
        network.unpersist()


def read_spend_by_date(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(SPEND_BY_DATE).parquet(path).where(F.col("passenger_id").isNotNull())
            .select("date", "passenger_id", "self_spend", "friend_spend"))


def write_spend_by_passenger(network: DataFrame, path: str, buckets: int = PASSENGER_BUCKETS) -> None:
    """Rewrite the by-passenger copy from complete network spend.

    Range partitioning on (bucket, passenger_id) spreads every bucket over as
    many tasks as its size needs; each task writes one file holding a
    contiguous id range of one bucket, sorted by id and date.
    """
    (network.withColumn("passenger_bucket", passenger_bucket(F.col("passenger_id"), buckets))
     .repartitionByRange("passenger_bucket", "passenger_id")
     .sortWithinPartitions("passenger_bucket", "passenger_id", "date")
     .write.mode("overwrite").partitionBy("passenger_bucket").parquet(path))


def lookup_spend_by_passenger(spark: SparkSession, path: str, passengers: DataFrame,
                              buckets: int = PASSENGER_BUCKETS) -> DataFrame:
    """Rows of the listed passengers from the by-passenger copy.

    The join includes the bucket, so dynamic partition pruning limits the scan
    to the buckets of the requested ids.
    """
    wanted = (passengers.select("passenger_id").distinct()
              .withColumn("passenger_bucket", passenger_bucket(F.col("passenger_id"), buckets)))
    table = spark.read.schema(SPEND_BY_PASSENGER).parquet(path)
    return (table.join(wanted, ["passenger_bucket", "passenger_id"], "left_semi")
            .select("date", "passenger_id", "self_spend", "friend_spend"))


def lookup_spend(spark: SparkSession, path: str, keys: DataFrame, buckets: int = PASSENGER_BUCKETS) -> DataFrame:
    """Rows of the by-passenger copy for given (date, passenger_id) keys, e.g. a leaderboard.

    The keys are joined on bucket, id and date, so only the buckets of the
    requested ids are read.
    """
    wanted = (keys.select("date", "passenger_id").distinct()
              .withColumn("passenger_bucket", passenger_bucket(F.col("passenger_id"), buckets)))
    table = spark.read.schema(SPEND_BY_PASSENGER).parquet(path)
    return (table.join(wanted, ["passenger_bucket", "passenger_id", "date"], "left_semi")
            .select("date", "passenger_id", "self_spend", "friend_spend"))
