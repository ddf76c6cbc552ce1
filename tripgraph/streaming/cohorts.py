"""The live map with a cohort that is ranked anew after every day.

When the stream's arrivals pass midnight, the days that ended since the last
ranking are ranked, and each one's cohort is stored with the midnight from which it
holds. A message counts if its passenger is in the cohort in force when it
arrived, not in the one in force when it is processed. Late log partitions, restarts
and the cut into batches thus change nothing, and a restarted job finds the
cohorts as they were stored, even if the ranking would come out differently now.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripgraph.operators import events as ev
from tripgraph.operators.ranking import rank_by_friend_spend
from tripgraph.streaming.changes import add_changes, read_changes, stored_ranges

COHORTS = "cohort_date date, switched_at timestamp, passenger_id bigint"
CELLS = "geo_hash string, window_end timestamp, count bigint, cohort_date date"
EPOCH = dt.date(1970, 1, 1)


def rank_ended_days(spark: SparkSession, network_spend: Callable[[dt.date | None, dt.date], DataFrame], today: dt.date, path: str, n: int) -> None:
    """Store the cohorts of all days before ``today`` that have not been ranked yet.

    ``network_spend(first, end)`` gives the rows of the days from ``first`` (None: of
    all) up to, without, ``end``. A day without network spend has no cohort.
    """
    ranked = max((last for _, last in stored_ranges(spark, path)), default=None)
    end = (today - EPOCH).days
    if ranked is not None and ranked + 1 >= end:
        return
    network = network_spend(None if ranked is None else EPOCH + dt.timedelta(ranked + 1), today)
    (rank_by_friend_spend(network, n)
     .select(F.col("date").alias("cohort_date"), F.date_add("date", 1).cast("timestamp").alias("switched_at"), "passenger_id")
     .write.mode("overwrite").parquet(f"{path}/{0 if ranked is None else ranked + 1}-{end - 1}"))


def in_force(messages: DataFrame, cohorts: DataFrame) -> DataFrame:
    """The messages whose passenger is in the cohort in force at ``arrived_at``, with its ``cohort_date``."""
    days = messages.select(F.to_date("arrived_at").alias("day")).distinct()
    known = cohorts.select("cohort_date").distinct()
    current = days.join(known, F.col("cohort_date") < F.col("day")).groupBy("day").agg(F.max("cohort_date").alias("cohort_date"))
    members = cohorts.join(current, "cohort_date").select("day", "passenger_id", "cohort_date")
    return messages.withColumn("day", F.to_date("arrived_at")).join(members, ["day", "passenger_id"]).drop("day")


def merged_cells(cells: DataFrame) -> DataFrame:
    return (cells.groupBy("geo_hash", "window_end").agg(F.sum("count").alias("count"), F.max("cohort_date").alias("cohort_date")))


def start_refreshed_cells(log: DataFrame, network_spend: Callable[[dt.date | None, dt.date], DataFrame], out: str, n: int = 1000,
                          length: str = "10 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Count cohort drop-offs per arrival window and cell below ``out``; see the module's text and ``rank_ended_days``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.persist()
        try:
            today = batch.agg(F.max(F.to_date("arrived_at"))).first()[0]
            if today is not None:
                rank_ended_days(spark, network_spend, today, f"{out}/cohorts", n)
            counted = in_force(batch, read_changes(spark, f"{out}/cohorts", COHORTS))
            cells = (counted.groupBy("geo_hash", F.window("arrived_at", length)["end"].alias("window_end"))
                     .agg(F.count(F.lit(1)).alias("count"), F.max("cohort_date").alias("cohort_date")))
            add_changes(cells, f"{out}/cells", batch_id, CELLS, merged_cells)
        finally:
            batch.unpersist()

    writer = (ev.usable_events(log, ("passenger_id", "geo_hash")).select("arrived_at", "passenger_id", "geo_hash").writeStream
              .option("checkpointLocation", f"{out}/checkpoint").foreachBatch(write))
    return writer.trigger(**(trigger or {"processingTime": length})).start()


def read_switches(spark: SparkSession, out: str) -> DataFrame:
    """(cohort_date, switched_at, members): the record of all cohort switches so far."""
    return (read_changes(spark, f"{out}/cohorts", COHORTS).groupBy("cohort_date", "switched_at")
            .agg(F.count(F.lit(1)).alias("members")))


def read_refreshed_cells(spark: SparkSession, out: str) -> DataFrame:
    """(geo_hash, window_end, count, cohort_date, switched_at) so far."""
    return (merged_cells(read_changes(spark, f"{out}/cells", CELLS))
            .withColumn("switched_at", F.date_add("cohort_date", 1).cast("timestamp")))
