"""What friends spend and where they meet, kept current from the drop-off stream.

Messages count once however often they are delivered, and however late they
arrive: the stream keeps the seen log positions as state. For a large log, use the
RocksDB state store, or pass ``delay`` to forget what is older than that; later
messages are then dropped.

**Live network spend.** A fare changes the spend of its passenger, and the
friends' spend of everyone who has that passenger as a friend. A batch's fares are
summed by passenger first, so the graph is met once for each passenger who rode
in it, not once for each fare. The result is a sum of changes, so neither the order
of arrival nor the cut into batches matters.

**Live meetups.** Each batch meets the stored messages of the time around its own.
Not all passengers of a busy cell are compared: a message is sent to the passenger's
friends, and meets only theirs. Of two friends, the one with fewer links sends, so a
passenger with very many friends never does. Meetings are counted from running
counts in order of time, never listed, as a busy account may ride in a cell at any moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripgraph.functions import geohash, messages
from tripgraph.functions.money import TOTALS, to_cents
from tripgraph.operators import skew
from tripgraph.streaming.changes import add_changes, read_changes, snapshot
from tripgraph.streaming.dedup import KEY, dedup_log

SPEND_CHANGES = ("date date, passenger_id bigint, self_spend decimal(38,2), fares bigint, "
                 "friend_spend decimal(38,2), friend_fares bigint")
POSITIONS = "passenger_id bigint, geo_hash string, at bigint"
MEETING_CHANGES = "low bigint, high bigint, meetings bigint, first_at timestamp"


def judged_messages(log: DataFrame, checks: dict[str, Column], values: dict[str, Column], delay: str | None = None) -> DataFrame:
    """Every message once: log position, ``reason`` (the first check it fails, else null), its text if it fails, and ``values``.

    Checks and values are columns over the decoded message ``m``. It is decoded before
    it is compared with the ones seen, so long texts are not shuffled.
    """
    reason = F.when(F.col("msg_value").isNull(), "empty").when(~F.col("m.decoded"), "malformed")
    for name, passes in checks.items():
        reason = reason.when(~F.coalesce(passes, F.lit(False)), name)
    rows = messages.with_decoded(log, "msg_value", "m").select(
        *KEY, "arrived_at", reason.alias("reason"), F.when(reason.isNotNull(), F.col("msg_value")).alias("msg_value"),
        *(value.alias(name) for name, value in values.items()))
    return dedup_log(rows, delay)


# ---- live network spend --------------------------------------------------------------------

def fares(log: DataFrame, delay: str | None = None) -> DataFrame:
    """Every message once, with its drop-off date, passenger and fare in cents, or the reason why it has no part."""
    fare = to_cents(F.col("m.fare"))
    return judged_messages(
        log, {"bad_passenger": F.col("m.passenger_id").isNotNull(), "bad_time": F.col("m.dropoff_time").isNotNull(),
              "bad_fare": (F.col("m.fare") > 0) & fare.isNotNull()},
        {"date": F.to_date("m.dropoff_time"), "passenger_id": F.col("m.passenger_id"), "fare": fare}, delay)


def merged_spend(changes: DataFrame) -> DataFrame:
    return (changes.groupBy("date", "passenger_id")
            .agg(F.sum("self_spend").cast(TOTALS).alias("self_spend"), F.sum("fares").alias("fares"),
                 F.sum("friend_spend").cast(TOTALS).alias("friend_spend"), F.sum("friend_fares").alias("friend_fares")))


def spend_changes(counted: DataFrame, followers: DataFrame, popular: DataFrame) -> DataFrame:
    """What counted fares add: to their passengers, and to all who have them as friends.

    ``followers`` is (friend_id, passenger_id, edges); the ``popular`` friends' followers are spread over many tasks.
    """
    spent = counted.groupBy("date", "passenger_id").agg(F.sum("fare").cast(TOTALS).alias("spend"), F.count(F.lit(1)).alias("rides"))
    none, no_spend = F.lit(0).cast("bigint"), F.lit(0).cast(TOTALS)
    own = spent.select("date", "passenger_id", F.col("spend").alias("self_spend"), F.col("rides").alias("fares"),
                       no_spend.alias("friend_spend"), none.alias("friend_fares"))
    friends = skew.join_split(followers, spent.withColumnRenamed("passenger_id", "friend_id"), "friend_id", "passenger_id", frequent=popular)
    return own.unionByName(friends.select("date", "passenger_id", no_spend.alias("self_spend"), none.alias("fares"),
                                          (F.col("spend") * F.col("edges")).cast(TOTALS).alias("friend_spend"), F.col("rides").alias("friend_fares")))


def start_live_spend(log: DataFrame, edges: DataFrame, out: str, delay: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep network spend current below ``out``, from a log stream and the edge bag as of the first start.

    Messages without a part in it go to ``{out}/rejects``, with their reason.
    A restart with the same ``out`` goes on where the last run stopped.
    """
    followers = snapshot(edges.groupBy("friend_id", F.col("self_id").alias("passenger_id")).agg(F.count(F.lit(1)).alias("edges"))
                         .repartitionByRange("friend_id", "passenger_id").sortWithinPartitions("friend_id", "passenger_id"), f"{out}/followers")
    popular = snapshot(skew.frequent_keys(edges, "friend_id"), f"{out}/popular")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.persist()
        try:
            (batch.where("reason IS NOT NULL").select(*KEY, "arrived_at", "msg_value", "reason")
             .write.mode("overwrite").parquet(f"{out}/rejects/batch_id={batch_id}"))
            changes = spend_changes(batch.where("reason IS NULL"), spark.read.parquet(followers), spark.read.parquet(popular))
            add_changes(changes, f"{out}/spend", batch_id, SPEND_CHANGES, merged_spend)
        finally:
            batch.unpersist()

    writer = fares(log, delay).writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(write)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def read_live_spend(spark: SparkSession, out: str) -> DataFrame:
    """Network spend so far, readable while the stream runs: a row for each date and passenger who rode, as did a friend of theirs."""
    return (merged_spend(read_changes(spark, f"{out}/spend", SPEND_CHANGES)).where("fares > 0 AND friend_fares > 0")
            .select("date", "passenger_id", "self_spend", "friend_spend"))


# ---- live meetups --------------------------------------------------------------------------

def positions(log: DataFrame, delay: str | None = None) -> DataFrame:
    """Every message once, with its passenger, cell and drop-off time, or the reason why it has no part."""
    return judged_messages(
        log, {"bad_passenger": F.col("m.passenger_id").isNotNull(), "bad_time": F.col("m.dropoff_time").isNotNull(),
              "bad_geo_hash": geohash.is_valid(F.col("m.geo_hash"))},
        {"passenger_id": F.col("m.passenger_id"), "geo_hash": F.col("m.geo_hash"), "dropoff_time": F.col("m.dropoff_time")}, delay)


def friend_links(edges: DataFrame) -> DataFrame:
    """(low, high, forward, back): each pair of friends once, ``low`` the one with fewer links; the flags say which edges exist."""
    pairs = edges.where("self_id != friend_id").distinct()
    links = (pairs.select(F.least("self_id", "friend_id").alias("a"), F.greatest("self_id", "friend_id").alias("b"), (F.col("self_id") < F.col("friend_id")).alias("up"))
             .groupBy("a", "b").agg(F.max("up").alias("up"), F.max(~F.col("up")).alias("down")))
    size = (links.select("a").unionByName(links.select(F.col("b").alias("a"))).groupBy("a").agg(F.count(F.lit(1)).alias("n")))
    sized = skew.join_split(links, size, "a", "b").withColumnRenamed("n", "of_a")
    sized = skew.join_split(sized, size.withColumnRenamed("a", "b"), "b", "a", counted=links)
    swap = F.col("n") < F.col("of_a")
    return sized.select(*(F.when(swap, F.col(x)).otherwise(F.col(y)).alias(name)
                          for name, x, y in (("low", "b", "a"), ("high", "a", "b"), ("forward", "down", "up"), ("back", "up", "down"))))


def merged_meetings(changes: DataFrame) -> DataFrame:
    return changes.groupBy("low", "high").agg(F.sum("meetings").alias("meetings"), F.min("first_at").alias("first_at"))


def by_time(messages: DataFrame) -> DataFrame:
    return messages.repartitionByRange("at").sortWithinPartitions("at")


def around(messages: DataFrame, batch: DataFrame, gap: int) -> DataFrame:
    """The stored ``messages`` that may meet one of the batch: those in its slots of time and their neighbours."""
    width = max(gap, 1)
    first, last = batch.agg(F.min("at"), F.max("at")).first()
    if first is None:
        return messages.limit(0)
    slot = F.floor(F.col("at") / width)
    slots = batch.select(slot.alias("slot")).distinct().select(F.explode(F.array(*(F.col("slot") + k for k in (-1, 0, 1)))).alias("slot")).distinct()
    return (messages.where(F.col("at").between(first - 2 * width, last + 2 * width)).withColumn("slot", slot)
            .join(F.broadcast(slots), "slot", "left_semi").drop("slot"))


def meetings(messages: DataFrame, links: DataFrame, popular: DataFrame, gap: int) -> DataFrame:
    """What the ``new`` ones of the messages (passenger_id, geo_hash, at, new) add to the meetings of friends.

    Two friends meet by a message of each in one cell, at most ``gap`` seconds apart,
    of which at least one is new. Time is cut into slots of ``gap``: a message
    is sent to one slot and received in it and its two neighbours. From the latest to the
    earliest, the messages received so far are counted where the time of a sent one begins and
    where it ends; the difference has met it.
    """
    slot = F.floor(F.col("at") / max(gap, 1))
    sent = (skew.join_split(messages.withColumnRenamed("passenger_id", "low"), links.select("low", "high"), "low", "at", frequent=popular)
            .select("high", "geo_hash", slot.alias("slot"), "at", "new", "low"))
    received = messages.select(F.col("passenger_id").alias("high"), "geo_hash", F.explode(F.array(slot - 1, slot, slot + 1)).alias("slot"), "at", "new",
                               F.lit(None).cast("bigint").alias("low"))
    # a received message counts from its own time on: after the end of a time that ends then, before the begin of one that begins then
    marks = F.when(F.col("low").isNull(), F.array(F.struct(F.col("at").alias("time"), F.lit(1).alias("kind")))).otherwise(
        F.array(F.struct((F.col("at") + gap).alias("time"), F.lit(0).alias("kind")), F.struct((F.col("at") - gap).alias("time"), F.lit(2).alias("kind"))))
    line = (received.unionByName(sent).repartition("high", "geo_hash", "slot").select("*", F.explode(marks).alias("mark")))
    so_far = Window.partitionBy("high", "geo_hash", "slot").orderBy(F.desc("mark.time"), "mark.kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_received, is_new = F.col("low").isNull(), F.col("low").isNull() & F.col("new")
    counted = line.select("low", "high", "at", "mark", *(
        F.when(F.col("new"), over_all.over(so_far)).otherwise(over_new.over(so_far)).alias(name) for name, over_all, over_new in (
            ("n", F.count_if(is_received), F.count_if(is_new)),
            ("earliest", F.min(F.when(is_received, F.col("at"))), F.min(F.when(is_new, F.col("at")))))))
    begins = F.col("mark.kind") == 2
    met_at = F.when(begins & (F.col("earliest") <= F.col("at") + gap), F.timestamp_seconds(F.greatest("at", "earliest")))
    return (counted.where("low IS NOT NULL AND n > 0").groupBy("low", "high")
            .agg(F.sum(F.when(begins, F.col("n")).otherwise(-F.col("n"))).alias("meetings"), F.min(met_at).alias("first_at")).where("meetings > 0"))


def start_live_meetups(log: DataFrame, edges: DataFrame, out: str, gap: int = 300, delay: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Find friends' meetings from a log stream, with the friendships as of the first start; see ``start_live_spend``."""
    spark = log.sparkSession
    links = snapshot(friend_links(edges), f"{out}/links")
    ends = spark.read.parquet(links).select("low").unionByName(spark.read.parquet(links).select(F.col("high").alias("low")))
    popular = snapshot(skew.frequent_keys(ends, "low"), f"{out}/popular")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.persist()
        try:
            (batch.where("reason IS NOT NULL").select(*KEY, "arrived_at", "msg_value", "reason")
             .write.mode("overwrite").parquet(f"{out}/rejects/batch_id={batch_id}"))
            new = batch.where("reason IS NULL").select("passenger_id", "geo_hash", F.unix_seconds("dropoff_time").alias("at"))
            old = around(read_changes(spark, f"{out}/positions", POSITIONS, last=batch_id - 1), new, gap)
            both = new.withColumn("new", F.lit(True)).unionByName(old.withColumn("new", F.lit(False)))
            add_changes(meetings(both, spark.read.parquet(links), spark.read.parquet(popular), gap), f"{out}/meetings", batch_id, MEETING_CHANGES, merged_meetings)
            add_changes(new, f"{out}/positions", batch_id, POSITIONS, by_time)
        finally:
            batch.unpersist()

    writer = positions(log, delay).writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(write)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def read_live_meetups(spark: SparkSession, out: str) -> DataFrame:
    """(self_id, friend_id, meetings, first_at) so far: a row for each friendship edge whose two passengers have met."""
    met = merged_meetings(read_changes(spark, f"{out}/meetings", MEETING_CHANGES))
    edge = F.explode(F.array(F.struct(F.col("low").alias("self_id"), F.col("high").alias("friend_id"), F.col("forward").alias("known")),
                             F.struct(F.col("high").alias("self_id"), F.col("low").alias("friend_id"), F.col("back").alias("known"))))
    return (met.join(spark.read.parquet(f"{out}/links"), ["low", "high"]).select(edge.alias("e"), "meetings", "first_at")
            .where("e.known").select("e.self_id", "e.friend_id", "meetings", "first_at"))
