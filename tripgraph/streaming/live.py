"""The live map: cohort drop-offs counted per cell and 10-second window, as a stream.

    log stream -> decode (declared message schema, kind checks) -> usable messages
      -> semi-join with the cohort (broadcast; snapshotted once, at first start)
      -> foreachBatch: count per (window, geo_hash), decode cell centers, stamp
         written_at / expires_at, overwrite this batch's folder of the live-cells table

On the arrival clock (``arrived_at``, as the live map has it) every batch stores
the counts of its own messages, and readers add them up. No state is kept and no
message comes too late, however far a log partition lags behind the others.

On the event clock (the drop-off time, so a replay gives the same windows) the
stream keeps the windows' counts as state, and a watermark bounds how late a
message may be. Each batch writes the full count of every window it touched,
and readers keep the newest.

Batches whose cells have all expired can be deleted while the job runs; see
:class:`BatchRetention`.

``foreachBatch`` may replay a batch after a failure; writing the batch into its
own ``batch_id`` folder with overwrite makes the replay idempotent, and the
checkpoint keeps offsets and state, so a restarted job neither loses nor
recounts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripgraph.functions import messages
from tripgraph.operators import events as ev

ARRIVAL = "arrival"
EVENT = "event"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def snapshot_cohort(cohort: DataFrame, path: str) -> DataFrame:
    """The cohort as of the job's first start: written once, then always read back.

    A restarted job keeps following the same passengers even if the ranking
    it came from has changed since.
    """
    spark = cohort.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        cohort.select("passenger_id").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def counted_stream(log: DataFrame, cohort: DataFrame) -> DataFrame:
    """Usable cohort messages of a (streaming) log; the cohort is a small static table."""
    return ev.counted_cohort_events(log, cohort)


def event_time_counts(counted: DataFrame, length: str = "10 seconds", delay: str = "10 minutes") -> DataFrame:
    """Counts per (window of the drop-off time, geo_hash) under a watermark."""
    timed = counted.where(F.col("dropoff_time").isNotNull()).withWatermark("dropoff_time", delay)
    return ev.windowed_cell_counts(timed, length, "dropoff_time")


class BatchRetention:
    """Deletes stored batches of one running job once all their cells have expired.

    Only folders that this run has written are deleted. Batches of an earlier run
    stay until storage rules remove them; readers pass over their expired cells.
    Before a batch goes, its number is recorded in ``{sink}/_expired``, so a job
    that restarts and replays it does not bring it back. ``run`` may be called
    from any thread while the stream writes.
    """

    def __init__(self, spark: SparkSession, sink: str):
        self.spark, self.sink = spark, sink
        self.expiry: dict[int, int] = {}

    def add(self, batch_id: int) -> None:
        """Note a batch that has just been written, and when its last cell expires."""
        cells = self.spark.read.schema(LIVE_CELLS).parquet(batch_folder(self.sink, batch_id))
        self.expiry[batch_id] = cells.agg(F.coalesce(F.max(F.unix_micros("expires_at")), F.lit(0))).first()[0]

    def run(self, as_of: str) -> list[int]:
        """Delete the batches without a cell that is live at ``as_of`` or later; returns their numbers."""
        now = self.spark.range(1).select(F.unix_micros(F.lit(as_of).cast("timestamp"))).first()[0]
        gone = [batch_id for batch_id, last in sorted(self.expiry.items()) if last <= now]
        for batch_id in gone:
            self.spark.range(0).write.mode("ignore").parquet(expired_mark(self.sink, batch_id))
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(batch_folder(self.sink, batch_id))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            del self.expiry[batch_id]
        return gone


def batch_folder(sink: str, batch_id: int) -> str:
    return f"{sink}/batch_id={batch_id}"


def expired_mark(sink: str, batch_id: int) -> str:
    return f"{sink}/_expired/{batch_id}"


def upsert_batch(sink: str, ttl: str = "10 seconds", count_windows: str | None = None, retention: BatchRetention | None = None):
    """``foreachBatch`` function writing one batch of window counts as live cells.

    With ``count_windows`` (their length), the batch holds messages and is counted first.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if path_exists(batch.sparkSession, expired_mark(sink, batch_id)):
            return
        counts = ev.windowed_cell_counts(batch, count_windows) if count_windows else batch
        cells = ev.live_cells(counts, ttl).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        cells.write.mode("overwrite").parquet(batch_folder(sink, batch_id))
        if retention:
            retention.add(batch_id)

    return write


def start_live_cells(log: DataFrame, cohort: DataFrame, sink: str, checkpoint: str, clock: str = ARRIVAL,
                     length: str = "10 seconds", ttl: str = "10 seconds", delay: str = "10 minutes",
                     trigger: dict | None = None, retention: BatchRetention | None = None) -> StreamingQuery:
    """Start the live job. ``trigger`` defaults to ``{"processingTime": length}``.

    ``delay`` is the watermark of the event clock; the arrival clock has none.
    ``retention``, if given, learns of every batch stored in ``sink``.
    """
    counted = counted_stream(log, cohort)
    rows = event_time_counts(counted, length, delay) if clock == EVENT else counted.select("arrived_at", "geo_hash")
    writer = (rows.writeStream.outputMode("update" if clock == EVENT else "append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_batch(sink, ttl, None if clock == EVENT else length, retention)))
    return writer.trigger(**(trigger or {"processingTime": length})).start()


def start_rejects(log: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Set aside the messages the live job cannot count: each with its first failing reason,
    appended exactly once to a file sink."""
    rejected = (messages.with_reject_reason(log, "msg_value", "reason")
                .where(F.col("reason").isNotNull())
                .select("src_partition", "src_offset", "arrived_at", "msg_key", "msg_value", "reason"))
    writer = (rejected.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", sink))
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


LIVE_CELLS = ("geo_hash string, lat double, lon double, count bigint, window_end timestamp, "
              "written_at timestamp, expires_at timestamp, batch_id bigint")


def read_live_cells(spark: SparkSession, sink: str, clock: str = ARRIVAL) -> DataFrame:
    """The live-cells table: one row for each (geo_hash, window_end), with the last batch that changed it.

    Batches of the arrival clock hold their own counts, which are summed; those
    of the event clock hold full counts, of which the newest is taken. A batch that
    expires while it is read is passed over.
    """
    if not path_exists(spark, sink):
        return spark.createDataFrame([], LIVE_CELLS)
    rows = spark.read.schema(LIVE_CELLS).option("ignoreMissingFiles", "true").parquet(sink)
    count = F.sum("count") if clock == ARRIVAL else F.max_by("count", "batch_id")
    same = ("lat", "lon", "written_at", "expires_at")
    return (rows.groupBy("geo_hash", "window_end")
            .agg(count.alias("count"), F.max("batch_id").alias("batch_id"), *(F.first(c).alias(c) for c in same))
            .select("geo_hash", "lat", "lon", "count", "window_end", "written_at", "expires_at", "batch_id"))


def run_to_completion(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()
