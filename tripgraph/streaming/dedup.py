"""Exactly-once pass-through of the message log, dropping redeliveries.

A message is identified by ``(src_partition, src_offset)``; redelivered rows
are identical. The stream keeps the seen keys as state in its checkpoint and
writes to a file sink, whose commit log makes the output exactly-once: after a
stop, a restart resumes from the checkpoint and emits no message twice.

With ``delay`` set, the state is bounded by a watermark on ``arrived_at``
(copies share their arrival time, so a key can be forgotten once the watermark
passes it); messages arriving later than the watermark are then dropped. With
``delay=None`` the key set is kept whole, which is exact for any order of
arrival; use the RocksDB state store for a large key set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripgraph.schemas import LOG_RECORD

KEY = ["src_partition", "src_offset"]


def dedup_log(log: DataFrame, delay: str | None = None) -> DataFrame:
    if delay:
        return log.withWatermark("arrived_at", delay).dropDuplicates(KEY + ["arrived_at"])
    return log.dropDuplicates(KEY)


def start_dedup(log: DataFrame, sink: str, checkpoint: str, delay: str | None = None,
                trigger: dict | None = None) -> StreamingQuery:
    writer = (dedup_log(log, delay).select(*LOG_RECORD.fieldNames())
              .writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", sink))
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def read_dedup_output(spark: SparkSession, sink: str) -> DataFrame:
    """Committed output of the de-duplication stream (only files in its commit log)."""
    return spark.read.schema(LOG_RECORD).parquet(sink)
