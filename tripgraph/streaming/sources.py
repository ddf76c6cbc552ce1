"""Streaming sources of drop-off messages.

The message log is read either from files (a folder of Parquet or JSON files,
each row ``src_partition, src_offset, msg_key, msg_value, arrived_at``) or from
Kafka, whose records are mapped to the same columns. The schema is declared;
nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgraph.schemas import LOG_RECORD


def log_stream(spark: SparkSession, folder: str, pattern: str | None = None, fmt: str = "parquet",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the log files in ``folder`` (optionally only names matching ``pattern``)."""
    reader = spark.readStream.schema(LOG_RECORD).format(fmt)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def kafka_log_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A streaming DataFrame over a Kafka topic, in log columns.

    ``options`` are passed to the Kafka source (``kafka.bootstrap.servers``,
    ``subscribe``, ...). Needs the Kafka connector on the classpath.
    """
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("arrived_at"),
    )


def table_stream(spark: SparkSession, folder: str, table: str = "trip_events") -> DataFrame:
    """The stored message table of a data folder, one file or a folder of part files, read as a stream."""
    name = f"{table}.parquet"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.getFileStatus(path).isDirectory():
        return log_stream(spark, f"{folder}/{name}", pattern="*.parquet")
    return log_stream(spark, folder, pattern=name)
