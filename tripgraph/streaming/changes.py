"""Totals that a stream keeps current: each micro-batch stores only what it adds to them.

A reader adds up all stored changes. So that it need not open a folder for every
batch since the stream began, each FAN batches are also stored as one folder,
each FAN of those again, and so on; a reader takes the largest folders that cover
the stream so far. A change is thus rewritten a few times, and nothing is ever
updated in place or deleted, so reading is safe at any time.

A batch that is replayed after a failure writes its own folder anew, which
leaves the totals as they were.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

FAN = 16
Merge = Callable[[DataFrame], DataFrame]


def snapshot(df: DataFrame, path: str) -> str:
    """``df`` as of a job's first start: written once to ``path``, then left as it is."""
    if f"{path}/_SUCCESS" not in complete(df.sparkSession, path):
        df.write.mode("overwrite").parquet(path)
    return path


def complete(spark: SparkSession, pattern: str) -> list[str]:
    """The marks of finished folders at ``pattern``, as paths that end with ``_SUCCESS``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    names = [status.getPath().toString() for status in found or []]
    return [f"{pattern}/_SUCCESS"] if "*" not in pattern and names else names


def covering(ranges: list[tuple[int, int]], first: int = 0, last: float = float("inf")) -> list[tuple[int, int]]:
    """The fewest of the (first batch, last batch) ranges that hold all batches from ``first`` to ``last`` once."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges, key=lambda r: (r[0], -r[1])):
        if a >= first and b <= last:
            out.append((a, b))
            first = b + 1
    return out


def stored_ranges(spark: SparkSession, sink: str) -> list[tuple[int, int]]:
    """The (first, last) of all folders that are stored whole."""
    return [tuple(map(int, mark.split("/")[-2].split("-"))) for mark in complete(spark, f"{sink}/*-*")]


def read_changes(spark: SparkSession, sink: str, schema: str, first: int = 0, last: float = float("inf")) -> DataFrame:
    """All changes of the batches ``first`` to ``last``; none if nothing is stored yet."""
    folders = [f"{sink}/{a}-{b}" for a, b in covering(stored_ranges(spark, sink), first, last)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def add_changes(changes: DataFrame, sink: str, batch_id: int, schema: str, merge: Merge) -> None:
    """Store what a batch adds. ``merge`` sums up changes by key and keeps the ``schema``."""
    merge(changes).write.mode("overwrite").parquet(f"{sink}/{batch_id}-{batch_id}")
    size = FAN
    while (batch_id + 1) % size == 0:
        first = batch_id + 1 - size
        merge(read_changes(changes.sparkSession, sink, schema, first, batch_id)).write.mode("overwrite").parquet(f"{sink}/{first}-{batch_id}")
        size *= FAN
