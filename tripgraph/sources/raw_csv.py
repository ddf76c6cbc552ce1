"""Raw positional CSV trip files -> one row per physical line, numbered within its file.

The raw layouts are read by position, every field as text, exactly as the
stored record tables hold them: ``src_file``, ``src_line`` (1-based), then the
layout's fields. Headers and blank lines are kept as rows (normalization
skips them), so nothing is lost before validation.

Line numbers without reading a file in one task: files are read as text in
ordinary splits; each split (file, block start) counts its lines and knows the
id of its first line (ids are consecutive within a split); a prefix sum over a
file's splits, in block order, gives each split's first line number. Only the
small table of splits is windowed; the lines themselves are never grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripgraph.operators.records import LAYOUTS


def numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(src_file, src_line, value): every physical line of the text files at ``paths``."""
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        "value")
    splits = lines.groupBy("src_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("src_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    bases = splits.select("src_file", "_block", "_first",
                          F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    return (lines.join(bases, ["src_file", "_block"])
            .select("src_file", (F.col("_base") + F.col("_id") - F.col("_first") + 1).alias("src_line"), "value"))


def read_raw_trip_csv(spark: SparkSession, paths: str | list[str], fleet: str) -> DataFrame:
    """Raw records of one fleet's positional CSV files, in the layout of that fleet.

    Fields are split by CSV rules (double quotes, commas inside quotes);
    missing trailing fields are null and fields past the layout are ignored.
    """
    layout = LAYOUTS[fleet]
    schema = ", ".join(f"`{c}` string" for c in layout)
    parsed = numbered_lines(spark, paths).withColumn(
        "_fields", F.from_csv(F.col("value"), schema, {"escape": '"', "ignoreLeadingWhiteSpace": "false",
                                                       "ignoreTrailingWhiteSpace": "false"}))
    return parsed.select("src_file", "src_line", *[F.col(f"_fields.`{c}`").alias(c) for c in layout])
