"""The stored tables of a data folder, one Parquet file or folder per table.

Tables are read lazily; projections and filters of later steps reach the
Parquet scan (column pruning, pushed filters).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgraph.session import work_dir

FLEETS = ("yellow", "green")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def fleet_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trips of both fleets as one bag, with a ``fleet`` column first."""
    parts = [read_table(spark, folder, f"{fleet}_trips").select(F.lit(fleet).alias("fleet"), "*")
             for fleet in FLEETS]
    return union_all(*parts)


def union_all(*dfs: DataFrame) -> DataFrame:
    """N-ary bag union by column name; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder in the shared folder and read back: what follows starts from there, not from its plan."""
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
