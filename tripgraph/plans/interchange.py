"""Jobs on the interchange files: trips and edges as JSON lines or as CSV with a header.

Columns are found by name, in each file by its own header, so their order does
not matter, and every value is converted to the type its column declares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgraph.operators import edges as edge_ops
from tripgraph.operators import network as net
from tripgraph.operators import records as rec
from tripgraph.operators import trips as trip_ops
from tripgraph.operators.coerce import coerce_columns
from tripgraph.schemas import RAW_TRIP
from tripgraph.session import use_utc, work_dir
from tripgraph.sinks import files
from tripgraph.sources.header_csv import read_csv_by_header
from tripgraph.sources.tables import read_table, union_all

SPEND_COLUMNS = {"dropoff_lat": "double", "dropoff_lon": "double", "total_amount": "double", "passenger_id": "bigint"}

TYPED_LINE = T.StructType([
    T.StructField("fleet", T.StringType()), T.StructField("src_file", T.StringType()), T.StructField("src_line", T.LongType()),
    *[T.StructField(c, T.LongType() if c == "passenger_count" else T.DoubleType() if c in rec.NUMBER_COLUMNS else T.StringType())
      for c in rec.ALL_COLUMNS],
])


def load_trip_csv_folder(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Trip CSV files of any mix of headers as one typed table, written to ``out`` as Parquet and read back.

    Coordinates, distance and amounts become doubles, passenger_count and
    passenger_id integers; every other column stays text, also one that trips do
    not have otherwise. A value that does not convert stops the load.
    """
    rows = read_csv_by_header(spark, path, multi_line=True)
    types = {field.name: field.dataType for field in RAW_TRIP.fields}
    missing = [F.lit(None).cast("string").alias(name) for name in types if name not in rows.columns]
    names = [*types, *(name for name in rows.columns if name not in types)]
    typed = rows.select("*", *missing).select(*(F.col(f"`{name}`").cast(types.get(name, T.StringType())).alias(name) for name in names))
    typed.write.mode("overwrite").parquet(out)
    return spark.read.schema(typed.schema).parquet(out)


def read_text_columns(spark: SparkSession, path: str, file_format: str, columns: list[str]) -> DataFrame:
    """The named columns of the files at ``path`` (``jsonl`` or ``csv``), every value as text."""
    if file_format == "jsonl":
        return files.read_jsonl(spark, path, T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    if file_format == "csv":
        return read_csv_by_header(spark, path).select(*columns)
    raise ValueError(f"file_format must be jsonl or csv, got {file_format!r}")


def network_spend_from_files(spark: SparkSession, trips: dict[str, str], edges: list[str], file_format: str,
                             rejected: str) -> DataFrame:
    """Network spend per date and passenger from files of one format.

    ``trips`` has a path for each fleet, ``edges`` the paths of edge files. Edges
    whose ids are not integers are written to ``rejected`` with their text; a trip
    whose values do not convert fails validation, as in the stored tables.
    """
    use_utc(spark)
    loaded = union_all(*[
        coerce_columns(read_text_columns(spark, path, file_format, ["dropoff_time", *SPEND_COLUMNS]), SPEND_COLUMNS, on_error="null")
        .withColumn("fleet", F.lit(fleet)) for fleet, path in trips.items()])
    text_edges = union_all(*[read_text_columns(spark, path, file_format, ["self_id", "friend_id"]) for path in edges])
    files.write_jsonl(edge_ops.rejected_text_edges(text_edges), rejected)
    return net.network_spend(net.daily_passenger_spend(trip_ops.valid_trips(loaded)), edge_ops.accepted_text_edges(text_edges))


def trip_csv_to_jsonl(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Raw trip lines of both layouts as JSON lines, numbers typed by column name; lines that do not
    convert are set aside with their text. Returns the lines read back."""
    out = out or work_dir(spark, "trip_csv_to_jsonl")
    lines = {fleet: rec.typed_lines(read_table(spark, folder, f"{fleet}_records"), fleet) for fleet in ("yellow", "green")}
    for fleet, checked in lines.items():
        files.write_jsonl(checked.where("converts").select("typed.*"), f"{out}/trips/{fleet}")
        files.write_jsonl(checked.where("not converts").select("original.*"), f"{out}/quarantine/{fleet}")
    return union_all(*[files.read_jsonl(spark, f"{out}/trips/{fleet}", TYPED_LINE) for fleet in lines])
