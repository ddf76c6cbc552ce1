"""Ingest and export jobs: raw CSV records, the text edge file, JSON array files,
trip exports in three formats, and the typed catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgraph.functions.money import to_cents
from tripgraph.functions.times import parse_trip_time
from tripgraph.operators import edges as edge_ops
from tripgraph.operators import network as net
from tripgraph.operators import records as rec
from tripgraph.operators import trips as trip_ops
from tripgraph.plans import spend
from tripgraph.schemas import AMOUNT_FIELDS, EDGE, RAW_TRIP, TRIP, TRIP_FIELDS
from tripgraph.session import use_utc, work_dir
from tripgraph.sinks import files as sinks
from tripgraph.sinks import serving
from tripgraph.sources import json_archive, json_arrays, raw_csv
from tripgraph.sources.tables import fleet_trips, read_table, union_all

# Default number of records per JSON array chunk file.
DEFAULT_CHUNK_SIZE = 80_000_000
# Records of a chunk that one task puts in order and writes.
PIECE_SIZE = 100_000
# Objects per exported JSON array file.
DEFAULT_ARRAY_FILE_SIZE = 1000

EXPORT_SCHEMA = T.StructType([T.StructField("fleet", T.StringType()), *RAW_TRIP.fields])

NORMALIZED_SCHEMA = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("src_line", T.LongType()),
    *[f for f in TRIP.fields if f.name != "passenger_id"],
    T.StructField("passenger_id", T.LongType()),
])


# ---- raw CSV records ----------------------------------------------------------------------

def normalize_fleet_records(spark: SparkSession, folder: str, fleet: str, seed: int = rec.DEFAULT_SEED,
                            out: str | None = None) -> DataFrame:
    """Normalize one fleet's stored raw records: canonical trips written as CSV, rejects quarantined.

    Returns the canonical trips read back from the CSV output.
    """
    records = read_table(spark, folder, f"{fleet}_records")
    return normalize_records_to_csv(spark, records, fleet, seed, out)


def normalize_trip_csv_files(spark: SparkSession, paths: str | list[str], fleet: str,
                             seed: int = rec.DEFAULT_SEED, out: str | None = None) -> DataFrame:
    """Normalize raw positional CSV files of one fleet, read straight from ``paths``."""
    return normalize_records_to_csv(spark, raw_csv.read_raw_trip_csv(spark, paths, fleet), fleet, seed, out)


def normalize_records_to_csv(spark: SparkSession, records: DataFrame, fleet: str, seed: int = rec.DEFAULT_SEED,
                             out: str | None = None) -> DataFrame:
    """Canonical trips of raw records written as CSV with a header, rejects quarantined with
    their reason; returns the trips read back."""
    use_utc(spark)
    out = out or work_dir(spark, f"normalize_{fleet}")
    sinks.write_csv(rec.normalize_records(records, fleet, seed).select(*rec.NORMALIZED_COLUMNS), f"{out}/trips")
    sinks.write_jsonl(rec.rejected_records(records, fleet), f"{out}/quarantine")
    return sinks.read_csv(spark, f"{out}/trips", NORMALIZED_SCHEMA)


def normalize_green_records(spark: SparkSession, folder: str, seed: int = rec.DEFAULT_SEED) -> DataFrame:
    """Raw green CSV records normalized to canonical trips (see :func:`normalize_fleet_records`)."""
    return normalize_fleet_records(spark, folder, "green", seed)


def normalize_yellow_records(spark: SparkSession, folder: str, seed: int = rec.DEFAULT_SEED) -> DataFrame:
    """Raw yellow CSV records normalized to canonical trips (see :func:`normalize_fleet_records`)."""
    return normalize_fleet_records(spark, folder, "yellow", seed)


def passenger_id_assignment(spark: SparkSession, folder: str, seed: int = rec.DEFAULT_SEED) -> DataFrame:
    """A repeatable seeded passenger id for every raw line but headers and blank lines."""
    use_utc(spark)
    return union_all(*[rec.assign_passenger_ids(read_table(spark, folder, f"{fleet}_records"), fleet, seed)
                       for fleet in ("green", "yellow")])


def raw_record_rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines set aside by normalization, per fleet and first failing reason."""
    use_utc(spark)
    return union_all(*[rec.record_rejects_by_reason(read_table(spark, folder, f"{fleet}_records"), fleet)
                       for fleet in ("green", "yellow")])


# ---- edges --------------------------------------------------------------------------------

def edge_csv_to_jsonl(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Text edges -> typed edges as JSON lines; rows that are not integer pairs are quarantined
    with their original text. Returns the edges read back."""
    out = out or work_dir(spark, "edge_csv_to_jsonl")
    text = read_table(spark, folder, "friend_edges_text")
    sinks.write_jsonl(edge_ops.accepted_text_edges(text), f"{out}/edges")
    sinks.write_jsonl(edge_ops.rejected_text_edges(text), f"{out}/quarantine")
    return sinks.read_jsonl(spark, f"{out}/edges", EDGE)


# ---- JSON array files ---------------------------------------------------------------------

def json_array_trip_scan(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Trip rows of every valid JSON array file; invalid files are reported below ``out``."""
    out = out or work_dir(spark, "json_array_scan")
    files = read_table(spark, folder, "trip_json_arrays")
    sinks.write_jsonl(json_arrays.invalid_files(files), f"{out}/invalid_files")
    return json_arrays.scan_json_array_files(files)


def running_offsets(counts: DataFrame, key: str, size: str) -> DataFrame:
    """``counts`` with ``offset``: the sum of ``size`` over all rows with a smaller ``key``.

    A distributed prefix sum: rows are range-partitioned by key and the
    assignment is checkpointed; each range partition's total is a single row,
    so only the tiny table of partition totals is summed in key order, and
    every partition then adds its own running total locally.
    """
    ranged = counts.repartitionByRange(key).withColumn("_part", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("_part").agg(F.sum(size).alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy("_part").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(bases), "_part")
            .withColumn("offset", (F.col("_base") + F.coalesce(F.sum(size).over(within), F.lit(0))).cast("bigint"))
            .drop("_part", "_base"))


def split_json_arrays(files: DataFrame, chunk_size: int) -> DataFrame:
    """All records of the valid files numbered in (file_name, position) order and cut into chunks."""
    parsed = json_arrays.parsed_files(files).where("valid")
    counts = parsed.select("file_name", F.size("elements").cast("bigint").alias("n"))
    offsets = running_offsets(counts, "file_name", "n").select("file_name", "offset")
    records = json_arrays.trip_records(parsed).join(offsets, "file_name")
    ordinal = (F.col("offset") + F.col("position")).cast("bigint")
    return records.select(F.floor(ordinal / F.lit(chunk_size)).cast("bigint").alias("chunk"),
                          ordinal.alias("ordinal"), *RAW_TRIP.fieldNames())


def write_chunks(chunks: DataFrame, path: str, chunk_size: int, records: int | None = None) -> None:
    """One JSON array file per chunk, in ordinal order, in folders ``chunk=0, 1, ...``.

    A chunk may hold more than one task can put in order, so it is written in pieces, which are then joined to its file.
    ``records`` is the number of all records; if it is not given, they are read once more for it.
    """
    final = chunks.agg(F.max("ordinal")).first()[0] if records is None else records - 1
    text = F.to_json(F.struct(*[F.col(c) for c in chunks.columns if c not in ("chunk", "ordinal")]), {"ignoreNullFields": "false"})
    first = F.col("ordinal") % chunk_size == 0
    last = (F.col("ordinal") % chunk_size == chunk_size - 1) | (F.col("ordinal") == F.lit(final))
    line = F.concat(F.when(first, "[").otherwise(""), text, F.when(last, "]").otherwise(","))
    pieces = work_dir(chunks.sparkSession, "chunk_pieces")
    (chunks.select("chunk", F.floor(F.col("ordinal") / PIECE_SIZE).alias("piece"), "ordinal", line.alias("value"))
     .repartition("chunk", "piece").sortWithinPartitions("chunk", "piece", "ordinal").select("chunk", "piece", "value")
     .write.partitionBy("chunk", "piece").text(pieces))
    chunks.select("chunk", F.lit("").alias("value")).limit(0).write.mode("overwrite").partitionBy("chunk").text(path)
    sinks.join_pieces(chunks.sparkSession, pieces, path)


def trip_json_array_split(spark: SparkSession, folder: str, chunk_size: int = DEFAULT_CHUNK_SIZE,
                          out: str | None = None) -> DataFrame:
    """Cut the records of all valid JSON array files, in order, into numbered chunk files.

    Invalid files are quarantined by name. Returns the numbered records.
    """
    out = out or work_dir(spark, "json_array_split")
    files = read_table(spark, folder, "trip_json_arrays")
    sinks.write_jsonl(json_arrays.invalid_files(files), f"{out}/quarantine")
    chunks = split_json_arrays(files, chunk_size).checkpoint()
    write_chunks(chunks, f"{out}/chunks", chunk_size)
    return chunks


ARCHIVE_RECORD = T.StructType([T.StructField("src_file", T.StringType()), T.StructField("src_line", T.LongType()),
                               *(T.StructField(c, T.StringType()) for c in rec.ALL_COLUMNS)])


def split_record_archive(spark: SparkSession, path: str, chunk_size: int = DEFAULT_CHUNK_SIZE, out: str | None = None) -> DataFrame:
    """Cut an archive of raw trip records, one JSON array in one file of any size, into numbered chunk files.

    Returns the records with their chunk and position.
    """
    out = out or work_dir(spark, "archive_split")
    counted = Observation()
    records = json_archive.load_archive(spark, path, ARCHIVE_RECORD, f"{out}/records", counted)
    chunks = records.select(F.floor(F.col("position") / chunk_size).cast("bigint").alias("chunk"), "position", *ARCHIVE_RECORD.fieldNames())
    write_chunks(chunks.withColumnRenamed("position", "ordinal"), f"{out}/chunks", chunk_size, counted.get["records"])
    return chunks


# ---- trip exports -------------------------------------------------------------------------

def _export_input(spark: SparkSession, folder: str) -> DataFrame:
    """Both fleets' typed trips with ``fleet``, in canonical column order."""
    use_utc(spark)
    return fleet_trips(spark, folder).select("fleet", *TRIP_FIELDS)


def trips_csv_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Both fleets' trips written as CSV with a header (overwriting ``out``) and read back."""
    path = out or work_dir(spark, "trips_csv")
    sinks.write_csv(_export_input(spark, folder), path)
    return sinks.read_csv(spark, path, EXPORT_SCHEMA)


def trips_jsonl_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Both fleets' trips written as JSON lines keeping null fields (overwriting ``out``) and read back."""
    path = out or work_dir(spark, "trips_jsonl")
    sinks.write_jsonl(_export_input(spark, folder), path)
    return sinks.read_jsonl(spark, path, EXPORT_SCHEMA)


def trips_json_array_export(spark: SparkSession, folder: str, max_records: int = DEFAULT_ARRAY_FILE_SIZE,
                            out: str | None = None) -> DataFrame:
    """Both fleets' trips written as files of one JSON array of at most ``max_records`` objects, read back."""
    path = out or work_dir(spark, "trips_json_arrays")
    sinks.write_json_arrays(_export_input(spark, folder), path, max_records)
    return sinks.read_json_arrays(spark, path, EXPORT_SCHEMA)


# ---- typed catalog tables -----------------------------------------------------------------

TRIPS_TABLE_DDL = """
CREATE TABLE IF NOT EXISTS {name} (
  fleet STRING, pickup_time TIMESTAMP, dropoff_time TIMESTAMP, pickup_location STRING,
  pickup_lon DOUBLE, pickup_lat DOUBLE, dropoff_location STRING, dropoff_lon DOUBLE, dropoff_lat DOUBLE,
  passenger_count INT, trip_distance DOUBLE, fare DECIMAL(12,2), extra DECIMAL(12,2), mta_tax DECIMAL(12,2),
  tip_amount DECIMAL(12,2), tolls_amount DECIMAL(12,2), improvement_fee DECIMAL(12,2),
  total_amount DECIMAL(12,2), passenger_id BIGINT)
USING parquet LOCATION '{location}'"""

# The edge table is bucketed (and sorted) by self_id: joins of spend to the graph on
# passenger_id = self_id then read the graph without shuffling it.
EDGES_TABLE_DDL = """
CREATE TABLE IF NOT EXISTS {name} (self_id BIGINT, friend_id BIGINT)
USING parquet CLUSTERED BY (self_id) SORTED BY (self_id) INTO {buckets} BUCKETS LOCATION '{location}'"""
EDGE_BUCKETS = 64


def conform_trips(trips: DataFrame) -> DataFrame:
    """Typed trips with fleet: parsed times, amounts in cents, other columns as declared."""
    return trips.select(
        "fleet",
        parse_trip_time(F.col("pickup_time")).alias("pickup_time"),
        parse_trip_time(F.col("dropoff_time")).alias("dropoff_time"),
        "pickup_location", "pickup_lon", "pickup_lat", "dropoff_location", "dropoff_lon", "dropoff_lat",
        F.col("passenger_count").try_cast("int").alias("passenger_count"),
        F.col("trip_distance").cast("double"),
        *[to_cents(F.col(a)).alias(a) for a in AMOUNT_FIELDS],
        F.col("passenger_id").cast("bigint"),
    )


def create_typed_tables(spark: SparkSession, location: str, database: str = "default",
                        trips_table: str = "trips", edges_table: str = "friend_edges",
                        edge_buckets: int = EDGE_BUCKETS) -> tuple[str, str]:
    """Create the typed catalog tables (if missing) with data below ``location``."""
    trips_name, edges_name = f"{database}.{trips_table}", f"{database}.{edges_table}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}/{database}.db'")
    spark.sql(TRIPS_TABLE_DDL.format(name=trips_name, location=f"{location}/{trips_table}"))
    spark.sql(EDGES_TABLE_DDL.format(name=edges_name, location=f"{location}/{edges_table}", buckets=edge_buckets))
    return trips_name, edges_name


def typed_trip_tables_load(spark: SparkSession, folder: str, location: str | None = None,
                           database: str = "default") -> DataFrame:
    """Create and (re)load the typed trips and friend_edges tables; a rerun replaces their contents.

    Returns the trips table.
    """
    use_utc(spark)
    location = location or work_dir(spark, "typed_tables")
    trips_name, edges_name = create_typed_tables(spark, location, database)
    conform_trips(fleet_trips(spark, folder)).write.insertInto(trips_name, overwrite=True)
    edges = edge_ops.edge_union(read_table(spark, folder, "friend_edges"), read_table(spark, folder, "friend_edges_text"))
    # dealt out as the table's buckets are, so each bucket is one file
    edges.repartition(EDGE_BUCKETS, "self_id").write.insertInto(edges_name, overwrite=True)
    return spark.table(trips_name)


# ---- the whole flow -----------------------------------------------------------------------

def raw_records_to_serving(spark: SparkSession, folder: str, seed: int = rec.DEFAULT_SEED,
                           out: str | None = None) -> DataFrame:
    """Raw green and yellow records -> canonical trips with passenger ids -> network spend with
    both edge sources -> both serving layouts. Returns the by-date serving table.
    """
    use_utc(spark)
    out = out or work_dir(spark, "raw_to_serving")
    trips = union_all(*[
        rec.normalize_records(read_table(spark, folder, f"{fleet}_records"), fleet, seed)
        .select(F.lit(fleet).alias("fleet"), "dropoff_time", "dropoff_lat", "dropoff_lon", "total_amount",
                "passenger_id")
        for fleet in ("green", "yellow")])
    network = net.network_spend(net.daily_passenger_spend(trip_ops.valid_trips(trips)),
                                spend.load_edges(spark, folder))
    by_date, _ = spend.publish_network_spend(network, out, spend.delivered_days(trips))
    return serving.read_spend_by_date(spark, by_date)


def network_spend_from_catalog(spark: SparkSession, folder: str, location: str | None = None,
                               database: str = "tripgraph_catalog") -> DataFrame:
    """Network spend computed from the typed catalog tables, loaded first from ``folder``.

    The typed trips are already parsed and in cents; the edge table is bucketed
    by ``self_id``, so the join of daily spend to the graph shuffles only the
    daily spend, never the graph. Equals network spend over the stored tables.
    """
    typed_trip_tables_load(spark, folder, location=location, database=database)
    trips = spark.table(f"{database}.trips")
    edges = spark.table(f"{database}.friend_edges")
    daily = net.daily_passenger_spend(trip_ops.valid_trips(trips))
    expanded = net.expand_spend_to_edges(daily, edges, split_hot=False)
    return net.network_spend_from_pairs(net.friend_pairs(expanded, daily, edges))
