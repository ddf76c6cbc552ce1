"""Raw positional CSV trip records -> canonical typed trips.

Green and yellow files use different positional layouts for the same 15 used
fields. Line 1 of every file is its header and some lines are blank; both are
skipped. A line delivered twice (same file and line number) counts once. A
line whose used fields do not all parse is set aside with its first failing
reason. Trips carry no passenger, so each line gets a repeatable id drawn from
a seeded hash of its used fields: equal lines get equal ids, the same seed
gives the same ids on every run and partitioning, another seed other ids.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgraph.functions.location import format_location
from tripgraph.functions.money import to_cents
from tripgraph.functions.numbers import parse_bigint_text, parse_double_text
from tripgraph.functions.times import parse_trip_time
from tripgraph.schemas import AMOUNT_FIELDS

# Size of the passenger population ids are drawn from (ids 1..N).
PASSENGER_POPULATION = 63698
DEFAULT_SEED = 0

# Canonical field <- raw column of each layout (positions 0-based: vendor is 0).
# green:  pickup 1, dropoff 2, pickup_lon 5, pickup_lat 6, dropoff_lon 7, dropoff_lat 8,
#         passenger_count 9, trip_distance 10, fare 11, extra 12, mta_tax 13, tip 14,
#         tolls 15, improvement_fee 17, total 18
# yellow: pickup 1, dropoff 2, passenger_count 3, trip_distance 4, pickup_lon 5, pickup_lat 6,
#         dropoff_lon 9, dropoff_lat 10, fare 12, extra 13, mta_tax 14, tip 15, tolls 16,
#         improvement_fee 17, total 18
USED_FIELDS = {
    "pickup_time": "pickup_at",
    "dropoff_time": "dropoff_at",
    "pickup_lon": "pickup_lon",
    "pickup_lat": "pickup_lat",
    "dropoff_lon": "dropoff_lon",
    "dropoff_lat": "dropoff_lat",
    "passenger_count": "passenger_count",
    "trip_distance": "trip_distance",
    "fare": "fare",
    "extra": "extra",
    "mta_tax": "mta_tax",
    "tip_amount": "tip_amount",
    "tolls_amount": "tolls_amount",
    "improvement_fee": "improvement_fee",
    "total_amount": "total_amount",
}
# Raw column names of each layout, in file position order.
GREEN_LAYOUT = ["vendor", "pickup_at", "dropoff_at", "store_flag", "rate_code", "pickup_lon", "pickup_lat",
                "dropoff_lon", "dropoff_lat", "passenger_count", "trip_distance", "fare", "extra", "mta_tax",
                "tip_amount", "tolls_amount", "ehail_fee", "improvement_fee", "total_amount", "payment_type",
                "trip_type"]
YELLOW_LAYOUT = ["vendor", "pickup_at", "dropoff_at", "passenger_count", "trip_distance", "pickup_lon",
                 "pickup_lat", "rate_code", "store_flag", "dropoff_lon", "dropoff_lat", "payment_type", "fare",
                 "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_fee", "total_amount", "trailing"]
LAYOUTS = {"green": GREEN_LAYOUT, "yellow": YELLOW_LAYOUT}

NUMBER_FIELDS = [f for f in USED_FIELDS if f not in ("pickup_time", "dropoff_time")]
# Every column of either layout, and those that hold numbers.
ALL_COLUMNS = [*GREEN_LAYOUT, "trailing"]
NUMBER_COLUMNS = [USED_FIELDS[f] for f in NUMBER_FIELDS]
REJECT_REASONS = ("header", "blank", "bad_time", "bad_number")

NORMALIZED_COLUMNS = [
    "src_file", "src_line", "pickup_time", "dropoff_time", "pickup_location", "pickup_lon", "pickup_lat",
    "dropoff_location", "dropoff_lon", "dropoff_lat", "passenger_count", "trip_distance", *AMOUNT_FIELDS,
    "passenger_id",
]


def distinct_lines(records: DataFrame) -> DataFrame:
    """One row per (src_file, src_line); redelivered copies are identical."""
    return records.dropDuplicates(["src_file", "src_line"])


def _blank(layout: list[str]) -> Column:
    """Every field of the line is null or empty."""
    return reduce(and_, [F.coalesce(F.col(c) == "", F.lit(True)) for c in layout])


def trip_lines(records: DataFrame, fleet: str) -> DataFrame:
    """Distinct lines but headers and blank ones."""
    return distinct_lines(records).where((F.col("src_line") != 1) & ~_blank(LAYOUTS[fleet]))


def passenger_id_column(fleet: str, seed: int = DEFAULT_SEED, population: int = PASSENGER_POPULATION) -> Column:
    """Seeded hash of a line's used fields, mapped to 1..population."""
    used = [F.col(raw) for raw in USED_FIELDS.values()]
    return (F.pmod(F.xxhash64(F.lit(seed), F.lit(fleet), *used), F.lit(population)) + 1).cast("bigint")


def checked_records(records: DataFrame, fleet: str) -> DataFrame:
    """Distinct lines with parsed used fields and their reject reason (null if the line is a trip)."""
    layout = LAYOUTS[fleet]
    lines = distinct_lines(records)
    parsed = lines.withColumns({
        "_pickup_ts": parse_trip_time(F.col("pickup_at")),
        "_dropoff_ts": parse_trip_time(F.col("dropoff_at")),
        **{f"_n_{f}": parse_double_text(F.col(USED_FIELDS[f])) for f in NUMBER_FIELDS},
    })
    any_bad_number = F.lit(False)
    for f in NUMBER_FIELDS:
        any_bad_number = any_bad_number | F.col(f"_n_{f}").isNull()
    reason = (F.when(F.col("src_line") == 1, "header")
              .when(_blank(layout), "blank")
              .when(F.col("_pickup_ts").isNull() | F.col("_dropoff_ts").isNull(), "bad_time")
              .when(any_bad_number, "bad_number"))
    return parsed.withColumn("reject_reason", reason)


def normalize_records(records: DataFrame, fleet: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Canonical typed trips of the lines that parse, keyed by (src_file, src_line)."""
    checked = checked_records(records, fleet).where(F.col("reject_reason").isNull())
    n = {f: F.col(f"_n_{f}") for f in NUMBER_FIELDS}
    return checked.select(
        "src_file", "src_line",
        F.col("_pickup_ts").alias("pickup_time"),
        F.col("_dropoff_ts").alias("dropoff_time"),
        format_location(n["pickup_lat"], n["pickup_lon"]).alias("pickup_location"),
        n["pickup_lon"].alias("pickup_lon"), n["pickup_lat"].alias("pickup_lat"),
        format_location(n["dropoff_lat"], n["dropoff_lon"]).alias("dropoff_location"),
        n["dropoff_lon"].alias("dropoff_lon"), n["dropoff_lat"].alias("dropoff_lat"),
        n["passenger_count"].try_cast("int").alias("passenger_count"),
        n["trip_distance"].alias("trip_distance"),
        *[to_cents(n[a]).alias(a) for a in AMOUNT_FIELDS],
        passenger_id_column(fleet, seed).alias("passenger_id"),
    )


def rejected_records(records: DataFrame, fleet: str) -> DataFrame:
    """The quarantine: lines set aside, with their reason and original fields."""
    layout = LAYOUTS[fleet]
    return (checked_records(records, fleet).where(F.col("reject_reason").isNotNull())
            .select(F.lit(fleet).alias("fleet"), F.col("reject_reason").alias("reason"), "src_file", "src_line", *layout))


def record_rejects_by_reason(records: DataFrame, fleet: str) -> DataFrame:
    return (checked_records(records, fleet).where(F.col("reject_reason").isNotNull())
            .groupBy(F.lit(fleet).alias("fleet"), F.col("reject_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("lines")))


def assign_passenger_ids(records: DataFrame, fleet: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """(fleet, src_file, src_line, passenger_id) for every line but headers and blank lines."""
    return trip_lines(records, fleet).select(F.lit(fleet).alias("fleet"), "src_file", "src_line",
                                             passenger_id_column(fleet, seed).alias("passenger_id"))


def typed_lines(records: DataFrame, fleet: str) -> DataFrame:
    """(typed, original, converts) of every line but headers and blank ones.

    ``typed`` has ALL_COLUMNS, numbers converted and null where the fleet lacks a
    column; ``original`` has the line's text; ``converts`` tells whether all numbers did.
    """
    layout = LAYOUTS[fleet]
    numbers = {c: (parse_bigint_text if c == "passenger_count" else parse_double_text)(F.col(c)) for c in NUMBER_COLUMNS}
    texts = {c: F.col(c) if c in layout else F.lit(None).cast("string") for c in ALL_COLUMNS}
    source = [F.lit(fleet).alias("fleet"), F.col("src_file"), F.col("src_line")]
    return trip_lines(records, fleet).select(
        F.struct(*source, *[column.alias(c) for c, column in {**texts, **numbers}.items()]).alias("typed"),
        F.struct(*source, *map(F.col, layout)).alias("original"),
        reduce(and_, [number.isNotNull() for number in numbers.values()]).alias("converts"))
