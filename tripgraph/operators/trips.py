"""Trip validation and trip-level reports.

A trip is fit for spend analysis when its drop-off time parses, its drop-off
lies strictly inside the service box (38 < lat < 45, -78 < lon < -70) and its
total is positive and a sum of money (not NaN, not beyond the money type); nulls fail every check. Pickups are not checked. Refunds and
zero totals are dropped, not netted. Validation is a narrow projection and
filter right after the scan, so it runs inside the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgraph.functions import geohash
from tripgraph.functions.location import format_location, parse_location
from tripgraph.functions.money import TOTALS, to_cents
from tripgraph.functions.times import parse_trip_time
from tripgraph.schemas import TRIP_FIELDS

# The service box: strict bounds on the drop-off coordinates.
LAT_BOUNDS = (38.0, 45.0)
LON_BOUNDS = (-78.0, -70.0)

# Reasons a trip row is rejected, in the order they are checked.
REJECT_REASONS = ("bad_time", "no_coordinates", "out_of_bounds", "non_positive_amount", "bad_amount")
# Totals from here on do not fit the money type; NaN counts as larger than any number.
MAX_TOTAL = 1e10


def reject_reason(dropoff_time: Column, lat: Column, lon: Column, total: Column) -> Column:
    """The first failing validity check of a trip, or null for a valid trip."""
    inside = (lat > LAT_BOUNDS[0]) & (lat < LAT_BOUNDS[1]) & (lon > LON_BOUNDS[0]) & (lon < LON_BOUNDS[1])
    return (F.when(dropoff_time.isNull(), "bad_time")
            .when(lat.isNull() | lon.isNull(), "no_coordinates")
            .when(~inside, "out_of_bounds")
            .when(total.isNull() | (total <= 0), "non_positive_amount")
            .when(~(total < MAX_TOTAL - 0.005), "bad_amount"))


def is_valid_trip(dropoff_time: Column, lat: Column, lon: Column, total: Column) -> Column:
    """The validity rule as a plain conjunction (null fails): the numeric bounds come first and
    reach the Parquet scan as pushed filters; the time is parsed only for rows inside the box."""
    return ((lat > LAT_BOUNDS[0]) & (lat < LAT_BOUNDS[1]) & (lon > LON_BOUNDS[0]) & (lon < LON_BOUNDS[1])
            & (total > 0) & (total < MAX_TOTAL - 0.005) & dropoff_time.isNotNull())


def _dropoff_ts(trips: DataFrame) -> Column:
    typed = isinstance(trips.schema["dropoff_time"].dataType, T.TimestampType)
    return F.col("dropoff_time") if typed else parse_trip_time(F.col("dropoff_time"))


def checked_trips(trips: DataFrame) -> DataFrame:
    """Trips with the parsed drop-off time and their reject reason (null if valid)."""
    parsed = trips.withColumn("_dropoff_ts", _dropoff_ts(trips))
    return parsed.withColumn("reject_reason", reject_reason(
        F.col("_dropoff_ts"), F.col("dropoff_lat"), F.col("dropoff_lon"), F.col("total_amount")))


def valid_trips(trips: DataFrame) -> DataFrame:
    """Valid trips: fleet, dropoff_time, date, passenger_id, dropoff_lat, dropoff_lon, total_amount.

    ``trips`` is a trip bag with a ``fleet`` column (see
    :func:`tripgraph.sources.tables.fleet_trips`), its drop-off time either
    text or an already parsed timestamp. Duplicates are kept.
    """
    narrow = trips.select("fleet", "dropoff_time", "dropoff_lat", "dropoff_lon", "total_amount", "passenger_id")
    ts = _dropoff_ts(narrow)
    kept = narrow.where(is_valid_trip(ts, F.col("dropoff_lat"), F.col("dropoff_lon"), F.col("total_amount")))
    return kept.withColumn("_dropoff_ts", ts).select(
        "fleet",
        F.col("_dropoff_ts").alias("dropoff_time"),
        F.to_date("_dropoff_ts").alias("date"),
        "passenger_id", "dropoff_lat", "dropoff_lon",
        to_cents(F.col("total_amount")).alias("total_amount"),
    )


def trip_rejects_by_reason(trips: DataFrame) -> DataFrame:
    """Rows of each fleet failing validation, counted under their first failing check."""
    checked = checked_trips(trips.select("fleet", "dropoff_time", "dropoff_lat", "dropoff_lon", "total_amount"))
    return (checked.where(F.col("reject_reason").isNotNull())
            .groupBy("fleet", F.col("reject_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("rows")))


def spend_facts(valid: DataFrame, precision: int = 7) -> DataFrame:
    """Valid trips narrowed to drop-off time, drop-off cell, total and passenger."""
    with_cell = geohash.with_geohash(valid, "dropoff_lat", "dropoff_lon", precision, "dropoff_geohash")
    return with_cell.select("dropoff_time", "dropoff_geohash", "total_amount", "passenger_id")


def trip_time_parse(trips: DataFrame) -> DataFrame:
    """Both time texts of every trip row, parsed, with the drop-off date."""
    return trips.select(
        "fleet",
        F.col("pickup_time").alias("pickup_text"),
        F.col("dropoff_time").alias("dropoff_text"),
        parse_trip_time(F.col("pickup_time")).alias("pickup_time"),
        parse_trip_time(F.col("dropoff_time")).alias("dropoff_time"),
    ).withColumn("dropoff_date", F.to_date("dropoff_time"))


def fleet_daily_summary(valid: DataFrame) -> DataFrame:
    """Per fleet and drop-off day: valid trips, distinct passengers and spend."""
    return (valid.groupBy("fleet", "date")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.countDistinct("passenger_id").alias("passengers"),
                 F.sum("total_amount").cast(TOTALS).alias("spend")))


def daily_cell_spend(valid: DataFrame, precision: int = 7) -> DataFrame:
    """Per day and drop-off cell: spend, trips and distinct passengers."""
    cells = geohash.with_geohash(valid.select("date", "passenger_id", "total_amount", "dropoff_lat", "dropoff_lon"),
                                 "dropoff_lat", "dropoff_lon", precision, "dropoff_geohash")
    return (cells.groupBy("date", "dropoff_geohash")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.countDistinct("passenger_id").alias("passengers"),
                 F.sum("total_amount").cast(TOTALS).alias("spend")))


def duplicate_trip_report(trips: DataFrame) -> DataFrame:
    """Per fleet: rows, distinct rows, repeated rows and rows occurring more than once.

    Copies are rows equal in all 18 fields, nulls equal to nulls. One
    aggregation per distinct row (partially aggregated before its shuffle), then
    a tiny one per fleet.
    """
    groups = trips.groupBy("fleet", *TRIP_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    return (groups.groupBy("fleet")
            .agg(F.sum("copies").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.sum(F.when(F.col("copies") > 1, 1).otherwise(0)).cast("bigint").alias("repeated_groups"))
            .select("fleet", "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "repeated_groups"))


def location_texts(trips: DataFrame) -> DataFrame:
    """Pickup and drop-off ``"lat, lon"`` text built from the coordinate columns."""
    return trips.select(
        "fleet", "pickup_lat", "pickup_lon",
        format_location(F.col("pickup_lat"), F.col("pickup_lon")).alias("pickup_text"),
        "dropoff_lat", "dropoff_lon",
        format_location(F.col("dropoff_lat"), F.col("dropoff_lon")).alias("dropoff_text"),
    )


def location_text_parse(trips: DataFrame) -> DataFrame:
    """Location text parsed back to numbers and compared with the coordinate columns."""
    p = parse_location(F.col("pickup_location"))
    d = parse_location(F.col("dropoff_location"))
    staged = trips.select("fleet", "pickup_location", "pickup_lat", "pickup_lon", p.alias("_p"),
                          "dropoff_location", "dropoff_lat", "dropoff_lon", d.alias("_d"))

    def matches(parsed: str, lat: str, lon: str) -> Column:
        return F.coalesce((F.col(f"{parsed}.lat") == F.col(lat)) & (F.col(f"{parsed}.lon") == F.col(lon)),
                          F.lit(False))

    return staged.select(
        "fleet", "pickup_location",
        F.col("_p.lat").alias("pickup_lat_text"), F.col("_p.lon").alias("pickup_lon_text"),
        matches("_p", "pickup_lat", "pickup_lon").alias("pickup_matches"),
        "dropoff_location",
        F.col("_d.lat").alias("dropoff_lat_text"), F.col("_d.lon").alias("dropoff_lon_text"),
        matches("_d", "dropoff_lat", "dropoff_lon").alias("dropoff_matches"),
    )
