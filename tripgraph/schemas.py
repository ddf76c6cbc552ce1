"""Declared schemas of the trip, edge and message data."""

from pyspark.sql import types as T

# The 18 trip fields in canonical order, as stored in the typed trip tables.
TRIP_FIELDS = [
    "pickup_time", "dropoff_time", "pickup_location", "pickup_lon", "pickup_lat",
    "dropoff_location", "dropoff_lon", "dropoff_lat", "passenger_count", "trip_distance",
    "fare", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_fee",
    "total_amount", "passenger_id",
]

AMOUNT_FIELDS = ["fare", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_fee", "total_amount"]
COORDINATE_FIELDS = ["pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat"]

# Trips as loaded from JSON lines: times and locations are text.
RAW_TRIP = T.StructType([
    T.StructField("pickup_time", T.StringType()),
    T.StructField("dropoff_time", T.StringType()),
    T.StructField("pickup_location", T.StringType()),
    T.StructField("pickup_lon", T.DoubleType()),
    T.StructField("pickup_lat", T.DoubleType()),
    T.StructField("dropoff_location", T.StringType()),
    T.StructField("dropoff_lon", T.DoubleType()),
    T.StructField("dropoff_lat", T.DoubleType()),
    T.StructField("passenger_count", T.LongType()),
    T.StructField("trip_distance", T.DoubleType()),
    *[T.StructField(a, T.DoubleType()) for a in AMOUNT_FIELDS],
    T.StructField("passenger_id", T.LongType()),
])

# Canonical typed trips: parsed times, amounts in cents.
TRIP = T.StructType([
    T.StructField("pickup_time", T.TimestampType()),
    T.StructField("dropoff_time", T.TimestampType()),
    T.StructField("pickup_location", T.StringType()),
    T.StructField("pickup_lon", T.DoubleType()),
    T.StructField("pickup_lat", T.DoubleType()),
    T.StructField("dropoff_location", T.StringType()),
    T.StructField("dropoff_lon", T.DoubleType()),
    T.StructField("dropoff_lat", T.DoubleType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    *[T.StructField(a, T.DecimalType(12, 2)) for a in AMOUNT_FIELDS],
    T.StructField("passenger_id", T.LongType()),
])

EDGE = T.StructType([
    T.StructField("self_id", T.LongType(), False),
    T.StructField("friend_id", T.LongType(), False),
])

# A drop-off message as sent by a trip source.
MESSAGE = T.StructType([
    T.StructField("dropoff_time", T.StringType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("dropoff_lon", T.DoubleType()),
    T.StructField("dropoff_lat", T.DoubleType()),
    T.StructField("passenger_id", T.LongType()),
    T.StructField("geo_hash", T.StringType()),
])

# One row of the message log: where it was read from, and its key and value.
LOG_RECORD = T.StructType([
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])
