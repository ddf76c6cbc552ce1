"""Files that each hold one JSON array of trip objects.

Each file is one row ``(file_name, body)``. The body is parsed once, as a field
of an object with another field behind it, so that text after the array makes
the file invalid; each element becomes a VARIANT of its own, so the size limit
of that type holds for one record, not for the file. A file is valid when it is
one JSON array whose elements are all objects. Elements become rows with their 0-based position; each trip field is
taken only when it has the right kind (numbers for coordinates, distance and
amounts, integers for passenger_count and passenger_id, text for times and
locations), otherwise null. Unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.functions.messages import typed_field
from tripgraph.schemas import RAW_TRIP


def parsed_files(files: DataFrame) -> DataFrame:
    """Files with their element array (``elements``) and a ``valid`` flag."""
    framed = F.from_json(F.concat(F.lit('{"elements":'), F.col("body"), F.lit(',"end":1}')), "elements array<variant>, end int")
    elements = framed["elements"]
    complete = F.coalesce(framed["end"] == 1, F.lit(False))
    all_objects = F.forall(elements, lambda e: F.coalesce(F.schema_of_variant(e).startswith("OBJECT<"), F.lit(False)))
    return files.select("file_name", elements.alias("elements"),
                        (~complete).alias("_unparsed"),
                        F.coalesce(complete & elements.isNotNull() & all_objects, F.lit(False)).alias("valid"))


def invalid_files(files: DataFrame) -> DataFrame:
    """(file_name, reason) of files that are not one JSON array of objects."""
    p = parsed_files(files)
    return p.where(~F.col("valid")).select(
        "file_name", F.when(F.col("_unparsed"), "not_json").otherwise("not_array_of_objects").alias("reason"))


def trip_records(parsed: DataFrame) -> DataFrame:
    """(file_name, position, 18 trip fields) for every element of every valid file."""
    exploded = parsed.where("valid").select("file_name", F.posexplode("elements").alias("position", "e"))
    return exploded.select("file_name", F.col("position").cast("bigint"),
                           *[typed_field(F.col("e"), f).alias(f.name) for f in RAW_TRIP.fields])


def scan_json_array_files(files: DataFrame) -> DataFrame:
    return trip_records(parsed_files(files))
