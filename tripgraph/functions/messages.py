"""Drop-off message decoding with JSON kind checks, natively (no UDF).

A message value is JSON text. It *decodes* when it is one complete JSON object;
each field is then taken only when it has the right kind: numbers for the fare
and coordinates, a JSON integer for ``passenger_id`` (quoted digits do not
count), text for ``dropoff_time`` and ``geo_hash``. Anything else gives null.
Unknown fields are ignored.

The text is parsed once into a ``VARIANT`` (``try_parse_json``); the kind of a
field is read with ``schema_of_variant`` and its value with ``try_variant_get``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgraph.functions import geohash
from tripgraph.functions.times import parse_message_time
from tripgraph.schemas import MESSAGE

# Variant kinds of JSON numbers; the integer kinds hold numbers written without fraction or exponent.
INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
FLOAT_KINDS = ("DOUBLE", "FLOAT")
END_MARK = "end of the message text"


def parse_value(text: Column) -> Column:
    """VARIANT of a JSON text; null for null or malformed text.

    The parser stops after the first value. The text is therefore parsed as the
    first element of an array that ends with a mark: only if nothing follows the
    text's own value, the mark comes second.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{END_MARK}"]')))
    return F.when(F.try_variant_get(whole, "$[1]", "string") == END_MARK, F.try_variant_get(whole, "$[0]", "variant"))


def kind(variant: Column, field: str | None = None) -> Column:
    """Kind of the value (or of one top-level field): ``OBJECT<...>``, ``STRING``, ``BIGINT``, ...

    Null when the field is absent.
    """
    value = variant if field is None else F.try_variant_get(variant, f"$.{field}", "variant")
    return F.schema_of_variant(value)


def is_object(variant: Column) -> Column:
    return F.coalesce(kind(variant).startswith("OBJECT<"), F.lit(False))


def _is_integer_kind(k: Column) -> Column:
    # a JSON number with a fraction or exponent (5.0, 1e3) is stored as DECIMAL or DOUBLE, never as
    # an integer kind, so only these kinds are JSON integers
    return k.isin(*INTEGER_KINDS)


def _is_number_kind(k: Column) -> Column:
    return k.isin(*INTEGER_KINDS, *FLOAT_KINDS) | k.startswith("DECIMAL(")


def integer_field(variant: Column, field: str) -> Column:
    return F.when(_is_integer_kind(kind(variant, field)), F.try_variant_get(variant, f"$.{field}", "bigint"))


def number_field(variant: Column, field: str) -> Column:
    return F.when(_is_number_kind(kind(variant, field)), F.try_variant_get(variant, f"$.{field}", "double"))


def text_field(variant: Column, field: str) -> Column:
    return F.when(kind(variant, field) == "STRING", F.try_variant_get(variant, f"$.{field}", "string"))


def typed_field(variant: Column, field: T.StructField) -> Column:
    """A declared field read from a parsed object, null unless its JSON kind fits the declared type:
    text for strings, a JSON integer for integer types, any JSON number for floating types."""
    if isinstance(field.dataType, T.StringType):
        return text_field(variant, field.name)
    if isinstance(field.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return integer_field(variant, field.name).cast(field.dataType)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return number_field(variant, field.name).cast(field.dataType)
    raise TypeError(f"no JSON kind rule for {field.dataType.simpleString()}")


def decode(value: Column) -> Column:
    """struct of a message text: see :func:`decode_parsed`.

    For DataFrames prefer :func:`with_decoded`, which parses each text once.
    """
    return decode_parsed(parse_value(value))


def decode_parsed(v: Column, decoded: Column | None = None, only: tuple[str, ...] | None = None) -> Column:
    """struct of a parsed message: decoded flag, typed fields, parsed time and usability.

    Fields: ``decoded``, ``dropoff_time_text``, ``dropoff_time``, ``fare``,
    ``dropoff_lon``, ``dropoff_lat``, ``passenger_id``, ``geo_hash``, ``usable``
    (decodes, has a JSON-integer passenger and a valid cell). ``decoded`` may be
    passed in when the caller has already computed :func:`is_object`. ``only``
    names the fields to keep; the others are not computed.
    """
    decoded = is_object(v) if decoded is None else decoded
    # the declared message schema: field names, and types that fix the JSON kind each field must have
    fields = {f.name: F.when(decoded, typed_field(v, f)) for f in MESSAGE.fields}
    columns = {
        "decoded": decoded,
        "dropoff_time_text": fields["dropoff_time"],
        "dropoff_time": parse_message_time(fields["dropoff_time"]),
        "fare": fields["fare"],
        "dropoff_lon": fields["dropoff_lon"],
        "dropoff_lat": fields["dropoff_lat"],
        "passenger_id": fields["passenger_id"],
        "geo_hash": fields["geo_hash"],
        "usable": decoded & fields["passenger_id"].isNotNull() & geohash.is_valid(fields["geo_hash"]),
    }
    return F.struct(*(c.alias(name) for name, c in columns.items() if only is None or name in only))


def reject_reason(value: Column, parsed: Column | None = None) -> Column:
    """First failing check of a message, or null if the live job can use it.

    ``parsed`` is the already parsed value, when the caller has it.
    """
    v = parse_value(value) if parsed is None else parsed
    return (F.when(value.isNull(), "empty")
            .when(~is_object(v), "malformed")
            .when(integer_field(v, "passenger_id").isNull(), "bad_passenger")
            .when(~geohash.is_valid(text_field(v, "geo_hash")), "bad_geo_hash"))


def with_decoded(df: DataFrame, value: str = "msg_value", out: str = "m", only: tuple[str, ...] | None = None) -> DataFrame:
    """Add struct column ``out`` decoding text column ``value``, with all fields or ``only`` some.

    The text is parsed once, in its own projection, and the struct is produced
    by a generator over it (``explode`` of a one-element array). Filters on the
    struct's fields therefore stay above the generator: pushed below it, they
    would inline the parse into the filter and parse every text once per field.
    For the same reason, fields that nobody reads are computed unless left out here.
    """
    parsed, is_obj = f"_{out}_parsed", f"_{out}_object"
    staged = df.withColumn(parsed, parse_value(F.col(value))).withColumn(is_obj, is_object(F.col(parsed)))
    struct = decode_parsed(F.col(parsed), F.col(is_obj), only)
    return staged.select(*df.columns, F.explode(F.array(struct)).alias(out))


def with_reject_reason(df: DataFrame, value: str = "msg_value", out: str = "reason") -> DataFrame:
    tmp = f"_{out}_parsed"
    return (df.withColumn(tmp, parse_value(F.col(value)))
            .withColumn(out, reject_reason(F.col(value), F.col(tmp))).drop(tmp))
