"""``"lat, lon"`` location text.

Trip records carry each location twice: as two double columns and as text. The
text is built at full precision (Spark prints the shortest decimal that reads
back to the same double) and is null when either coordinate is null, never a
text with a gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripgraph.functions.numbers import DECIMAL_TEXT, stripped


def decimal_text(x: Column) -> Column:
    """Plain decimal text of a double that reads back to the same double.

    Spark prints the shortest round-tripping digits, but in exponent form below
    1e-3 and from 1e7 on; those values are written through a wide decimal with
    trailing zeros removed instead.
    """
    plain = (F.abs(x) >= 1e-3) & (F.abs(x) < 1e7) | (x == 0) | F.isnan(x)
    wide = F.regexp_replace(F.regexp_replace(x.try_cast("decimal(38,30)").cast("string"), r"0+$", ""), r"\.$", ".0")
    return F.when(plain, x.cast("string")).otherwise(F.coalesce(wide, x.cast("string")))


def format_location(lat: Column, lon: Column) -> Column:
    # concat is null if any part is null, unlike concat_ws, which would skip it
    return F.concat(decimal_text(lat), F.lit(", "), decimal_text(lon))


def parse_location(text: Column) -> Column:
    """struct<lat double, lon double> of a location text; both null unless the
    text splits on commas into exactly two trimmed decimal numbers."""
    parts = F.split(text, ",", -1)
    a = stripped(F.get(parts, 0))
    b = stripped(F.get(parts, 1))
    ok = (F.size(parts) == 2) & a.rlike(DECIMAL_TEXT) & b.rlike(DECIMAL_TEXT)
    return F.struct(
        F.when(ok, a.try_cast("double")).alias("lat"),
        F.when(ok, b.try_cast("double")).alias("lon"),
    )
