"""Trip time text -> timestamp.

Trip files carry wall-clock times without a zone, mostly ``yyyy-MM-dd HH:mm:ss``
but also an unpadded two-digit-year layout such as ``25-3-7 9:5``. Anything that
fits neither layout (``0000-00-00 00:00:00``, empty text, null) becomes null.
Times are read in the session time zone, which the jobs pin to UTC so that a
day is a wall-clock day.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted trip time layouts, in the order they are tried. One or two
# digits are accepted for month, day, hour, minute and second; ``yy`` is 20yy.
TRIP_TIME_LAYOUTS = ("yyyy-M-d H:m[:s]", "yy-M-d H:m[:s]")

# Layout of times inside drop-off messages and of exported message text.
MESSAGE_TIME_LAYOUT = "yyyy-MM-dd HH:mm:ss"


def parse_trip_time(text: Column) -> Column:
    """Timestamp of a trip time text in either accepted layout, else null."""
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(p)) for p in TRIP_TIME_LAYOUTS])


def parse_message_time(text: Column) -> Column:
    """Timestamp of a ``yyyy-MM-dd HH:mm:ss`` message time, else null."""
    return F.try_to_timestamp(text, F.lit(MESSAGE_TIME_LAYOUT))


def format_message_time(ts: Column) -> Column:
    return F.date_format(ts, MESSAGE_TIME_LAYOUT)
