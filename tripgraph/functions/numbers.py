"""Strict parsing of numbers held as text (CSV fields, text edge files)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of decimal digits, after trimming white space.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# An optionally signed decimal number with optional fraction and exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
WHITE_SPACE = " \t\n\r\x0b\x0c"


def stripped(text: Column) -> Column:
    """The text without white space of any kind around it."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def parse_bigint_text(text: Column) -> Column:
    """bigint of an optionally signed integer text (white space trimmed), else null.

    ``' 7'``, ``'+7'`` and ``'7'`` give 7; ``'7.0'``, ``''`` and ``'unknown'`` give
    null, as does a value outside the bigint range.
    """
    t = stripped(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_double_text(text: Column) -> Column:
    """double of a plain decimal text (white space trimmed), else null.

    ``NaN``, ``Infinity``, ``N/A`` and empty text are rejected.
    """
    t = stripped(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
