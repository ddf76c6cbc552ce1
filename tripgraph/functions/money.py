"""Money columns.

Amounts arrive as binary doubles that can carry sub-cent noise
(``10.799999999999999``). They are rounded once, on ingest, to cents (half away
from zero) as ``decimal(12,2)``; sums are then exact and independent of the
order in which Spark adds partial results.
"""

from pyspark.sql import Column

CENTS = "decimal(12,2)"
TOTALS = "decimal(38,2)"


def to_cents(amount: Column) -> Column:
    """Round a double amount to cents; values that cannot be cents become null."""
    return amount.try_cast(CENTS)


def as_total(amount: Column) -> Column:
    """Widen a sum of cents to the reporting type."""
    return amount.cast(TOTALS)
