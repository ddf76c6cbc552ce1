"""Casting text columns by name, with a choice of what a bad value does.

* ``on_error="fail"``: the job stops on the first value that does not convert
  (ANSI ``cast``), for loads that must be clean.
* ``on_error="null"``: a bad value becomes null (``try_cast``).
* ``on_error="flag"``: as ``null``, plus an ``_bad_columns`` array naming the
  columns whose non-null text did not convert, so rows can be set aside.

Columns not named keep their type. Text is stripped of surrounding white space first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.functions.numbers import stripped

BAD_COLUMNS = "_bad_columns"


def coerce_columns(df: DataFrame, types: dict[str, str], on_error: str = "fail") -> DataFrame:
    if on_error not in ("fail", "null", "flag"):
        raise ValueError(f"on_error must be fail, null or flag, got {on_error!r}")
    converted = {}
    for name, type_name in types.items():
        text = stripped(F.col(name).cast("string"))
        converted[name] = text.cast(type_name) if on_error == "fail" else text.try_cast(type_name)
    if on_error != "flag":
        return df.withColumns(converted)
    bad = F.array_compact(F.array(*[
        F.when(F.col(name).isNotNull() & converted[name].isNull(), F.lit(name)) for name in types]))
    return df.withColumns({**converted, BAD_COLUMNS: bad})
