"""Shared fixtures: one local Spark session, the test tables, and DuckDB views over them.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) and the small
``odd`` copy with nulls and repeated keys comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from tripgraph.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_folder(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tripgraph-tests-")
    session = build_session("tripgraph-tests", master="local[4]", shuffle_partitions=8,
                            **{"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "4g",
                               "spark.sql.warehouse.dir": f"{checkpoints}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in sorted(os.listdir(folder)):
        if file.endswith(".parquet"):
            con.execute(f"CREATE VIEW {file[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, file)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize() if v == v else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def normalize_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False) -> int:
    """The Spark result and the DuckDB result are the same bag of rows (same column names)."""
    rel = con.sql(sql)
    expected_cols = rel.columns
    expected = rel.fetchall()
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    actual = [tuple(r) for r in spark_df.collect()]
    if ordered:
        assert [tuple(map(_norm, r)) for r in actual] == [tuple(map(_norm, r)) for r in expected]
    a, e = normalize_rows(actual), normalize_rows(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(f"{len(actual)} vs {len(expected)} rows; missing {missing}; extra {extra}")
    return len(actual)
