"""Geohash cells as column expressions, against worked vectors and plain bisection."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tests import bisection
from tripgraph.functions import geohash

# Worked vectors: (lat, lon, 12-character cell, 6-character cell, center lat, center lon at precision 6).
VECTORS = [
    (42.6, -5.6, "ezs42e44yx96", "ezs42e", 42.60223388671875, -5.5975341796875),
    (57.64911, 10.40744, "u4pruydqqvj8", "u4pruy", 57.64801025390625, 10.4095458984375),
    (40.7128, -74.0059, "dr5regw91xcr", "dr5reg", 40.71258544921875, -74.0093994140625),
    (40.758, -73.9855, "dr5ru7v2scus", "dr5ru7", 40.75653076171875, -73.9874267578125),
    (0.0, 0.0, "7zzzzzzzzzzz", "7zzzzz", -0.00274658203125, -0.0054931640625),
]


def test_worked_vectors(spark):
    df = spark.createDataFrame([v[:2] for v in VECTORS] + [(90.0, 180.0), (-90.0, -180.0), (None, 1.0)],
                               "lat double, lon double")
    out = geohash.with_geohash(geohash.with_geohash(df, "lat", "lon", 12, "g12"), "lat", "lon", 6, "g6")
    out = geohash.with_cell_center(out, "g6", "clat", "clon", "elat", "elon").collect()
    for row, v in zip(out, VECTORS):
        assert (row.g12, row.g6, row.clat, row.clon) == v[2:]
        assert (row.elat, row.elon) == (0.00274658203125, 0.0054931640625)
    assert out[5].g12 == "z" * 12 and out[6].g12 == "0" * 12
    assert out[7].g12 is None and out[7].g6 is None


def _edge_points(rng: random.Random, n: int):
    pts = []
    for _ in range(n):
        p = rng.choice([1, 2, 5, 6, 7, 9, 12])
        n_lon, n_lat = geohash.axis_bits(p)
        if rng.random() < 0.6:
            lat = -90 + rng.randint(0, 1 << n_lat) * 180.0 / (1 << n_lat)
            lon = -180 + rng.randint(0, 1 << n_lon) * 360.0 / (1 << n_lon)
            if rng.random() < 0.5:
                lat = math.nextafter(lat, rng.choice([-math.inf, math.inf]))
                lon = math.nextafter(lon, rng.choice([-math.inf, math.inf]))
            lat, lon = max(-90.0, min(90.0, lat)), max(-180.0, min(180.0, lon))
        else:
            lat, lon = rng.uniform(-90, 90), rng.uniform(-180, 180)
        pts.append((lat, lon, p))
    return pts


def test_encode_matches_bisection_on_and_near_edges(spark):
    pts = _edge_points(random.Random(7), 3000)
    df = spark.createDataFrame(pts, "lat double, lon double, p int")
    for p in sorted({x[2] for x in pts}):
        rows = geohash.with_geohash(df.where(F.col("p") == p), "lat", "lon", p, "g").collect()
        bad = [(r.lat, r.lon, r.g) for r in rows if r.g != bisection.encode(r.lat, r.lon, p)]
        assert not bad, bad[:5]


def test_prefix_and_containment_laws(spark):
    pts = [(lat, lon) for lat, lon, _ in _edge_points(random.Random(11), 500)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    df = geohash.with_geohash(geohash.with_geohash(df, "lat", "lon", 9, "g9"), "lat", "lon", 4, "g4")
    df = geohash.with_cell_center(df, "g9", "clat", "clon", "elat", "elon")
    for r in df.collect():
        assert r.g9.startswith(r.g4)
        assert abs(r.lat - r.clat) <= r.elat and abs(r.lon - r.clon) <= r.elon


def test_decode_matches_bisection_and_rejects_invalid(spark):
    cells = ["dr5ru7", "d", "zzzzzzzzzzzz", "0", "7zzzzz", "u4pruydqqvj8", "DR5RU7", "dr5ruo", "dr5ru", "",
             "dr5ru7dr5ru7d", None, "dr a1"]
    df = spark.createDataFrame([(c,) for c in cells], "g string")
    rows = geohash.with_cell_center(df.withColumn("valid", geohash.is_valid(F.col("g"))), "g",
                                    "clat", "clon", "elat", "elon").collect()
    for r in rows:
        ok = r.g is not None and 1 <= len(r.g) <= 12 and all(c in bisection.ALPHABET for c in r.g)
        assert r.valid == ok
        if ok:
            assert (r.clat, r.clon, r.elat, r.elon) == bisection.decode(r.g)
        else:
            assert (r.clat, r.clon, r.elat, r.elon) == (None, None, None, None)


@pytest.mark.parametrize("precision", [0, 13])
def test_precision_is_checked(spark, precision):
    with pytest.raises(ValueError):
        geohash.encode(F.col("a"), F.col("b"), precision)
