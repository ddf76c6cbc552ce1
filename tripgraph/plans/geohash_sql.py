"""Geohash cells in DuckDB SQL, by plain bisection in a recursive CTE.

An independent statement of the cell rule for the reference queries: each
step halves the current longitude or latitude range (longitude first) and
keeps the upper half when the value is strictly greater than the midpoint;
every 5 bits append one character of the alphabet. Decoding replays the bits
of each character and takes the middle of the final ranges.
"""

ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def encode_cte(name: str, points: str, precision: int) -> str:
    """CTE ``name(lat, lon, cell)`` for the distinct non-null (lat, lon) rows of relation ``points``."""
    steps = 5 * precision
    return f"""
{name}_steps AS (
  WITH RECURSIVE walk(lat, lon, k, lat_lo, lat_hi, lon_lo, lon_hi, code, cell) AS (
    SELECT lat, lon, 0, -90.0::DOUBLE, 90.0::DOUBLE, -180.0::DOUBLE, 180.0::DOUBLE, 0, ''
    FROM (SELECT DISTINCT lat, lon FROM {points} WHERE lat IS NOT NULL AND lon IS NOT NULL)
    UNION ALL
    SELECT lat, lon, k + 1,
      CASE WHEN k % 2 = 1 AND lat > (lat_lo + lat_hi) / 2 THEN (lat_lo + lat_hi) / 2 ELSE lat_lo END,
      CASE WHEN k % 2 = 1 AND NOT (lat > (lat_lo + lat_hi) / 2) THEN (lat_lo + lat_hi) / 2 ELSE lat_hi END,
      CASE WHEN k % 2 = 0 AND lon > (lon_lo + lon_hi) / 2 THEN (lon_lo + lon_hi) / 2 ELSE lon_lo END,
      CASE WHEN k % 2 = 0 AND NOT (lon > (lon_lo + lon_hi) / 2) THEN (lon_lo + lon_hi) / 2 ELSE lon_hi END,
      CASE WHEN (k + 1) % 5 = 0 THEN 0 ELSE code * 2 + bit END,
      CASE WHEN (k + 1) % 5 = 0 THEN cell || substr('{ALPHABET}', code * 2 + bit + 1, 1) ELSE cell END
    FROM (SELECT *, CASE WHEN k % 2 = 0 THEN (lon > (lon_lo + lon_hi) / 2)::INTEGER
                         ELSE (lat > (lat_lo + lat_hi) / 2)::INTEGER END AS bit FROM walk)
    WHERE k < {steps})
  SELECT lat, lon, cell FROM walk WHERE k = {steps}),
{name} AS (SELECT lat, lon, cell FROM {name}_steps)"""


def decode_cte(name: str, cells: str) -> str:
    """CTE ``name(cell, lat, lon, lat_err, lon_err)`` for the distinct valid cells of relation ``cells``."""
    return f"""
{name} AS (
  WITH RECURSIVE walk(cell, k, lat_lo, lat_hi, lon_lo, lon_hi) AS (
    SELECT cell, 0, -90.0::DOUBLE, 90.0::DOUBLE, -180.0::DOUBLE, 180.0::DOUBLE
    FROM (SELECT DISTINCT cell FROM {cells}
          WHERE regexp_full_match(cell, '[0-9b-hjkmnp-z]{{1,12}}'))
    UNION ALL
    SELECT cell, k + 1,
      CASE WHEN k % 2 = 1 AND bit = 1 THEN (lat_lo + lat_hi) / 2 ELSE lat_lo END,
      CASE WHEN k % 2 = 1 AND bit = 0 THEN (lat_lo + lat_hi) / 2 ELSE lat_hi END,
      CASE WHEN k % 2 = 0 AND bit = 1 THEN (lon_lo + lon_hi) / 2 ELSE lon_lo END,
      CASE WHEN k % 2 = 0 AND bit = 0 THEN (lon_lo + lon_hi) / 2 ELSE lon_hi END
    FROM (SELECT *, ((instr('{ALPHABET}', substr(cell, k // 5 + 1, 1)) - 1) >> (4 - k % 5)) & 1 AS bit
          FROM walk)
    WHERE k < 5 * length(cell))
  SELECT cell, (lat_lo + lat_hi) / 2 AS lat, (lon_lo + lon_hi) / 2 AS lon,
         (lat_hi - lat_lo) / 2 AS lat_err, (lon_hi - lon_lo) / 2 AS lon_err
  FROM walk WHERE k = 5 * length(cell))"""
