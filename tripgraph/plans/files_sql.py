"""Reference SQL (DuckDB dialect) stating what the ingest and export jobs in
:mod:`tripgraph.plans.files` return; used by the tests, not by the jobs."""

from tripgraph.plans.spend_sql import EDGES_CTE, TRIPS_CTE, _trip_time
from tripgraph.schemas import AMOUNT_FIELDS, TRIP_FIELDS

_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"

_GREEN_USED = {
    "pickup_lon": "pickup_lon", "pickup_lat": "pickup_lat", "dropoff_lon": "dropoff_lon",
    "dropoff_lat": "dropoff_lat", "passenger_count": "passenger_count", "trip_distance": "trip_distance",
    **{a: a for a in AMOUNT_FIELDS},
}
_GREEN_ALL = ["vendor", "pickup_at", "dropoff_at", "store_flag", "rate_code", "pickup_lon", "pickup_lat",
              "dropoff_lon", "dropoff_lat", "passenger_count", "trip_distance", "fare", "extra", "mta_tax",
              "tip_amount", "tolls_amount", "ehail_fee", "improvement_fee", "total_amount", "payment_type",
              "trip_type"]
_YELLOW_ALL = ["vendor", "pickup_at", "dropoff_at", "passenger_count", "trip_distance", "pickup_lon",
               "pickup_lat", "rate_code", "store_flag", "dropoff_lon", "dropoff_lat", "payment_type", "fare",
               "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_fee", "total_amount", "trailing"]


def _num(col: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({col}), {_NUMBER}) THEN try_cast(trim({col}) AS DOUBLE) END)"


def _checked_lines(table: str, fleet: str, layout: list[str]) -> str:
    blank = " AND ".join(f"coalesce(\"{c}\" = '', true)" for c in layout)
    bad_number = " OR ".join(f"{_num(c)} IS NULL" for c in _GREEN_USED)
    return f"""
lines AS (SELECT DISTINCT ON (src_file, src_line) * FROM {table}),
checked AS (
  SELECT '{fleet}' AS fleet, *,
    CASE WHEN src_line = 1 THEN 'header'
         WHEN {blank} THEN 'blank'
         WHEN {_trip_time('pickup_at')} IS NULL OR {_trip_time('dropoff_at')} IS NULL THEN 'bad_time'
         WHEN {bad_number} THEN 'bad_number' END AS reason
  FROM lines)"""


def _location(lat: str, lon: str) -> str:
    return f"CAST({_num(lat)} AS VARCHAR) || ', ' || CAST({_num(lon)} AS VARCHAR)"


def _normalized_without_ids(table: str, fleet: str, layout: list[str]) -> str:
    amounts = ", ".join(f"CAST({_num(a)} AS DECIMAL(12,2)) AS {a}" for a in AMOUNT_FIELDS)
    return f"""WITH {_checked_lines(table, fleet, layout)}
SELECT src_file, src_line, {_trip_time('pickup_at')} AS pickup_time, {_trip_time('dropoff_at')} AS dropoff_time,
       {_num('pickup_lon')} AS pickup_lon, {_num('pickup_lat')} AS pickup_lat,
       {_num('dropoff_lon')} AS dropoff_lon, {_num('dropoff_lat')} AS dropoff_lat,
       CAST({_num('passenger_count')} AS INTEGER) AS passenger_count, {_num('trip_distance')} AS trip_distance,
       {amounts}
FROM checked WHERE reason IS NULL"""


# Canonical trips of the raw records, all columns but the (hash-drawn) passenger id and the location text.
NORMALIZED_GREEN_TRIPS_WITHOUT_IDS_SQL = _normalized_without_ids("green_records", "green", _GREEN_ALL)
NORMALIZED_YELLOW_TRIPS_WITHOUT_IDS_SQL = _normalized_without_ids("yellow_records", "yellow", _YELLOW_ALL)

RAW_RECORD_REJECTS_BY_REASON_SQL = f"""
WITH green AS (
  WITH {_checked_lines('green_records', 'green', _GREEN_ALL)}
  SELECT fleet, reason FROM checked),
yellow AS (
  WITH {_checked_lines('yellow_records', 'yellow', _YELLOW_ALL)}
  SELECT fleet, reason FROM checked)
SELECT fleet, reason, count(*) AS lines
FROM (SELECT * FROM green UNION ALL SELECT * FROM yellow)
WHERE reason IS NOT NULL GROUP BY fleet, reason"""

# Lines that receive a passenger id: all but headers and blank lines, copies once.
ID_ASSIGNMENT_LINES_SQL = f"""
WITH green AS (
  WITH {_checked_lines('green_records', 'green', _GREEN_ALL)}
  SELECT fleet, src_file, src_line FROM checked WHERE coalesce(reason, '') NOT IN ('header', 'blank')),
yellow AS (
  WITH {_checked_lines('yellow_records', 'yellow', _YELLOW_ALL)}
  SELECT fleet, src_file, src_line FROM checked WHERE coalesce(reason, '') NOT IN ('header', 'blank'))
SELECT * FROM green UNION ALL SELECT * FROM yellow"""


def _typed_lines(table: str, fleet: str, layout: list[str]) -> str:
    integer = "regexp_full_match(trim(passenger_count), '[+-]?[0-9]+')"
    typed = {c: _num(c) for c in _GREEN_USED} | {
        "passenger_count": f"(CASE WHEN {integer} THEN try_cast(trim(passenger_count) AS BIGINT) END)"}
    named = {c: '"' + c + '"' for c in layout}
    columns = ", ".join(f"{typed.get(c, named.get(c, 'NULL'))} AS \"{c}\"" for c in [*_GREEN_ALL, "trailing"])
    return f"""
SELECT fleet, src_file, src_line, {columns}
FROM (WITH {_checked_lines(table, fleet, layout)} SELECT * FROM checked)
WHERE coalesce(reason, '') NOT IN ('header', 'blank') AND {" AND ".join(f"{t} IS NOT NULL" for t in typed.values())}"""


TRIP_CSV_TO_JSONL_SQL = f"""
{_typed_lines("yellow_records", "yellow", _YELLOW_ALL)}
UNION ALL
{_typed_lines("green_records", "green", _GREEN_ALL)}"""

EDGE_CSV_TO_JSONL_SQL = f"""WITH {EDGES_CTE}
SELECT try_cast(trim(self_id) AS BIGINT) AS self_id, try_cast(trim(friend_id) AS BIGINT) AS friend_id
FROM friend_edges_text
WHERE regexp_full_match(trim(self_id), '[+-]?[0-9]+') AND regexp_full_match(trim(friend_id), '[+-]?[0-9]+')
  AND try_cast(trim(self_id) AS BIGINT) IS NOT NULL AND try_cast(trim(friend_id) AS BIGINT) IS NOT NULL"""


def _json_field(name: str, kind: str) -> str:
    if kind == "text":
        return f"CASE WHEN json_type(e, '$.{name}') = 'VARCHAR' THEN json_extract_string(e, '$.{name}') END AS {name}"
    if kind == "int":
        return (f"CASE WHEN json_type(e, '$.{name}') IN ('BIGINT', 'UBIGINT') "
                f"THEN try_cast(json_extract(e, '$.{name}') AS BIGINT) END AS {name}")
    return (f"CASE WHEN json_type(e, '$.{name}') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') "
            f"THEN try_cast(json_extract(e, '$.{name}') AS DOUBLE) END AS {name}")


_FIELD_KINDS = {
    "pickup_time": "text", "dropoff_time": "text", "pickup_location": "text", "dropoff_location": "text",
    "passenger_count": "int", "passenger_id": "int",
}

JSON_ARRAY_ELEMENTS_CTE = f"""
arrays AS (
  SELECT file_name, body FROM trip_json_arrays
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END),
elements AS (
  SELECT file_name, unnest(json_extract(body, '$[*]')) AS e,
         unnest(range(CAST(json_array_length(body) AS BIGINT))) AS position
  FROM arrays),
valid_files AS (
  SELECT file_name FROM arrays
  EXCEPT SELECT file_name FROM elements WHERE json_type(e) <> 'OBJECT'),
records AS (
  SELECT el.file_name, CAST(position AS BIGINT) AS position,
         {", ".join(_json_field(f, _FIELD_KINDS.get(f, "number")) for f in TRIP_FIELDS)}
  FROM elements el JOIN valid_files v ON v.file_name = el.file_name)"""

JSON_ARRAY_TRIP_SCAN_SQL = f"WITH {JSON_ARRAY_ELEMENTS_CTE} SELECT * FROM records"

TRIP_JSON_ARRAY_SPLIT_SQL = f"""WITH {JSON_ARRAY_ELEMENTS_CTE},
numbered AS (SELECT row_number() OVER (ORDER BY file_name, position) - 1 AS ordinal, * FROM records)
SELECT CAST(ordinal // 80000000 AS BIGINT) AS chunk, CAST(ordinal AS BIGINT) AS ordinal, {", ".join(TRIP_FIELDS)}
FROM numbered"""

TRIPS_EXPORT_SQL = f"WITH {TRIPS_CTE} SELECT * FROM trips"

TYPED_TRIPS_TABLE_SQL = f"""WITH {TRIPS_CTE}
SELECT fleet, {_trip_time('pickup_time')} AS pickup_time, {_trip_time('dropoff_time')} AS dropoff_time,
       pickup_location, pickup_lon, pickup_lat, dropoff_location, dropoff_lon, dropoff_lat,
       CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance,
       {", ".join(f"CAST({a} AS DECIMAL(12,2)) AS {a}" for a in AMOUNT_FIELDS)}, passenger_id
FROM trips"""
