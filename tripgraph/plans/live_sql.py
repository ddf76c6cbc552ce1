"""Reference SQL (DuckDB dialect) stating what the message-log jobs in
:mod:`tripgraph.plans.live` return; used by the tests, not by the jobs."""

from tripgraph.plans.geohash_sql import decode_cte, encode_cte
from tripgraph.plans.spend_sql import EDGES_CTE, NETWORK_CTE, TRIPS_CTE, _trip_time

_INTEGER_KINDS = "('BIGINT', 'UBIGINT')"
_NUMBER_KINDS = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"
_VALID_CELL = "'[0-9b-hjkmnp-z]{1,12}'"

MESSAGES_CTE = f"""
msgs AS (
  SELECT *, CASE WHEN msg_value IS NOT NULL AND json_valid(msg_value)
                 THEN json_type(msg_value) = 'OBJECT' ELSE false END AS decoded
  FROM trip_events),
fields AS (
  SELECT *,
    CASE WHEN decoded AND json_type(msg_value, '$.passenger_id') IN {_INTEGER_KINDS}
         THEN try_cast(json_extract(msg_value, '$.passenger_id') AS BIGINT) END AS passenger_id,
    CASE WHEN decoded AND json_type(msg_value, '$.geo_hash') = 'VARCHAR'
         THEN json_extract_string(msg_value, '$.geo_hash') END AS geo_hash,
    CASE WHEN decoded AND json_type(msg_value, '$.dropoff_time') = 'VARCHAR'
         THEN json_extract_string(msg_value, '$.dropoff_time') END AS time_text,
    CASE WHEN decoded AND json_type(msg_value, '$.fare') IN {_NUMBER_KINDS}
         THEN try_cast(json_extract(msg_value, '$.fare') AS DOUBLE) END AS fare,
    CASE WHEN decoded AND json_type(msg_value, '$.dropoff_lon') IN {_NUMBER_KINDS}
         THEN try_cast(json_extract(msg_value, '$.dropoff_lon') AS DOUBLE) END AS dropoff_lon,
    CASE WHEN decoded AND json_type(msg_value, '$.dropoff_lat') IN {_NUMBER_KINDS}
         THEN try_cast(json_extract(msg_value, '$.dropoff_lat') AS DOUBLE) END AS dropoff_lat
  FROM msgs),
decoded_msgs AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS dropoff_time,
    decoded AND passenger_id IS NOT NULL AND coalesce(regexp_full_match(geo_hash, {_VALID_CELL}), false) AS usable
  FROM fields)"""

COHORT_CTE = NETWORK_CTE + """,
cohort AS (SELECT passenger_id FROM ranked WHERE date = DATE '2025-05-31' AND rank <= 1000)"""

TRIP_EVENT_DECODE_SQL = f"""WITH {MESSAGES_CTE}
SELECT src_partition, src_offset, arrived_at, dropoff_time, fare, dropoff_lon, dropoff_lat, passenger_id, geo_hash, usable
FROM decoded_msgs"""

TRIP_EVENT_REJECTS_BY_REASON_SQL = f"""WITH {MESSAGES_CTE},
reasons AS (
  SELECT CASE WHEN msg_value IS NULL THEN 'empty'
              WHEN NOT decoded THEN 'malformed'
              WHEN passenger_id IS NULL THEN 'bad_passenger'
              WHEN NOT coalesce(regexp_full_match(geo_hash, {_VALID_CELL}), false) THEN 'bad_geo_hash' END AS reason
  FROM decoded_msgs)
SELECT reason, count(*) AS rows FROM reasons WHERE reason IS NOT NULL GROUP BY reason"""

EVENT_LOG_CONTINUITY_SQL = """
SELECT src_partition,
       CASE WHEN min(msg_key) = max(msg_key) THEN min(msg_key) END AS msg_key,
       count(*) AS rows, count(DISTINCT src_offset) AS distinct_offsets,
       min(src_offset) AS min_offset, max(src_offset) AS max_offset,
       max(src_offset) - min(src_offset) + 1 - count(DISTINCT src_offset) AS missing_offsets,
       count(*) - count(DISTINCT src_offset) AS redelivered_rows,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM trip_events GROUP BY src_partition"""

LATE_EVENT_PROFILE_SQL = f"""WITH {MESSAGES_CTE},
measured AS (
  SELECT epoch_us(arrived_at) - epoch_us(dropoff_time) AS late_us FROM decoded_msgs WHERE dropoff_time IS NOT NULL),
banded AS (
  SELECT CASE WHEN late_us < 0 THEN 'ahead' WHEN late_us < 10000000 THEN 'under_10s'
              WHEN late_us < 60000000 THEN 'under_1m' WHEN late_us < 600000000 THEN 'under_10m'
              WHEN late_us < 3600000000 THEN 'under_1h' ELSE 'over_1h' END AS band, late_us
  FROM measured)
SELECT band, count(*) AS rows, CAST(floor(max(late_us) / 1000000) AS BIGINT) AS max_seconds FROM banded GROUP BY band"""

COHORT_EVENT_FILTER_SQL = f"""WITH {COHORT_CTE}, {MESSAGES_CTE}
SELECT src_partition, src_offset, arrived_at, passenger_id, geo_hash
FROM decoded_msgs WHERE passenger_id IN (SELECT passenger_id FROM cohort)"""

COHORT_EVENT_SHARE_BY_MINUTE_SQL = f"""WITH {COHORT_CTE}, {MESSAGES_CTE}
SELECT date_trunc('minute', arrived_at) AS minute, count(*) AS messages,
       count(*) FILTER (WHERE usable) AS usable,
       count(*) FILTER (WHERE usable AND passenger_id IN (SELECT passenger_id FROM cohort)) AS cohort
FROM decoded_msgs GROUP BY 1"""

CELL_COUNT_ZOOM_LEVELS_SQL = f"""WITH {COHORT_CTE}, {MESSAGES_CTE},
counted AS (SELECT geo_hash FROM decoded_msgs WHERE usable AND passenger_id IN (SELECT passenger_id FROM cohort)),
levels AS (SELECT unnest([4, 5, 6]) AS precision)
SELECT CAST(precision AS INTEGER) AS precision, substr(geo_hash, 1, precision) AS cell, count(*) AS count
FROM counted JOIN levels ON length(geo_hash) >= precision GROUP BY 1, 2"""

COHORT_DROPOFFS_WINDOWED_BATCH_SQL = f"""WITH {COHORT_CTE}, {MESSAGES_CTE},
counted AS (SELECT geo_hash, arrived_at FROM decoded_msgs WHERE usable AND passenger_id IN (SELECT passenger_id FROM cohort))
SELECT geo_hash, make_timestamp((epoch_us(arrived_at) // 10000000 + 1) * 10000000) AS window_end, count(*) AS count
FROM counted GROUP BY 1, 2"""

DISTINCT_LOG_MESSAGES_SQL = """
SELECT DISTINCT src_partition, src_offset, msg_key, msg_value, arrived_at FROM trip_events"""

EVENT_GEOHASH_CHECK_SQL = f"""WITH {MESSAGES_CTE},
located AS (
  SELECT DISTINCT ON (src_partition, src_offset) src_partition, src_offset, geo_hash, dropoff_lat, dropoff_lon
  FROM decoded_msgs WHERE decoded AND dropoff_lat IS NOT NULL AND dropoff_lon IS NOT NULL),
points AS (SELECT dropoff_lat AS lat, dropoff_lon AS lon FROM located),
{encode_cte('cells', 'points', 6)}
SELECT l.src_partition, l.src_offset, l.geo_hash AS sent_geo_hash, c.cell AS computed_geo_hash,
       coalesce(l.geo_hash = c.cell, false) AS agrees
FROM located l JOIN cells c ON c.lat = l.dropoff_lat AND c.lon = l.dropoff_lon"""

GEOHASH_CELL_DECODE_SQL = f"""WITH {MESSAGES_CTE},
seen AS (SELECT DISTINCT geo_hash AS cell FROM decoded_msgs WHERE decoded AND geo_hash IS NOT NULL),
{decode_cte('centers', 'seen')}
SELECT s.cell AS geo_hash, coalesce(regexp_full_match(s.cell, {_VALID_CELL}), false) AS valid,
       c.lat, c.lon, c.lat_err, c.lon_err
FROM seen s LEFT JOIN centers c ON c.cell = s.cell"""

COHORT_CELL_COUNTS_SQL = f"""WITH {COHORT_CTE}, {MESSAGES_CTE},
counts AS (
  SELECT geo_hash AS cell, count(*) AS count FROM decoded_msgs
  WHERE usable AND passenger_id IN (SELECT passenger_id FROM cohort) GROUP BY geo_hash),
{decode_cte('centers', 'counts')}
SELECT n.cell AS geo_hash, c.lat, c.lon, n.count FROM counts n JOIN centers c ON c.cell = n.cell"""

LIVE_MAP_AS_OF_SQL = f"""WITH {COHORT_CTE}, {MESSAGES_CTE},
windows AS (
  SELECT geo_hash AS cell, make_timestamp((epoch_us(arrived_at) // 10000000 + 1) * 10000000) AS window_end,
         count(*) AS count
  FROM decoded_msgs WHERE usable AND passenger_id IN (SELECT passenger_id FROM cohort) GROUP BY 1, 2),
visible AS (
  SELECT *, row_number() OVER (PARTITION BY cell ORDER BY window_end DESC) AS newest FROM windows
  WHERE window_end <= TIMESTAMP '2025-06-01 08:30:05'
    AND TIMESTAMP '2025-06-01 08:30:05' < window_end + INTERVAL 10 SECOND),
{decode_cte('centers', 'visible')}
SELECT v.cell AS geo_hash, c.lat, c.lon, v.count, CASE WHEN v.count < 2 THEN 'sparse' ELSE 'busy' END AS class
FROM visible v JOIN centers c ON c.cell = v.cell WHERE v.newest = 1"""


def _round_text(col: str, places: int) -> str:
    """Round a double half away from zero on its shortest decimal text."""
    return f"CAST(round(CAST(CAST({col} AS VARCHAR) AS DECIMAL(38,12)), {places}) AS DOUBLE)"


PUBLISH_TRIP_EVENTS_SQL = f"""WITH {TRIPS_CTE},
shaped AS (
  SELECT fleet AS msg_key, {_trip_time('dropoff_time')} AS dropoff_ts, {_round_text('fare', 2)} AS fare,
         {_round_text('dropoff_lon', 5)} AS lon, {_round_text('dropoff_lat', 5)} AS lat, passenger_id
  FROM trips WHERE fare IS NOT NULL AND dropoff_lon IS NOT NULL AND dropoff_lat IS NOT NULL),
published AS (SELECT * FROM shaped WHERE dropoff_ts IS NOT NULL),
{encode_cte('cells', 'published', 6)}
SELECT p.msg_key, strftime(p.dropoff_ts, '%Y-%m-%d %H:%M:%S') AS dropoff_time, p.fare, p.lon AS dropoff_lon,
       p.lat AS dropoff_lat, p.passenger_id, c.cell AS geo_hash
FROM published p JOIN cells c ON c.lat = p.lat AND c.lon = p.lon"""

LIVE_NETWORK_SPEND_SQL = f"""WITH {MESSAGES_CTE}, {EDGES_CTE},
fares AS (
  SELECT dropoff_time::DATE AS date, passenger_id, sum(fare) AS spend
  FROM (SELECT DISTINCT src_partition, src_offset, dropoff_time, passenger_id, CAST(CAST(fare AS VARCHAR) AS DECIMAL(12,2)) AS fare
        FROM decoded_msgs WHERE passenger_id IS NOT NULL AND dropoff_time IS NOT NULL AND fare > 0)
  GROUP BY ALL)
SELECT own.date, own.passenger_id, CAST(any_value(own.spend) AS DECIMAL(38,2)) AS self_spend, CAST(sum(friend.spend) AS DECIMAL(38,2)) AS friend_spend
FROM fares own JOIN edges ON self_id = own.passenger_id JOIN fares friend ON friend.passenger_id = friend_id AND friend.date = own.date
GROUP BY own.date, own.passenger_id"""

LIVE_FRIEND_MEETUPS_SQL = f"""WITH {MESSAGES_CTE}, {EDGES_CTE},
positions AS (
  SELECT DISTINCT src_partition, src_offset, passenger_id, geo_hash, dropoff_time
  FROM decoded_msgs WHERE usable AND dropoff_time IS NOT NULL)
SELECT self_id, friend_id, count(*) AS meetings, min(greatest(a.dropoff_time, b.dropoff_time)) AS first_at
FROM (SELECT DISTINCT * FROM edges WHERE self_id <> friend_id) JOIN positions a ON a.passenger_id = self_id
JOIN positions b ON b.passenger_id = friend_id AND b.geo_hash = a.geo_hash AND abs(epoch(a.dropoff_time) - epoch(b.dropoff_time)) <= 300
GROUP BY self_id, friend_id"""
