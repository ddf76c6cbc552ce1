"""Reference SQL (DuckDB dialect) stating what the batch jobs in :mod:`tripgraph.plans.spend` return.

Each constant is a complete query over the stored tables registered as views
under their own names. The test-suite runs them in DuckDB and compares the
results with the Spark jobs; they are independent statements of the rules, not
used by the jobs themselves.
"""

from tripgraph.plans.geohash_sql import encode_cte
from tripgraph.schemas import TRIP_FIELDS


def _trip_time(col: str) -> str:
    """DuckDB expression parsing a trip time text in either accepted layout."""
    tail = "-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?"
    formats = "['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']"
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}{tail}') THEN try_strptime({col}, {formats}) "
            f"WHEN regexp_full_match({col}, '[0-9]{{2}}{tail}') THEN try_strptime('20' || {col}, {formats}) END)")


TRIPS_CTE = """
trips AS (
  SELECT 'yellow' AS fleet, * FROM yellow_trips
  UNION ALL
  SELECT 'green' AS fleet, * FROM green_trips)"""

VALID_CTE = TRIPS_CTE + f""",
checked AS (SELECT *, {_trip_time('dropoff_time')} AS dropoff_ts FROM trips),
valid AS (
  SELECT fleet, dropoff_ts AS dropoff_time, CAST(dropoff_ts AS DATE) AS date, passenger_id,
         dropoff_lat, dropoff_lon, CAST(total_amount AS DECIMAL(12,2)) AS total_amount
  FROM checked
  WHERE dropoff_ts IS NOT NULL AND dropoff_lat > 38 AND dropoff_lat < 45
    AND dropoff_lon > -78 AND dropoff_lon < -70 AND total_amount > 0)"""

DAILY_CTE = VALID_CTE + """,
daily AS (
  SELECT date, passenger_id, CAST(sum(total_amount) AS DECIMAL(38,2)) AS sum_total_amount
  FROM valid GROUP BY date, passenger_id)"""

EDGES_CTE = """
edges AS (
  SELECT self_id, friend_id FROM friend_edges
  UNION ALL
  SELECT try_cast(trim(self_id) AS BIGINT), try_cast(trim(friend_id) AS BIGINT) FROM friend_edges_text
  WHERE regexp_full_match(trim(self_id), '[+-]?[0-9]+') AND regexp_full_match(trim(friend_id), '[+-]?[0-9]+')
    AND try_cast(trim(self_id) AS BIGINT) IS NOT NULL AND try_cast(trim(friend_id) AS BIGINT) IS NOT NULL)"""

NETWORK_CTE = DAILY_CTE + "," + EDGES_CTE + """,
expanded AS (
  SELECT d.date, d.passenger_id, d.sum_total_amount, e.friend_id
  FROM daily d JOIN edges e ON d.passenger_id = e.self_id),
pairs AS (
  SELECT x.date, x.passenger_id, x.sum_total_amount AS passenger_amount, x.friend_id,
         f.sum_total_amount AS friend_amount
  FROM expanded x JOIN daily f ON f.date = x.date AND f.passenger_id = x.friend_id),
network AS (
  SELECT date, passenger_id, CAST(max(passenger_amount) AS DECIMAL(38,2)) AS self_spend,
         CAST(sum(friend_amount) AS DECIMAL(38,2)) AS friend_spend
  FROM pairs GROUP BY date, passenger_id),
ranked AS (
  SELECT CAST(row_number() OVER (PARTITION BY date ORDER BY friend_spend DESC, passenger_id) AS INTEGER) AS rank, *
  FROM network)"""

VALID_TRIPS_SQL = f"WITH {VALID_CTE} SELECT * FROM valid"

TRIP_REJECTS_BY_REASON_SQL = f"""WITH {TRIPS_CTE},
checked AS (SELECT *, {_trip_time('dropoff_time')} AS dropoff_ts FROM trips),
reasons AS (
  SELECT fleet, CASE
    WHEN dropoff_ts IS NULL THEN 'bad_time'
    WHEN dropoff_lat IS NULL OR dropoff_lon IS NULL THEN 'no_coordinates'
    WHEN NOT (dropoff_lat > 38 AND dropoff_lat < 45 AND dropoff_lon > -78 AND dropoff_lon < -70) THEN 'out_of_bounds'
    WHEN total_amount IS NULL OR total_amount <= 0 THEN 'non_positive_amount' END AS reason
  FROM checked)
SELECT fleet, reason, count(*) AS rows FROM reasons WHERE reason IS NOT NULL GROUP BY fleet, reason"""

DAILY_PASSENGER_SPEND_SQL = f"WITH {DAILY_CTE} SELECT * FROM daily"

FRIEND_EDGE_UNION_SQL = f"WITH {EDGES_CTE} SELECT * FROM edges"

SPEND_EDGE_EXPANSION_SQL = f"WITH {NETWORK_CTE} SELECT * FROM expanded"

FRIEND_PAIRS_BY_DAY_SQL = f"WITH {NETWORK_CTE} SELECT * FROM pairs ORDER BY date, passenger_id, friend_id"

NETWORK_SPEND_SQL = f"WITH {NETWORK_CTE} SELECT date, passenger_id, self_spend, friend_spend FROM network"

DAILY_LEADERBOARD_SQL = f"""WITH {NETWORK_CTE}
SELECT rank, date, passenger_id, self_spend, friend_spend FROM ranked
WHERE date = DATE '2025-05-31' AND rank <= 10"""

HIGH_VALUE_COHORT_SQL = f"""WITH {NETWORK_CTE}
SELECT rank, passenger_id FROM ranked WHERE date = DATE '2025-05-31' AND rank <= 1000"""

LEADERBOARD_ALL_DATES_SQL = f"""WITH {NETWORK_CTE}
SELECT rank, date, passenger_id, self_spend, friend_spend FROM ranked WHERE rank <= 10"""

PASSENGER_SPEND_HISTORY_SQL = f"""WITH {NETWORK_CTE}
SELECT date, passenger_id, self_spend, friend_spend FROM network
WHERE passenger_id IN (SELECT passenger_id FROM ranked WHERE date = DATE '2025-05-31' AND rank <= 10)"""

PASSENGER_PERIOD_NETWORK_SPEND_SQL = f"""WITH {NETWORK_CTE}
SELECT passenger_id, count(*) AS days, CAST(sum(self_spend) AS DECIMAL(38,2)) AS self_spend,
       CAST(sum(friend_spend) AS DECIMAL(38,2)) AS friend_spend
FROM network WHERE date BETWEEN DATE '2025-03-01' AND DATE '2025-05-31' GROUP BY passenger_id"""

TOP_CONTRIBUTING_FRIENDS_SQL = f"""WITH {NETWORK_CTE},
leaders AS (SELECT date, passenger_id FROM ranked WHERE date = DATE '2025-05-31' AND rank <= 10),
contrib AS (
  SELECT l.date, l.passenger_id, e.friend_id, CAST(f.sum_total_amount * count(*) AS DECIMAL(38,2)) AS contribution
  FROM leaders l JOIN edges e ON e.self_id = l.passenger_id
  JOIN daily f ON f.date = l.date AND f.passenger_id = e.friend_id
  GROUP BY l.date, l.passenger_id, e.friend_id, f.sum_total_amount),
ranked_friends AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY date, passenger_id ORDER BY contribution DESC, friend_id)
         AS INTEGER) AS friend_rank FROM contrib)
SELECT date, passenger_id, friend_rank, friend_id, contribution FROM ranked_friends WHERE friend_rank <= 5"""

TWO_HOP_FRIEND_SPEND_SQL = f"""WITH {DAILY_CTE}, {EDGES_CTE},
two_hop AS (
  SELECT DISTINCT a.self_id AS p, b.friend_id AS q
  FROM edges a JOIN edges b ON a.friend_id = b.self_id
  WHERE b.friend_id <> a.self_id
    AND NOT EXISTS (SELECT 1 FROM edges c WHERE c.self_id = a.self_id AND c.friend_id = b.friend_id))
SELECT dp.date, dp.passenger_id, count(*) AS two_hop_count, CAST(sum(dq.sum_total_amount) AS DECIMAL(38,2)) AS two_hop_spend
FROM two_hop t
JOIN daily dp ON dp.passenger_id = t.p
JOIN daily dq ON dq.passenger_id = t.q AND dq.date = dp.date
GROUP BY dp.date, dp.passenger_id"""

TRIP_TIME_PARSE_SQL = f"""WITH {TRIPS_CTE}
SELECT fleet, pickup_time AS pickup_text, dropoff_time AS dropoff_text,
       {_trip_time('pickup_time')} AS pickup_time, {_trip_time('dropoff_time')} AS dropoff_time,
       CAST({_trip_time('dropoff_time')} AS DATE) AS dropoff_date
FROM trips"""

FLEET_DAILY_SUMMARY_SQL = f"""WITH {VALID_CTE}
SELECT fleet, date, count(*) AS trips, count(DISTINCT passenger_id) AS passengers,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS spend
FROM valid GROUP BY fleet, date"""

DUPLICATE_TRIP_REPORT_SQL = f"""WITH {TRIPS_CTE},
groups AS (SELECT fleet, {", ".join(TRIP_FIELDS)}, count(*) AS copies FROM trips GROUP BY ALL)
SELECT fleet, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows, (sum(copies) - count(*))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE copies > 1) AS repeated_groups
FROM groups GROUP BY fleet"""

FRIEND_DEGREE_COUNTS_SQL = f"""WITH {EDGES_CTE},
ids AS (SELECT self_id AS id FROM edges UNION SELECT friend_id FROM edges)
SELECT i.id AS passenger_id,
       (SELECT count(*) FROM edges e WHERE e.self_id = i.id) AS out_rows,
       (SELECT count(*) FROM edges e WHERE e.friend_id = i.id) AS in_rows,
       (SELECT count(DISTINCT friend_id) FROM edges e WHERE e.self_id = i.id) AS distinct_friends
FROM ids i"""

EDGE_QUALITY_REPORT_SQL = f"""WITH {EDGES_CTE},
pairs AS (SELECT DISTINCT self_id, friend_id FROM edges)
SELECT 'typed_rows' AS metric, (SELECT count(*) FROM friend_edges) AS value
UNION ALL SELECT 'text_rows', (SELECT count(*) FROM friend_edges_text)
UNION ALL SELECT 'text_rejected', (SELECT count(*) FROM friend_edges_text) - ((SELECT count(*) FROM edges) - (SELECT count(*) FROM friend_edges))
UNION ALL SELECT 'union_rows', (SELECT count(*) FROM edges)
UNION ALL SELECT 'distinct_edges', (SELECT count(*) FROM pairs)
UNION ALL SELECT 'duplicate_rows', (SELECT count(*) FROM edges) - (SELECT count(*) FROM pairs)
UNION ALL SELECT 'self_loops', (SELECT count(*) FROM edges WHERE self_id = friend_id)
UNION ALL SELECT 'reciprocated_edges', (SELECT count(*) FROM pairs a WHERE a.self_id <> a.friend_id
    AND EXISTS (SELECT 1 FROM pairs b WHERE b.self_id = a.friend_id AND b.friend_id = a.self_id))
UNION ALL SELECT 'passengers', (SELECT count(*) FROM (SELECT self_id FROM edges UNION SELECT friend_id FROM edges))"""

LOCATION_TEXT_PARSE_SQL = f"""WITH {TRIPS_CTE},
split AS (
  SELECT fleet, pickup_location, pickup_lat, pickup_lon, dropoff_location, dropoff_lat, dropoff_lon,
         string_split(pickup_location, ',') AS pp, string_split(dropoff_location, ',') AS dp
  FROM trips),
num AS (
  SELECT *,
    CASE WHEN len(pp) = 2 AND regexp_full_match(trim(pp[1]), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND regexp_full_match(trim(pp[2]), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN true ELSE false END AS p_ok,
    CASE WHEN len(dp) = 2 AND regexp_full_match(trim(dp[1]), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND regexp_full_match(trim(dp[2]), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN true ELSE false END AS d_ok
  FROM split)
SELECT fleet, pickup_location,
       CASE WHEN p_ok THEN try_cast(trim(pp[1]) AS DOUBLE) END AS pickup_lat_text,
       CASE WHEN p_ok THEN try_cast(trim(pp[2]) AS DOUBLE) END AS pickup_lon_text,
       coalesce(p_ok AND try_cast(trim(pp[1]) AS DOUBLE) = pickup_lat AND try_cast(trim(pp[2]) AS DOUBLE) = pickup_lon, false) AS pickup_matches,
       dropoff_location,
       CASE WHEN d_ok THEN try_cast(trim(dp[1]) AS DOUBLE) END AS dropoff_lat_text,
       CASE WHEN d_ok THEN try_cast(trim(dp[2]) AS DOUBLE) END AS dropoff_lon_text,
       coalesce(d_ok AND try_cast(trim(dp[1]) AS DOUBLE) = dropoff_lat AND try_cast(trim(dp[2]) AS DOUBLE) = dropoff_lon, false) AS dropoff_matches
FROM num"""

COHORT_OVERLAP_BY_DATE_SQL = f"""WITH {NETWORK_CTE},
cohorts AS (SELECT date, passenger_id FROM ranked WHERE rank <= 1000)
SELECT c.date, count(*) AS cohort_size, count(p.passenger_id) AS carried_over,
       count(*) - count(p.passenger_id) AS new_members
FROM cohorts c LEFT JOIN cohorts p ON p.passenger_id = c.passenger_id AND p.date + 1 = c.date
GROUP BY c.date"""

DAILY_NETWORK_REACH_SQL = f"""WITH {NETWORK_CTE}
SELECT d.date, count(*) AS spenders, count(n.passenger_id) AS networked,
       CAST(sum(d.sum_total_amount) AS DECIMAL(38,2)) AS spend,
       CAST(sum(CASE WHEN n.passenger_id IS NOT NULL THEN d.sum_total_amount END) AS DECIMAL(38,2)) AS networked_spend
FROM daily d LEFT JOIN network n ON n.date = d.date AND n.passenger_id = d.passenger_id
GROUP BY d.date"""

SPEND_FACTS_SQL = f"""WITH {VALID_CTE},
points AS (SELECT dropoff_lat AS lat, dropoff_lon AS lon FROM valid),
{encode_cte('cells', 'points', 7)}
SELECT v.dropoff_time, c.cell AS dropoff_geohash, v.total_amount, v.passenger_id
FROM valid v JOIN cells c ON c.lat = v.dropoff_lat AND c.lon = v.dropoff_lon"""

DAILY_CELL_SPEND_SQL = f"""WITH {VALID_CTE},
points AS (SELECT dropoff_lat AS lat, dropoff_lon AS lon FROM valid),
{encode_cte('cells', 'points', 7)}
SELECT v.date, c.cell AS dropoff_geohash, count(*) AS trips, count(DISTINCT v.passenger_id) AS passengers,
       CAST(sum(v.total_amount) AS DECIMAL(38,2)) AS spend
FROM valid v JOIN cells c ON c.lat = v.dropoff_lat AND c.lon = v.dropoff_lon
GROUP BY v.date, c.cell"""

# Reachability closure over the undirected graph; every id reaches itself.
FRIEND_CIRCLES_SQL = f"""WITH RECURSIVE {EDGES_CTE},
links AS (SELECT self_id AS a, friend_id AS b FROM edges UNION SELECT friend_id, self_id FROM edges),
reach(node, other) AS (
  SELECT a, a FROM links
  UNION
  SELECT r.node, l.b FROM reach r JOIN links l ON l.a = r.other)
SELECT node AS passenger_id, min(other) AS circle_id, count(*) AS circle_size FROM reach GROUP BY node"""

ROLLING_NETWORK_SPEND_SQL = f"""WITH {NETWORK_CTE}
SELECT date, passenger_id,
       count(*) OVER w AS days_with_rows,
       CAST(sum(self_spend) OVER w AS DECIMAL(38,2)) AS self_spend_window,
       CAST(sum(friend_spend) OVER w AS DECIMAL(38,2)) AS friend_spend_window
FROM network
WINDOW w AS (PARTITION BY passenger_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

FRIEND_SPEND_LIKENESS_SQL = f"""WITH {DAILY_CTE}, {EDGES_CTE},
friends AS (SELECT DISTINCT self_id, friend_id FROM edges WHERE self_id <> friend_id),
spenders AS (SELECT date, passenger_id, CAST(sum_total_amount AS DOUBLE) AS amount FROM daily),
pairs AS (
  SELECT a.date, a.amount AS own, b.amount AS other
  FROM friends JOIN spenders a ON a.passenger_id = self_id
  JOIN spenders b ON b.passenger_id = friend_id AND b.date = a.date),
everyone AS (
  SELECT a.date, avg(abs(a.amount - b.amount)) AS gap
  FROM spenders a JOIN spenders b ON a.date = b.date AND a.passenger_id < b.passenger_id GROUP BY a.date)
SELECT date, count(*) AS pairs,
       CASE WHEN min(own) < max(own) AND min(other) < max(other) THEN corr(own, other) END AS correlation,
       avg(abs(own - other)) AS friend_gap, any_value(gap) AS general_gap
FROM pairs JOIN everyone USING (date) GROUP BY date"""
