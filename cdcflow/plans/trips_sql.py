"""Reference SQL (DuckDB dialect) for the trajectory jobs; brute force by design."""

_HAV = """2 * 6371.0088 * asin(sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))"""

GPS_GLITCHES_SQL = """
WITH s AS (
  SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon, lag(event_time) OVER w AS pt
  FROM vehicle_reports WHERE event_time IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY event_time, record_id)
), i AS (
  SELECT record_id, id, kph,
         CASE WHEN pt IS NOT NULL AND epoch_us(event_time) <> epoch_us(pt)
              THEN """ + _HAV.format(lat1="plat", lon1="plon", lat2="lat", lon2="lon") + """
                   / ((epoch_us(event_time) - epoch_us(pt)) / 3600e6) END AS implied_kph
  FROM s)
SELECT record_id, id, kph, implied_kph,
       CASE WHEN kph > 120 AND implied_kph > 150 THEN 'both' WHEN kph > 120 THEN 'reported' ELSE 'implied' END AS reason
FROM i WHERE kph > 120 OR implied_kph > 150
"""

STALLED_VEHICLE_EPISODES_SQL = """
WITH s AS (
  SELECT *, CASE WHEN kph = 0 AND coalesce(lag(kph) OVER w <> 0, true) THEN 1 ELSE 0 END AS st
  FROM vehicle_reports WHERE event_time IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY event_time, record_id)
), r AS (
  SELECT *, sum(st) OVER (PARTITION BY id ORDER BY event_time, record_id ROWS UNBOUNDED PRECEDING) AS run FROM s
)
SELECT id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS reports,
       arg_min(routeId, (event_time, record_id)) AS routeId
FROM r WHERE kph = 0 GROUP BY id, run
HAVING epoch_us(max(event_time)) - epoch_us(min(event_time)) >= 600e6
"""

VEHICLE_SESSIONS_SQL = """
WITH s AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800e6 THEN 1 ELSE 0 END AS nw
  FROM vehicle_reports WHERE event_time IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY event_time, record_id)
), r AS (
  SELECT *, sum(nw) OVER (PARTITION BY id ORDER BY event_time, record_id ROWS UNBOUNDED PRECEDING) AS sess FROM s
)
SELECT id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS reports,
       count(DISTINCT routeId) AS routes
FROM r GROUP BY id, sess
"""

VEHICLE_DAILY_DISTANCE_SQL = """
WITH s AS (
  SELECT *, CAST(event_time AS DATE) AS day,
         lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
  FROM vehicle_reports WHERE event_time IS NOT NULL
  WINDOW w AS (PARTITION BY id, CAST(event_time AS DATE) ORDER BY event_time, record_id)
)
SELECT id, day, count(*) AS reports,
       coalesce(sum(""" + _HAV.format(lat1="plat", lon1="plon", lat2="lat", lon2="lon") + """), 0) AS distance_km,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM s GROUP BY id, day
"""

VEHICLE_BUNCHING_SQL = """
WITH r AS (SELECT * FROM vehicle_reports WHERE event_time IS NOT NULL AND directionId IS NOT NULL)
SELECT a.record_id AS record_id_a, b.record_id AS record_id_b, a.routeId, a.id AS id_a, b.id AS id_b,
       1000 * """ + _HAV.format(lat1="a.lat", lon1="a.lon", lat2="b.lat", lon2="b.lon") + """ AS distance_m,
       CAST(floor(abs(epoch_us(b.event_time) - epoch_us(a.event_time)) / 1e6) AS BIGINT) AS seconds_apart
FROM r a JOIN r b ON a.routeId = b.routeId AND a.directionId = b.directionId AND a.record_id < b.record_id
 AND a.id <> b.id AND abs(epoch_us(b.event_time) - epoch_us(a.event_time)) <= 60e6
WHERE 1000 * """ + _HAV.format(lat1="a.lat", lon1="a.lon", lat2="b.lat", lon2="b.lon") + """ <= 200
"""

LEADER_GAPS_SQL = """
WITH c AS (
  SELECT r.record_id, l.record_id AS leader_record_id,
         1000 * """ + _HAV.format(lat1="r.lat", lon1="r.lon", lat2="l.lat", lon2="l.lon") + """ AS gap_m,
         CAST((epoch_us(l.event_time) - epoch_us(r.event_time)) / 1e6 AS BIGINT) AS seconds_apart,
         row_number() OVER (PARTITION BY r.record_id ORDER BY abs(epoch_us(l.event_time) - epoch_us(r.event_time)),
                            l.event_time, l.record_id) AS rn
  FROM vehicle_reports r JOIN vehicle_reports l ON l.id = r.leadingVehicleId
  WHERE r.event_time IS NOT NULL AND l.event_time IS NOT NULL
    AND abs(epoch_us(l.event_time) - epoch_us(r.event_time)) <= 120e6)
SELECT record_id, leader_record_id, gap_m, seconds_apart FROM c WHERE rn = 1
"""

DUPLICATE_FIX_DETECTION_SQL = """
WITH g AS (
  SELECT record_id,
         min(record_id) OVER (PARTITION BY id, routeId, directionId, predictable, secsSinceReport, kph, heading,
                                          lat, lon, leadingVehicleId, event_time) AS kept_record_id,
         count(*) OVER (PARTITION BY id, routeId, directionId, predictable, secsSinceReport, kph, heading,
                                     lat, lon, leadingVehicleId, event_time) AS copies
  FROM vehicle_reports)
SELECT * FROM g WHERE record_id <> kept_record_id
"""

PLATOON_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT id AS a, leadingVehicleId AS b FROM vehicle_reports
  WHERE leadingVehicleId IS NOT NULL AND leadingVehicleId <> id
  UNION SELECT leadingVehicleId, id FROM vehicle_reports
  WHERE leadingVehicleId IS NOT NULL AND leadingVehicleId <> id),
reach(v, w) AS (SELECT a, a FROM e UNION SELECT reach.v, e.b FROM reach JOIN e ON reach.w = e.a),
comp AS (SELECT v AS id, min(w) AS component FROM reach GROUP BY v)
SELECT id, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""
