"""Reference SQL (DuckDB dialect) for the jobs over stops and the timetable; brute force by design."""

from cdcflow.plans.trips_sql import _HAV

_STOPS = """
still AS (SELECT routeId, id, lat, lon, floor(lat / 0.0005) AS cy, floor(lon / 0.0005) AS cx
          FROM track_reports WHERE kph <= 0),
dense AS (SELECT routeId, cy, cx, count(*) AS n, sum(lat) AS lat_sum, sum(lon) AS lon_sum
          FROM still GROUP BY ALL HAVING count(*) >= 3 AND count(DISTINCT id) >= 2),
reach(routeId, cy, cx, ty, tx) AS (
  SELECT routeId, cy, cx, cy, cx FROM dense
  UNION SELECT r.routeId, r.cy, r.cx, d.cy, d.cx FROM reach r JOIN dense d
    ON d.routeId = r.routeId AND abs(d.cy - r.ty) <= 1 AND abs(d.cx - r.tx) <= 1),
cells AS (SELECT routeId, cy, cx, CAST(min((ty, tx))[1] AS BIGINT) AS stop_cell_lat,
                 CAST(min((ty, tx))[2] AS BIGINT) AS stop_cell_lon FROM reach GROUP BY ALL),
stops AS (SELECT routeId, stop_cell_lat, stop_cell_lon, sum(lat_sum) / sum(n) AS lat, sum(lon_sum) / sum(n) AS lon
          FROM cells JOIN dense USING (routeId, cy, cx) GROUP BY ALL)
"""

VEHICLE_STOP_DWELL_SQL = f"""
WITH RECURSIVE {_STOPS},
placed AS (
  SELECT t.id, t.record_id, epoch_us(t.event_time) AS t, t.event_time,
         CASE WHEN stop_cell_lat IS NOT NULL THEN concat_ws(':', t.routeId, stop_cell_lat, stop_cell_lon) END AS stop,
         t.routeId, stop_cell_lat, stop_cell_lon
  FROM track_reports t LEFT JOIN cells c
    ON c.routeId = t.routeId AND c.cy = floor(t.lat / 0.0005) AND c.cx = floor(t.lon / 0.0005)
  WHERE t.event_time IS NOT NULL),
marked AS (SELECT *, CASE WHEN stop = lag(stop) OVER w AND t - lag(t) OVER w <= 300e6 THEN 0 ELSE 1 END AS new
           FROM placed WINDOW w AS (PARTITION BY id ORDER BY t, record_id)),
runs AS (SELECT *, sum(new) OVER (PARTITION BY id ORDER BY t, record_id) AS visit FROM marked),
visits AS (SELECT id, visit, routeId, stop_cell_lat, stop_cell_lon, min(event_time) AS begin,
                  (max(t) - min(t)) / 1e6 AS seconds FROM runs WHERE stop IS NOT NULL GROUP BY ALL)
SELECT routeId, stop_cell_lat, stop_cell_lon, CAST(date_trunc('hour', begin) AS TIMESTAMP) AS hour, count(*) AS visits,
       count(DISTINCT id) AS vehicles, sum(seconds) AS dwell_seconds, max(seconds) AS max_dwell_seconds
FROM visits GROUP BY ALL
"""

STOP_REGISTER_CHECK_SQL = f"""
WITH RECURSIVE {_STOPS},
pairs AS (
  SELECT * FROM (
    SELECT r.stop_id, s.routeId, s.stop_cell_lat, s.stop_cell_lon,
           1000 * {_HAV.format(lat1="r.lat", lon1="r.lon", lat2="s.lat", lon2="s.lon")} AS distance_m
    FROM route_stops r JOIN stops s ON r.routeId = s.routeId) WHERE distance_m <= 100),
nearest AS (SELECT *, row_number() OVER (PARTITION BY stop_id ORDER BY distance_m, stop_cell_lat, stop_cell_lon) AS rn
            FROM pairs)
SELECT r.routeId, r.stop_id, n.stop_cell_lat, n.stop_cell_lon,
       CASE WHEN r.lat IS NULL OR r.lon IS NULL THEN 'no_position' WHEN n.stop_id IS NULL THEN 'not_found'
            ELSE 'confirmed' END AS status, n.distance_m
FROM route_stops r LEFT JOIN nearest n ON r.stop_id = n.stop_id AND n.rn = 1
UNION ALL
SELECT routeId, NULL, stop_cell_lat, stop_cell_lon, 'unlisted', NULL
FROM stops ANTI JOIN pairs USING (routeId, stop_cell_lat, stop_cell_lon)
"""

SCHEDULE_ADHERENCE_SQL = f"""
WITH a AS (
  SELECT c.call_id, min(t.event_time) AS arrival_time
  FROM stop_calls c JOIN route_stops s USING (stop_id) JOIN track_reports t ON t.id = c.id AND t.routeId = c.routeId
  WHERE epoch_us(t.event_time) - epoch_us(c.planned_time) BETWEEN -600e6 AND 1800e6
    AND 1000 * {_HAV.format(lat1="s.lat", lon1="s.lon", lat2="t.lat", lon2="t.lon")} <= 50
  GROUP BY 1)
SELECT c.call_id, c.id, c.routeId, c.stop_id, c.planned_time, a.arrival_time,
       (epoch_us(a.arrival_time) - epoch_us(c.planned_time)) / 1e6 AS delay_seconds,
       CASE WHEN s.lat IS NULL OR s.lon IS NULL THEN 'unknown_stop' WHEN a.arrival_time IS NULL THEN 'missed'
            ELSE 'arrived' END AS status
FROM stop_calls c LEFT JOIN route_stops s ON s.stop_id = c.stop_id LEFT JOIN a ON a.call_id = c.call_id
"""

RUNNING_TIMES_SQL = f"""
WITH a AS ({SCHEDULE_ADHERENCE_SQL}),
l AS (SELECT routeId, lag(stop_id) OVER w AS from_stop_id, stop_id AS to_stop_id,
             epoch_us(planned_time) - epoch_us(lag(planned_time) OVER w) AS planned,
             epoch_us(arrival_time) - epoch_us(lag(arrival_time) OVER w) AS running
      FROM a WINDOW w AS (PARTITION BY id, routeId ORDER BY planned_time, call_id))
SELECT routeId, from_stop_id, to_stop_id, count(*) AS runs, avg(planned) / 1e6 AS planned_seconds,
       avg(running) / 1e6 AS running_seconds, median(running) / 1e6 AS median_seconds
FROM l WHERE planned <= 1800e6 AND running IS NOT NULL GROUP BY ALL
"""
