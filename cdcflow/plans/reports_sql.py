"""Reference SQL (DuckDB dialect, tables as views) stating what the report jobs return."""

ROUTE_HOUR_METRICS_SQL = """
SELECT routeId, date_trunc('hour', event_time) AS hour, count(*) AS reports, count(DISTINCT id) AS vehicles,
       avg(kph) AS avg_kph, max(kph) AS max_kph
FROM vehicle_reports WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

MAP_GRID_COUNTS_SQL = """
SELECT CAST(floor(lat / 0.01) AS BIGINT) AS cell_lat, CAST(floor(lon / 0.01) AS BIGINT) AS cell_lon,
       count(*) AS reports, count(DISTINCT id) AS vehicles, avg(kph) AS avg_kph
FROM vehicle_reports GROUP BY 1, 2
"""

LATEST_VEHICLE_POSITIONS_SQL = """
SELECT id, record_id, routeId, directionId, kph, heading, lat, lon, secsSinceReport, event_time FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_time DESC NULLS LAST, record_id DESC) AS rn
  FROM vehicle_reports) t WHERE rn = 1
"""

BUSIEST_ROUTES_TOP10_SQL = """
SELECT CAST(row_number() OVER (ORDER BY reports DESC, routeId) AS INT) AS rank, routeId, reports,
       reports / (SELECT count(*) FROM vehicle_reports) AS share
FROM (SELECT routeId, count(*) AS reports FROM vehicle_reports GROUP BY 1) c
ORDER BY reports DESC, routeId LIMIT 10
"""

SPEED_HISTOGRAM_SQL = """
SELECT routeId, CAST(floor(kph / 10) * 10 AS INT) AS bucket, count(*) AS reports
FROM vehicle_reports GROUP BY 1, 2
"""

HEADING_SECTORS_SQL = """
SELECT routeId,
       CASE WHEN heading IS NULL OR heading < 0 OR heading >= 360 THEN 'unknown'
            ELSE ['N','NE','E','SE','S','SW','W','NW'][CAST(floor(((heading + 22.5) % 360) / 45) AS INT) + 1] END AS sector,
       count(*) AS reports
FROM vehicle_reports GROUP BY 1, 2
"""

DIRECTION_BALANCE_SQL = """
SELECT routeId, directionId, count(*) AS reports,
       count(*) / sum(count(*)) OVER (PARTITION BY routeId) AS share
FROM vehicle_reports GROUP BY 1, 2
"""

PREDICTABLE_SHARE_DAILY_SQL = """
SELECT routeId, CAST(event_time AS DATE) AS day, count(*) AS reports, count(predictable) AS flagged,
       CASE WHEN count(predictable) > 0 THEN count(*) FILTER (WHERE predictable = 1) / count(predictable) END
         AS predictable_share
FROM vehicle_reports WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

ACTIVE_VEHICLES_HOURLY_ROLLUP_SQL = """
SELECT routeId, date_trunc('hour', event_time) AS hour, count(DISTINCT id) AS vehicles
FROM vehicle_reports WHERE event_time IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT NULL, date_trunc('hour', event_time), count(DISTINCT id)
FROM vehicle_reports WHERE event_time IS NOT NULL GROUP BY 2
"""

ROUTE_EXTENT_SQL = """
SELECT routeId, count(*) AS reports, min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon,
       max(lon) AS max_lon, min(event_time) AS first_time, max(event_time) AS last_time
FROM vehicle_reports GROUP BY 1
"""

STALE_FIX_SHARE_SQL = """
SELECT routeId, CAST(event_time AS DATE) AS day, count(*) AS reports,
       count(*) FILTER (WHERE secsSinceReport > 120) AS stale,
       count(*) FILTER (WHERE secsSinceReport > 120) / count(*) AS stale_share, max(secsSinceReport) AS max_secs
FROM vehicle_reports WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

PREVIEW_ROWS_SQL = """
SELECT * FROM vehicle_reports ORDER BY record_id LIMIT 10
"""

SOURCE_TABLE_EXTRACT_SQL = """
SELECT record_id, id, routeId AS routeid, directionId AS directionid, kph, CAST(predictable AS INT) AS predictable,
       secsSinceReport AS secssincereport, heading, lat, lon, leadingVehicleId AS leadingvehicleid, event_time
FROM vehicle_reports
"""

MAP_TILE_PYRAMID_SQL = """
SELECT CAST(z AS INT) AS zoom, CAST(floor((lon + 180) / 360 * 2 ** z) AS BIGINT) AS tile_x,
       CAST(floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * 2 ** z) AS BIGINT) AS tile_y,
       count(*) AS reports, count(DISTINCT id) AS vehicles, avg(kph) AS avg_kph
FROM vehicle_reports, range(10, 17) AS levels(z)
WHERE lat BETWEEN -85.0511 AND 85.0511 AND lon >= -180 AND lon < 180 GROUP BY 1, 2, 3
"""
