"""Reference SQL (DuckDB dialect) for the jobs over the lake's files."""

_SERVING = ("record_id, id, routeid, directionid, kph, predictable, secssincereport, heading, lat, lon, "
            "leadingvehicleid, event_time")

ALL_VERSIONS_SCAN_SQL = f"SELECT version, {_SERVING} FROM lake_files WHERE complete"

LAKE_CURRENT_ROWS_SQL = f"""
SELECT DISTINCT f.version, {', '.join('f.' + c for c in _SERVING.split(', '))}
FROM lake_files f JOIN (SELECT routeid, max(version) AS v FROM lake_files WHERE complete GROUP BY 1) n
  ON f.routeid = n.routeid AND f.version = n.v
WHERE f.complete
"""

SERVING_DEDUP_ORDERED_SQL = f"""
SELECT {_SERVING}, CAST(1 AS BIGINT) AS dedup FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY version DESC, event_time DESC NULLS LAST,
                                routeid DESC) AS rn
  FROM (SELECT DISTINCT * FROM lake_files WHERE complete) d) t
WHERE rn = 1 ORDER BY record_id
"""

INCOMPLETE_VERSIONS_SQL = """
SELECT i.routeid, i.version, i.rows,
       EXISTS (SELECT 1 FROM lake_files c WHERE c.complete AND c.routeid = i.routeid AND c.version > i.version)
         AS newer_complete
FROM (SELECT routeid, version, count(*) AS rows FROM lake_files WHERE NOT complete GROUP BY 1, 2) i
"""

RETENTION_CANDIDATES_SQL = """
WITH f AS (SELECT routeid, version, bool_or(complete) AS complete, count(*) AS rows FROM lake_files GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY routeid ORDER BY version DESC) AS rk FROM f WHERE complete),
n AS (SELECT routeid, max(version) AS newest FROM f WHERE complete GROUP BY 1)
SELECT routeid, version, 'superseded' AS reason, rows FROM r WHERE rk > 2
UNION ALL
SELECT f.routeid, f.version, 'incomplete', f.rows FROM f JOIN n USING (routeid)
WHERE NOT f.complete AND f.version < n.newest
"""

_CHANGED = " OR ".join(f"c.{c} IS DISTINCT FROM o.{c}" for c in (
    "id", "directionid", "kph", "predictable", "secssincereport", "heading", "lat", "lon", "leadingvehicleid",
    "event_time"))

_DIFF_CTES = f"""
d AS (SELECT DISTINCT version, {_SERVING} FROM lake_files WHERE complete),
rows AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY routeid, version, record_id
                                                   ORDER BY event_time DESC NULLS LAST, id DESC NULLS LAST,
                                                   directionid DESC NULLS LAST, kph DESC NULLS LAST,
                                                   predictable DESC NULLS LAST, secssincereport DESC NULLS LAST,
                                                   heading DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST,
                                                   leadingvehicleid DESC NULLS LAST) AS rn FROM d) t WHERE rn = 1),
pairs AS (SELECT routeid, version, lag(version) OVER (PARTITION BY routeid ORDER BY version) AS prev
          FROM (SELECT DISTINCT routeid, version FROM rows) f),
old AS (SELECT r.*, p.version AS next_version FROM pairs p JOIN rows r ON r.routeid = p.routeid AND r.version = p.prev),
diff AS (
  SELECT coalesce(c.routeid, o.routeid) AS routeid, coalesce(c.version, o.next_version) AS version,
         coalesce(c.record_id, o.record_id) AS record_id,
         CASE WHEN o.record_id IS NULL THEN 'c' WHEN c.record_id IS NULL THEN 'd' ELSE 'u' END AS op
  FROM rows c FULL OUTER JOIN old o
    ON c.routeid = o.routeid AND c.version = o.next_version AND c.record_id = o.record_id
  WHERE o.record_id IS NULL OR c.record_id IS NULL OR {_CHANGED})
"""

LAKE_VERSION_DIFF_SQL = f"WITH {_DIFF_CTES} SELECT routeid, version, record_id, op FROM diff"

WRITE_AMPLIFICATION_SQL = f"""WITH {_DIFF_CTES},
w AS (SELECT version, count(DISTINCT routeid) AS routes, count(*) AS rows_written FROM d GROUP BY 1),
c AS (SELECT version, count(*) AS rows_changed FROM diff WHERE op IN ('c', 'u') GROUP BY 1)
SELECT version, routes, rows_written, coalesce(rows_changed, 0) AS rows_changed,
       CASE WHEN coalesce(rows_changed, 0) > 0 THEN rows_written / rows_changed END AS amplification
FROM w LEFT JOIN c USING (version)
"""

SERVING_COPY_CONFLICTS_SQL = f"""
WITH v AS (SELECT record_id, count(*) AS n, min(version) AS lo, max(version) AS hi
           FROM lake_files WHERE complete
           GROUP BY record_id, id, routeid, directionid, kph, predictable, secssincereport, heading, lat, lon,
                    leadingvehicleid, event_time)
SELECT record_id, sum(n) AS copies, count(*) AS distinct_rows, min(lo) AS first_version, max(hi) AS last_version
FROM v GROUP BY record_id HAVING count(*) > 1
"""

SERVING_NEW_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT version FROM lake_files)
SELECT v.version, count(DISTINCT CASE WHEN f.version = v.version THEN f.routeid END) AS folders_added,
       count(f.version) AS table_rows, count(DISTINCT f.record_id) AS view_rows
FROM v LEFT JOIN (SELECT * FROM lake_files WHERE complete) f ON f.version <= v.version
GROUP BY v.version
"""

LAKE_RETENTION_APPLY_SQL = f"""
WITH gone AS ({RETENTION_CANDIDATES_SQL}),
g AS (SELECT routeid, count(*) AS folders, sum(rows) AS rows FROM gone GROUP BY 1),
cur AS (SELECT routeid, max(version) AS version, count(*) AS rows FROM ({LAKE_CURRENT_ROWS_SQL}) GROUP BY 1),
f AS (SELECT routeid, count(DISTINCT version) AS folders FROM lake_files GROUP BY 1)
SELECT f.routeid, coalesce(g.folders, 0) AS folders_deleted, CAST(coalesce(g.rows, 0) AS BIGINT) AS rows_deleted,
       f.folders - coalesce(g.folders, 0) AS folders_left, cur.version AS current_version,
       coalesce(cur.rows, 0) AS current_rows, true AS unchanged
FROM f LEFT JOIN g ON f.routeid = g.routeid LEFT JOIN cur ON f.routeid = cur.routeid
"""

LAKE_MAP_WINDOW_SQL = f"""
SELECT * FROM ({LAKE_CURRENT_ROWS_SQL}) WHERE lat >= 45.66 AND lat < 45.70 AND lon >= -73.80 AND lon < -73.70
  AND event_time >= TIMESTAMP '2024-03-11' AND event_time < TIMESTAMP '2024-03-18'
"""
