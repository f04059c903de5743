"""Reference SQL (DuckDB dialect) for the feed jobs."""


def _int(field: str, cast: str = "INT") -> str:
    num = f"TRY_CAST(trim(o->>'$.{field}') AS DECIMAL(38, 10))"
    return f"TRY_CAST(CASE WHEN {num} = floor({num}) THEN {num} END AS {cast}) AS {field}"


_TYPED = f"""
r AS (SELECT DISTINCT * FROM feed_responses),
ok AS (SELECT *, CAST(body AS JSON) AS js FROM r
       WHERE http_status = 200 AND body IS NOT NULL AND trim(body) <> '' AND json_valid(body)),
v AS (SELECT path, fetched_at,
             CASE json_type(js, '$.vehicle') WHEN 'ARRAY' THEN js->'$.vehicle'
                  WHEN 'OBJECT' THEN json_array(js->'$.vehicle') END AS arr FROM ok),
e AS (SELECT path, fetched_at, CAST(unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS INT) AS position, arr
      FROM v WHERE arr IS NOT NULL),
x AS (SELECT path, fetched_at, position, json_extract(arr, '$[' || position || ']') AS o FROM e),
typed AS (
  SELECT path, position, fetched_at, {_int('id')}, {_int('routeId')}, o->>'$.directionId' AS directionId,
         CAST(CASE lower(trim(o->>'$.predictable')) WHEN 'true' THEN 1 WHEN 'false' THEN 0
              ELSE TRY_CAST(trim(o->>'$.predictable') AS SMALLINT) END AS SMALLINT) AS predictable,
         {_int('secsSinceReport')}, {_int('kph')}, {_int('heading')},
         TRY_CAST(trim(o->>'$.lat') AS DOUBLE) AS lat, TRY_CAST(trim(o->>'$.lon') AS DOUBLE) AS lon,
         {_int('leadingVehicleId')}
  FROM x),
feed AS (SELECT *, date_trunc('second', fetched_at) - to_seconds(secsSinceReport) AS fix_time FROM typed)
"""

READ_FEED_TYPED_SQL = f"WITH {_TYPED} SELECT * FROM feed"

FEED_PARSE_FAILURES_SQL = """
WITH r AS (SELECT DISTINCT * FROM feed_responses)
SELECT path, fetched_at, http_status,
       CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN body IS NULL OR trim(body) = '' THEN 'empty_body'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN json_type(CAST(body AS JSON), '$.vehicle') NOT IN ('ARRAY', 'OBJECT')
              OR json_type(CAST(body AS JSON), '$.vehicle') IS NULL
              OR (json_type(CAST(body AS JSON), '$.vehicle') = 'ARRAY'
                  AND json_array_length(CAST(body AS JSON), '$.vehicle') = 0) THEN 'no_vehicle' END AS reason
FROM r WHERE reason IS NOT NULL
"""

FEED_UNIQUE_FIXES_SQL = f"""WITH {_TYPED}
SELECT id, fix_time, arg_min(routeId, (secsSinceReport, fetched_at, path, position)) AS routeId,
       arg_min(kph, (secsSinceReport, fetched_at, path, position)) AS kph,
       arg_min(lat, (secsSinceReport, fetched_at, path, position)) AS lat,
       arg_min(lon, (secsSinceReport, fetched_at, path, position)) AS lon,
       arg_min(path, (secsSinceReport, fetched_at, path, position)) AS path, count(*) AS polls
FROM feed WHERE id IS NOT NULL AND fix_time IS NOT NULL GROUP BY 1, 2
"""

FEED_POLL_GAPS_SQL = """
WITH t AS (SELECT DISTINCT fetched_at FROM feed_responses
           WHERE http_status = 200 AND body IS NOT NULL AND trim(body) <> '' AND json_valid(body)),
s AS (SELECT lag(fetched_at) OVER (ORDER BY fetched_at) AS gap_start, fetched_at AS gap_end FROM t)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM s WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 600e6
"""

FEED_TO_SOURCE_INGEST_SQL = f"""WITH {_TYPED}
SELECT row_number() OVER (ORDER BY fetched_at, path, position) AS record_id, id, routeId, directionId, predictable,
       secsSinceReport, kph, heading, lat, lon, leadingVehicleId, date_trunc('second', fetched_at) AS event_time
FROM feed WHERE id IS NOT NULL AND routeId IS NOT NULL AND secsSinceReport IS NOT NULL AND kph IS NOT NULL
  AND lat IS NOT NULL AND lon IS NOT NULL
"""

FEED_TO_LAKE_END_TO_END_SQL = f"""WITH {_TYPED}
SELECT row_number() OVER (ORDER BY fetched_at, path, position) AS record_id, id, routeId AS routeid,
       directionId AS directionid, kph, CAST(predictable AS INT) AS predictable, secsSinceReport AS secssincereport,
       heading, lat, lon, leadingVehicleId AS leadingvehicleid, date_trunc('second', fetched_at) AS event_time,
       CAST(1 AS BIGINT) AS dedup
FROM feed WHERE id IS NOT NULL AND routeId IS NOT NULL AND secsSinceReport IS NOT NULL AND kph IS NOT NULL
  AND lat IS NOT NULL AND lon IS NOT NULL
"""

FEED_STREAM_INGEST_SQL = f"""WITH {_TYPED},
f AS ({FEED_PARSE_FAILURES_SQL}),
c AS (SELECT *, id IS NOT NULL AND routeId IS NOT NULL AND secsSinceReport IS NOT NULL AND kph IS NOT NULL
        AND lat IS NOT NULL AND lon IS NOT NULL AS complete FROM typed),
n AS (SELECT path, count(*) FILTER (WHERE complete) AS appended, count(*) FILTER (WHERE NOT complete) AS skipped FROM c GROUP BY 1),
s AS (SELECT date_trunc('hour', fetched_at) AS hour, count(DISTINCT id) AS vehicles FROM c WHERE complete GROUP BY 1)
SELECT date_trunc('hour', p.fetched_at) AS hour, count(*) AS responses, count(f.path) AS failed,
       CAST(coalesce(sum(appended), 0) AS BIGINT) AS appended, CAST(coalesce(sum(skipped), 0) AS BIGINT) AS skipped,
       coalesce(any_value(vehicles), 0) AS vehicles
FROM (SELECT DISTINCT path, fetched_at FROM feed_responses) p LEFT JOIN f USING (path) LEFT JOIN n USING (path)
LEFT JOIN s ON s.hour = date_trunc('hour', p.fetched_at) GROUP BY 1
"""
