"""Reference SQL (DuckDB dialect) for jobs over the change topic.

`MESSAGES` decodes each distinct message with DuckDB's JSON functions; a
numeric image field holding another JSON type makes the message malformed.
"""

_INT_FIELDS = ["record_id", "id", "routeId", "predictable", "secsSinceReport", "kph", "heading",
               "leadingVehicleId", "event_time"]

_WRONG_TYPE = " OR ".join(
    [f"coalesce(json_type(js, '$.payload.{img}.{f}') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)"
     for img in ("before", "after") for f in _INT_FIELDS]
    + [f"coalesce(json_type(js, '$.payload.{img}.{f}') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)"
       for img in ("before", "after") for f in ("lat", "lon")])


def _img(field: str, cast: str) -> str:
    return (f"TRY_CAST(CASE WHEN op = 'd' THEN js->>'$.payload.before.{field}' "
            f"ELSE js->>'$.payload.after.{field}' END AS {cast})")


MESSAGES = f"""
raw AS (SELECT DISTINCT "partition" AS partition, "offset" AS "offset", "timestamp" AS ts, value FROM change_events),
j AS (SELECT *, value IS NULL AS tomb,
             CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN CAST(decode(value) AS JSON) END AS js
      FROM raw),
m0 AS (SELECT *, NOT tomb AND (js IS NULL OR {_WRONG_TYPE}) AS malformed,
              json_type(js, '$.payload') = 'OBJECT' AS has_payload,
              js->>'$.payload.op' AS op FROM j),
msgs AS (
  SELECT partition, "offset", ts, tomb, malformed, coalesce(has_payload, false) AS has_payload, op, js,
    {_img('record_id', 'BIGINT')} AS img_key,
    {_img('directionId', 'VARCHAR')} AS img_dir,
    ({_img('id', 'BIGINT')} IS NULL OR {_img('routeId', 'BIGINT')} IS NULL
      OR {_img('secsSinceReport', 'BIGINT')} IS NULL OR {_img('kph', 'BIGINT')} IS NULL
      OR {_img('lat', 'DOUBLE')} IS NULL OR {_img('lon', 'DOUBLE')} IS NULL) AS img_nulls
  FROM m0),
cls AS (
  SELECT *, CASE WHEN tomb THEN 'tombstone' WHEN malformed THEN 'malformed' WHEN NOT has_payload THEN 'no_payload'
                 WHEN op IS NULL OR op NOT IN ('c', 'r', 'u', 'd') THEN 'unknown_op'
                 WHEN img_key IS NULL THEN 'null_key' WHEN img_nulls THEN 'not_null'
                 WHEN length(img_dir) > 40 THEN 'too_long' ELSE 'ok' END AS reason
  FROM msgs)
"""

_AFTER_COLS = """
  CAST(js->>'$.payload.after.record_id' AS BIGINT) AS record_id, CAST(js->>'$.payload.after.id' AS INT) AS id,
  CAST(js->>'$.payload.after.routeId' AS INT) AS routeid, js->>'$.payload.after.directionId' AS directionid,
  CAST(js->>'$.payload.after.kph' AS INT) AS kph, CAST(js->>'$.payload.after.predictable' AS INT) AS predictable,
  CAST(js->>'$.payload.after.secsSinceReport' AS INT) AS secssincereport,
  CAST(js->>'$.payload.after.heading' AS INT) AS heading, CAST(js->>'$.payload.after.lat' AS DOUBLE) AS lat,
  CAST(js->>'$.payload.after.lon' AS DOUBLE) AS lon,
  CAST(js->>'$.payload.after.leadingVehicleId' AS INT) AS leadingvehicleid,
  make_timestamp(CAST(js->>'$.payload.after.event_time' AS BIGINT) * 1000) AS event_time
"""

_POS = """js->>'$.payload.source.file' AS source_file, CAST(js->>'$.payload.source.pos' AS BIGINT) AS source_pos,
  CAST(js->>'$.payload.source.row' AS INT) AS source_row, CAST(js->>'$.payload.source.server_id' AS BIGINT) AS server_id"""

CLASSIFY_CHANGES_SQL = f"WITH {MESSAGES} SELECT partition, \"offset\", CASE WHEN has_payload THEN op END AS op, reason FROM cls WHERE NOT tomb"

AFTER_IMAGES_SQL = f"""WITH {MESSAGES}
SELECT partition, "offset", op, js->>'$.payload.source.file' AS source_file,
       CAST(js->>'$.payload.source.pos' AS BIGINT) AS source_pos, CAST(js->>'$.payload.source.row' AS INT) AS source_row,
       {_AFTER_COLS}
FROM cls WHERE reason = 'ok' AND op IN ('c', 'r', 'u')
"""

CHANGE_QUARANTINE_SQL = f"""WITH {MESSAGES}
SELECT partition, "offset", reason, decode(raw.value) AS value FROM cls JOIN raw USING (partition, "offset")
WHERE NOT tomb AND reason <> 'ok'
"""

_BATCHED = """batched AS (
  SELECT c.*, l.batch_id FROM cls c JOIN offset_log l
    ON c.partition = l.partition AND c."offset" >= l.start_offset AND c."offset" < l.end_offset)"""

REJECT_COUNTS_PER_BATCH_SQL = f"""WITH {MESSAGES}, {_BATCHED}
SELECT batch_id, reason AS outcome, count(*) AS messages FROM batched GROUP BY 1, 2
"""

CAPTURE_LAG_HOURLY_SQL = f"""WITH {MESSAGES},
l AS (SELECT CAST(js->>'$.payload.ts_ms' AS BIGINT) AS t, CAST(js->>'$.payload.source.ts_ms' AS BIGINT) AS s
      FROM cls WHERE has_payload)
SELECT date_trunc('hour', make_timestamp(s * 1000)) AS hour, count(*) AS messages, avg(t - s) AS avg_lag_ms,
       max(t - s) AS max_lag_ms, count(*) FILTER (WHERE t - s > 300000) AS late
FROM l WHERE t IS NOT NULL AND s IS NOT NULL GROUP BY 1
"""

_OK_UPSERTS = f"""ups AS (
  SELECT partition, "offset", {_POS}, CAST(js->>'$.payload.after.event_time' AS BIGINT) AS et, {_AFTER_COLS}
  FROM cls WHERE reason = 'ok' AND op IN ('c', 'r', 'u'))"""

_SERVING = ("record_id, id, routeid, directionid, kph, predictable, secssincereport, heading, lat, lon, "
            "leadingvehicleid, event_time")

CHANGE_LOG_BACKFILL_SQL = f"""WITH {MESSAGES}, {_OK_UPSERTS}
SELECT {_SERVING} FROM (
  SELECT *, row_number() OVER (PARTITION BY routeid, record_id
                               ORDER BY et DESC NULLS LAST, source_file DESC, source_pos DESC, source_row DESC) AS rn
  FROM ups) t WHERE rn = 1
"""

CDC_STREAM_TO_LAKE_SQL = f"""WITH {MESSAGES}, {_OK_UPSERTS},
b AS (SELECT u.*, l.batch_id FROM ups u JOIN offset_log l
        ON u.partition = l.partition AND u."offset" >= l.start_offset AND u."offset" < l.end_offset)
SELECT {_SERVING} FROM (
  SELECT *, row_number() OVER (PARTITION BY routeid, record_id
            ORDER BY batch_id DESC, et DESC NULLS LAST, source_file DESC, source_pos DESC, source_row DESC) AS rn
  FROM b) t WHERE rn = 1
"""

_MIRROR = """SELECT {serving} FROM (
  SELECT {pos}, op, {after},
         row_number() OVER (PARTITION BY img_key ORDER BY CAST(js->>'$.payload.source.server_id' AS BIGINT) DESC,
           js->>'$.payload.source.file' DESC, CAST(js->>'$.payload.source.pos' AS BIGINT) DESC,
           CAST(js->>'$.payload.source.row' AS INT) DESC) AS rn
  FROM cls WHERE reason = 'ok' {extra}) t WHERE rn = 1 AND op <> 'd'
"""

CDC_STREAM_MIRROR_SQL = f"WITH {MESSAGES} " + _MIRROR.format(serving=_SERVING, pos=_POS, after=_AFTER_COLS, extra="")

POINT_IN_TIME_STATE_SQL = f"WITH {MESSAGES} " + _MIRROR.format(
    serving=_SERVING, pos=_POS, after=_AFTER_COLS,
    extra="AND CAST(js->>'$.payload.source.ts_ms' AS BIGINT) < epoch_ms(TIMESTAMP '2024-03-15 00:00:00')")

_IDS = """js->>'$.payload.source.file' AS source_file, TRY_CAST(js->>'$.payload.source.pos' AS BIGINT) AS source_pos,
  TRY_CAST(js->>'$.payload.source.row' AS INT) AS source_row,
  TRY_CAST(js->>'$.payload.source.server_id' AS BIGINT) AS server_id"""

DECODE_CHANGE_ENVELOPE_SQL = f"""WITH {MESSAGES}
SELECT partition, "offset", op, TRY_CAST(js->>'$.payload.ts_ms' AS BIGINT) AS ts_ms,
       TRY_CAST(js->>'$.payload.source.ts_ms' AS BIGINT) AS source_ts_ms, js->>'$.payload.source.snapshot' AS snapshot,
       js->>'$.payload.source.file' AS source_file, TRY_CAST(js->>'$.payload.source.pos' AS BIGINT) AS source_pos,
       TRY_CAST(js->>'$.payload.source.row' AS INT) AS source_row,
       TRY_CAST(js->>'$.payload.source.server_id' AS BIGINT) AS server_id,
       TRY_CAST(js->>'$.payload.before.record_id' AS BIGINT) AS before_record_id,
       TRY_CAST(js->>'$.payload.after.record_id' AS BIGINT) AS after_record_id
FROM cls WHERE has_payload
"""

CHANGE_COUNTS_PER_BATCH_SQL = f"""WITH {MESSAGES}, {_BATCHED},
c AS (SELECT batch_id,
        count(*) FILTER (WHERE reason = 'ok' AND op = 'c') AS inserts,
        count(*) FILTER (WHERE reason = 'ok' AND op = 'r') AS snapshots,
        count(*) FILTER (WHERE reason = 'ok' AND op = 'u') AS updates,
        count(*) FILTER (WHERE reason = 'ok' AND op = 'd') AS deletes,
        count(*) FILTER (WHERE tomb) AS tombstones,
        count(*) FILTER (WHERE NOT tomb AND reason <> 'ok') AS rejected,
        count(DISTINCT img_key) FILTER (WHERE reason = 'ok') AS keys
      FROM batched GROUP BY 1),
b AS (SELECT batch_id, bool_and(committed) AS committed FROM offset_log GROUP BY 1)
SELECT b.batch_id, coalesce(inserts, 0), coalesce(snapshots, 0), coalesce(updates, 0), coalesce(deletes, 0),
       coalesce(tombstones, 0), coalesce(rejected, 0), coalesce(keys, 0), committed
FROM b LEFT JOIN c USING (batch_id)
"""

ROUTE_CHANGE_VOLUME_PER_BATCH_SQL = f"""WITH {MESSAGES}, {_BATCHED},
ok AS (SELECT batch_id, img_key, TRY_CAST(CASE WHEN op = 'd' THEN js->>'$.payload.before.routeId'
                                          ELSE js->>'$.payload.after.routeId' END AS INT) AS routeid
       FROM batched WHERE reason = 'ok')
SELECT batch_id, routeid, count(*) AS changes, count(DISTINCT img_key) AS keys,
       count(*) / sum(count(*)) OVER (PARTITION BY batch_id) AS share
FROM ok GROUP BY 1, 2
"""

PRECOMBINE_BATCHES_SQL = f"""WITH {MESSAGES}, {_OK_UPSERTS},
b AS (SELECT u.*, l.batch_id FROM ups u JOIN offset_log l
        ON u.partition = l.partition AND u."offset" >= l.start_offset AND u."offset" < l.end_offset)
SELECT batch_id, partition, "offset", {_SERVING} FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, routeid, record_id
            ORDER BY et DESC NULLS LAST, source_file DESC, source_pos DESC, source_row DESC, "offset" DESC) AS rn
  FROM b) t WHERE rn = 1
"""

REDELIVERED_CHANGES_SQL = f"""WITH {MESSAGES},
c AS (SELECT partition, "offset", {_IDS}, op, img_key FROM cls WHERE has_payload),
w AS (SELECT *, min("offset") OVER g AS first_offset, count(*) OVER g AS copies FROM c
      WINDOW g AS (PARTITION BY partition, server_id, source_file, source_pos, source_row, op, img_key))
SELECT partition, "offset", first_offset, copies FROM w WHERE "offset" > first_offset
"""

_CHANGES = f"""ch AS (
  SELECT server_id, source_file, source_pos, source_row, op, img_key AS record_id,
         arg_min(js, ("partition", "offset")) AS js
  FROM (SELECT *, {_IDS} FROM cls WHERE reason = 'ok') o
  GROUP BY ALL)"""

ROUTE_MOVES_SQL = f"""WITH {MESSAGES}, {_CHANGES}
SELECT record_id, source_file, source_pos, TRY_CAST(js->>'$.payload.before.routeId' AS INT) AS old_route,
       TRY_CAST(js->>'$.payload.after.routeId' AS INT) AS new_route,
       make_timestamp(TRY_CAST(js->>'$.payload.after.event_time' AS BIGINT) * 1000) AS event_time
FROM ch WHERE op = 'u' AND old_route IS NOT NULL AND new_route IS NOT NULL AND old_route <> new_route
"""

KEY_CHANGE_HISTORY_SQL = f"""WITH {MESSAGES}, {_CHANGES},
r AS (SELECT record_id, TRY_CAST(js->>'$.payload.before.routeId' AS INT) AS route FROM ch
      UNION ALL SELECT record_id, TRY_CAST(js->>'$.payload.after.routeId' AS INT) FROM ch)
SELECT record_id,
       arg_min(op, (source_file, source_pos, source_row, op)) AS first_op,
       count(*) FILTER (WHERE op = 'u') AS updates,
       arg_max(op, (source_file, source_pos, source_row, op)) = 'd' AS deleted,
       (SELECT count(DISTINCT route) FROM r WHERE r.record_id = ch.record_id) AS routes,
       arg_min(source_file, (source_file, source_pos, source_row, op)) AS first_pos_file,
       arg_min(source_pos, (source_file, source_pos, source_row, op)) AS first_pos,
       arg_max(source_file, (source_file, source_pos, source_row, op)) AS last_pos_file,
       arg_max(source_pos, (source_file, source_pos, source_row, op)) AS last_pos
FROM ch GROUP BY record_id
"""

_IMG_EQ = " AND ".join(
    f"(js->'$.payload.before.{f}') IS NOT DISTINCT FROM (prev->'$.payload.after.{f}')"
    for f in ["record_id", "id", "routeId", "directionId", "predictable", "secsSinceReport", "kph", "heading",
              "lat", "lon", "leadingVehicleId", "event_time"])

BEFORE_IMAGE_MISMATCHES_SQL = f"""WITH {MESSAGES},
ch AS (SELECT server_id, source_file, source_pos, source_row, op, img_key AS record_id, any_value(js) AS js
       FROM (SELECT *, {_IDS} FROM cls WHERE has_payload AND op IN ('c', 'r', 'u', 'd')) o GROUP BY ALL),
s AS (SELECT *, lag(js) OVER (PARTITION BY record_id ORDER BY source_file, source_pos, source_row) AS prev,
             row_number() OVER (PARTITION BY record_id ORDER BY source_file, source_pos, source_row) AS rn FROM ch)
SELECT record_id, op, source_file, source_pos, rn > 1 AS has_previous
FROM s WHERE op IN ('u', 'd') AND (rn = 1 OR NOT ({_IMG_EQ}))
"""

OUT_OF_ORDER_UPDATES_SQL = f"""WITH {MESSAGES}, {_CHANGES},
s AS (SELECT record_id, op, source_file, source_pos,
             make_timestamp(TRY_CAST(js->>'$.payload.after.event_time' AS BIGINT) * 1000) AS event_time,
             lag(make_timestamp(TRY_CAST(js->>'$.payload.after.event_time' AS BIGINT) * 1000))
               OVER (PARTITION BY record_id ORDER BY source_file, source_pos, source_row) AS previous_event_time
      FROM ch WHERE op IN ('c', 'r', 'u'))
SELECT record_id, source_file, source_pos, event_time, previous_event_time,
       CAST(floor((epoch_us(previous_event_time) - epoch_us(event_time)) / 1e6) AS BIGINT) AS back_seconds
FROM s WHERE op = 'u' AND event_time < previous_event_time
"""

STREAM_START_LATEST_SQL = f"""WITH {MESSAGES}, {_OK_UPSERTS},
starts AS (SELECT partition, min("offset") AS s FROM raw WHERE ts >= TIMESTAMPTZ '2024-03-10 00:00:00+00' GROUP BY 1),
b AS (SELECT u.*, l.batch_id FROM ups u JOIN starts st ON u.partition = st.partition AND u."offset" >= st.s
      JOIN offset_log l ON u.partition = l.partition AND u."offset" >= l.start_offset AND u."offset" < l.end_offset)
SELECT {_SERVING} FROM (
  SELECT *, row_number() OVER (PARTITION BY routeid, record_id
            ORDER BY batch_id DESC, et DESC NULLS LAST, source_file DESC, source_pos DESC, source_row DESC) AS rn
  FROM b) t WHERE rn = 1
"""

STREAM_ROUTE_MINUTE_COUNTS_SQL = f"""WITH {MESSAGES},
c AS (SELECT DISTINCT {_IDS}, img_key,
             TRY_CAST(js->>'$.payload.after.routeId' AS INT) AS routeid, TRY_CAST(js->>'$.payload.after.id' AS INT) AS id,
             TRY_CAST(js->>'$.payload.after.kph' AS INT) AS kph,
             make_timestamp(TRY_CAST(js->>'$.payload.after.event_time' AS BIGINT) * 1000) AS t
      FROM cls WHERE reason = 'ok' AND op IN ('c', 'r') AND js->>'$.payload.after.event_time' IS NOT NULL)
SELECT routeid, date_trunc('minute', t) AS minute, count(*) AS reports, count(DISTINCT id) AS vehicles,
       avg(kph) AS avg_kph
FROM c GROUP BY 1, 2
"""

STREAM_LATEST_POSITIONS_SQL = f"""WITH {MESSAGES}
SELECT id, record_id, routeid, kph, lat, lon, event_time FROM (
  SELECT {_AFTER_COLS}, row_number() OVER (PARTITION BY TRY_CAST(js->>'$.payload.after.id' AS INT)
      ORDER BY TRY_CAST(js->>'$.payload.after.event_time' AS BIGINT) DESC NULLS LAST,
               js->>'$.payload.source.file' DESC, TRY_CAST(js->>'$.payload.source.pos' AS BIGINT) DESC,
               TRY_CAST(js->>'$.payload.source.row' AS INT) DESC) AS rn
  FROM cls WHERE reason = 'ok' AND op IN ('c', 'r', 'u')) t WHERE rn = 1
"""

STREAM_CHANGE_RATE_HOURLY_SQL = f"""WITH {MESSAGES}
SELECT date_trunc('hour', c.ts) AS hour,
       CASE WHEN tomb THEN 'tombstone' WHEN reason = 'ok' THEN op ELSE 'rejected' END AS kind,
       count(*) AS messages, CAST(coalesce(sum(octet_length(r.value)), 0) AS BIGINT) AS bytes
FROM cls c JOIN raw r USING (partition, "offset") GROUP BY 1, 2
"""

STREAM_LATE_CHANGES_SQL = f"""WITH {MESSAGES}
SELECT partition, "offset", op, img_key AS record_id,
       epoch_ms(ts) - TRY_CAST(js->>'$.payload.source.ts_ms' AS BIGINT) AS delay_ms
FROM cls WHERE has_payload AND js->>'$.payload.source.ts_ms' IS NOT NULL
  AND epoch_ms(ts) - TRY_CAST(js->>'$.payload.source.ts_ms' AS BIGINT) > 300000
"""

POLICY_DIVERGENCE_SQL = f"""WITH {MESSAGES}, {_OK_UPSERTS},
b AS (SELECT u.*, l.batch_id FROM ups u JOIN offset_log l
        ON u.partition = l.partition AND u."offset" >= l.start_offset AND u."offset" < l.end_offset),
p AS (SELECT {_SERVING} FROM (
  SELECT *, row_number() OVER (PARTITION BY routeid, record_id
            ORDER BY batch_id DESC, et DESC NULLS LAST, source_file DESC, source_pos DESC, source_row DESC) AS rn
  FROM b) t WHERE rn = 1),
m AS ({_MIRROR.format(serving=_SERVING, pos=_POS, after=_AFTER_COLS, extra="")}),
pa AS (SELECT record_id, count(*) AS routes, any_value(p) AS row FROM p GROUP BY 1),
pm AS (SELECT coalesce(pa.record_id, m.record_id) AS record_id, pa.routes, pa.row AS prow, m AS mrow,
             m.record_id IS NULL AS no_m
      FROM pa FULL OUTER JOIN m ON pa.record_id = m.record_id)
SELECT record_id,
       CASE WHEN no_m THEN 'missing_in_mirror' WHEN prow IS NULL THEN 'missing_in_precombine'
            WHEN routes > 1 THEN 'extra_route' WHEN prow IS DISTINCT FROM mrow THEN 'values_differ' END AS kind
FROM pm WHERE kind IS NOT NULL
"""

LAKE_FRESHNESS_SQL = f"""
WITH {MESSAGES},
stored AS (SELECT routeid, max(version) AS version FROM lake_files WHERE complete GROUP BY 1),
captured AS (
  SELECT {_img('routeId', 'INT')} AS routeid, max(CAST(js->>'$.payload.source.ts_ms' AS BIGINT)) AS ms
  FROM cls WHERE reason = 'ok' GROUP BY 1),
both_sides AS (
  SELECT coalesce(s.routeid, c.routeid) AS routeid, version, ms,
         try_strptime(CAST(version AS VARCHAR), '%Y%m%d%H%M%S') AS commit_time
  FROM stored s FULL JOIN captured c ON s.routeid = c.routeid)
SELECT routeid, version, commit_time, make_timestamp(ms * 1000) AS newest_change,
       (ms * 1000 - epoch_us(commit_time)) / 1e6 AS lag_seconds
FROM both_sides
"""

# The mirror load, had the limit for direction tags been 120 characters from the start.
QUARANTINE_REPLAY_SQL = f"""
SELECT *, coalesce(length(directionid) > 40, false) AS replayed
FROM ({CDC_STREAM_MIRROR_SQL.replace("length(img_dir) > 40", "length(img_dir) > 120")})
"""

ANY_TABLE_STREAM_TO_LAKE_SQL = """
WITH j AS (SELECT CAST(decode(value) AS JSON) AS js FROM fleet_changes WHERE value IS NOT NULL AND json_valid(decode(value))),
c AS (SELECT js->>'$.payload.op' AS op, js->'$.payload.source' AS src,
             CASE WHEN js->>'$.payload.op' = 'd' THEN js->'$.payload.before' ELSE js->'$.payload.after' END AS img FROM j),
r AS (SELECT *, row_number() OVER (PARTITION BY CAST(img->>'vehicle_no' AS BIGINT) ORDER BY
               CAST(src->>'server_id' AS BIGINT) DESC, src->>'file' DESC, CAST(src->>'pos' AS BIGINT) DESC,
               CAST(src->>'row' AS INT) DESC) AS rn
      FROM c WHERE op IN ('c', 'r', 'u', 'd') AND img->>'vehicle_no' IS NOT NULL)
SELECT CAST(img->>'vehicle_no' AS BIGINT) AS vehicle_no, img->>'plate' AS plate, img->>'depot' AS depot,
       CAST(img->>'seats' AS BIGINT) AS seats, CAST(img->>'length_m' AS DOUBLE) AS length_m,
       CAST(img->>'electric' AS BOOLEAN) AS electric, img->>'note' AS note,
       CAST(img->>'changed_at' AS BIGINT) AS changed_at, img->>'ramp' AS ramp
FROM r WHERE rn = 1 AND op <> 'd'
"""

LIVE_ROUTE_DASHBOARD_SQL = f"""
SELECT routeid, date_trunc('hour', event_time) AS hour, count(*) AS reports, count(DISTINCT id) AS vehicles, avg(kph) AS avg_kph
FROM ({CDC_STREAM_MIRROR_SQL}) WHERE event_time IS NOT NULL GROUP BY ALL
"""

FLEET_HISTORY_SQL = """
WITH j AS (SELECT CAST(decode(value) AS JSON) AS js FROM fleet_changes WHERE value IS NOT NULL AND json_valid(decode(value))),
c AS (SELECT DISTINCT js->>'$.payload.op' AS op, js->'$.payload.source' AS src,
             CASE WHEN js->>'$.payload.op' = 'd' THEN js->'$.payload.before' ELSE js->'$.payload.after' END AS img FROM j),
r AS (SELECT op, img, epoch_ms(CAST(src->>'ts_ms' AS BIGINT)) AS valid_from,
             lead(epoch_ms(CAST(src->>'ts_ms' AS BIGINT))) OVER w AS valid_to, lead(op) OVER w IS NULL AS is_current,
             count(*) FILTER (WHERE op <> 'd') OVER (w ROWS UNBOUNDED PRECEDING) AS version
      FROM c WHERE op IN ('c', 'r', 'u', 'd') AND img->>'vehicle_no' IS NOT NULL
      WINDOW w AS (PARTITION BY CAST(img->>'vehicle_no' AS BIGINT) ORDER BY CAST(src->>'server_id' AS BIGINT), src->>'file',
                   CAST(src->>'pos' AS BIGINT), CAST(src->>'row' AS INT)))
SELECT CAST(img->>'vehicle_no' AS BIGINT) AS vehicle_no, CAST(version AS INT) AS version, valid_from, valid_to, is_current,
       img->>'plate' AS plate, img->>'depot' AS depot, CAST(img->>'seats' AS BIGINT) AS seats,
       CAST(img->>'length_m' AS DOUBLE) AS length_m, CAST(img->>'electric' AS BOOLEAN) AS electric, img->>'note' AS note,
       CAST(img->>'changed_at' AS BIGINT) AS changed_at, img->>'ramp' AS ramp
FROM r WHERE op <> 'd'
"""
