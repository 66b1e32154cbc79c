"""Expected-result SQL for the table reports, an independent statement of what they return.

Each constant is a DuckDB query over the landing tables registered as views
under their own names (chat_rows, comment_rows, landing_objects,
comment_base, scheduled_runs). Tests run the Spark report and the matching
query over the same Parquet files and compare the rows.

``VALID_CHAT`` and ``VALID_COMMENTS`` state the validity rule once: exactly
four fields (no extra fields), no null named field, and time text of the
accepted form that denotes a real instant, with no zone meaning UTC.
"""

_INSTANT = (
    "CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
    "(\\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?') "
    "THEN TRY_CAST(CASE WHEN regexp_matches({t}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {t} ELSE {t} || 'Z' END "
    "AS TIMESTAMPTZ) END"
)


def instant(col: str) -> str:
    """DuckDB expression: the accepted instant denoted by ``col``, else NULL."""
    return _INSTANT.format(t=col)


VALID_CHAT = f"""
SELECT object_id, row_no, id, user_id, message, {instant('"timestamp"')} AS ts
FROM chat_rows
WHERE (extra IS NULL OR len(extra) = 0)
  AND id IS NOT NULL AND user_id IS NOT NULL AND message IS NOT NULL AND "timestamp" IS NOT NULL
  AND {instant('"timestamp"')} IS NOT NULL
"""

VALID_COMMENTS = f"""
SELECT object_id, row_no, id, user_id, comment, {instant('created_at')} AS created_at
FROM comment_rows
WHERE (extra IS NULL OR len(extra) = 0)
  AND id IS NOT NULL AND user_id IS NOT NULL AND comment IS NOT NULL AND created_at IS NOT NULL
  AND {instant('created_at')} IS NOT NULL
"""

EVENT_TIMESTAMPS = f"""
SELECT object_id, row_no, {instant('"timestamp"')} AS ts FROM chat_rows
"""

INVALID_ROWS = f"""
WITH r AS (
  SELECT object_id, row_no, list_filter([
      CASE WHEN extra IS NOT NULL AND len(extra) > 0 THEN 'field_count' END,
      CASE WHEN id IS NULL THEN 'null_id' END,
      CASE WHEN user_id IS NULL THEN 'null_user_id' END,
      CASE WHEN message IS NULL THEN 'null_message' END,
      CASE WHEN "timestamp" IS NULL THEN 'null_timestamp' END,
      CASE WHEN "timestamp" IS NOT NULL AND {instant('"timestamp"')} IS NULL THEN 'bad_timestamp' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM chat_rows
  UNION ALL
  SELECT object_id, row_no, list_filter([
      CASE WHEN extra IS NOT NULL AND len(extra) > 0 THEN 'field_count' END,
      CASE WHEN id IS NULL THEN 'null_id' END,
      CASE WHEN user_id IS NULL THEN 'null_user_id' END,
      CASE WHEN comment IS NULL THEN 'null_comment' END,
      CASE WHEN created_at IS NULL THEN 'null_created_at' END,
      CASE WHEN created_at IS NOT NULL AND {instant('created_at')} IS NULL THEN 'bad_created_at' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM comment_rows
)
SELECT DISTINCT object_id, row_no, list_sort(list_distinct(reasons)) AS reasons FROM r WHERE len(reasons) > 0
"""

DUPLICATE_DELIVERIES = f"""
WITH v AS ({VALID_CHAT})
SELECT id, ts AS "timestamp", count(*) AS copies, count(DISTINCT object_id) AS files,
       count(DISTINCT message) AS texts, count(DISTINCT user_id) AS users
FROM v GROUP BY id, ts HAVING count(*) >= 2
"""

HOURLY_MESSAGE_VOLUME = f"""
WITH v AS ({VALID_CHAT})
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, count(*) AS rows,
       count(DISTINCT (id, ts)) AS messages, count(DISTINCT user_id) AS users
FROM v GROUP BY 1
"""

USER_DAILY_SUMMARY = f"""
WITH v AS ({VALID_CHAT})
SELECT user_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT (id, ts)) AS messages,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM v GROUP BY 1, 2
"""

TOP_USERS_PER_DAY = f"""
WITH d AS ({USER_DAILY_SUMMARY}),
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY messages DESC, user_id ASC) AS INTEGER) AS rank,
             user_id, messages FROM d)
SELECT day, rank, user_id, messages FROM r WHERE rank <= 10
"""

NEW_USERS_PER_DAY = f"""
WITH v AS (SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM ({VALID_CHAT})),
first AS (SELECT user_id, min(day) AS day FROM v GROUP BY user_id),
daily AS (SELECT day, count(DISTINCT user_id) AS active_users, count(DISTINCT (id, ts)) AS messages FROM v GROUP BY day)
SELECT daily.day, active_users, coalesce(n.new_users, 0) AS new_users, messages
FROM daily LEFT JOIN (SELECT day, count(*) AS new_users FROM first GROUP BY day) n ON n.day = daily.day
"""

USER_RETENTION = f"""
WITH days AS (SELECT DISTINCT user_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM ({VALID_CHAT})),
first AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_since, any_value(cohort_users) AS cohort_users, count(*) AS active_users,
       count(*) / any_value(cohort_users) AS retention
FROM days JOIN first USING (user_id) JOIN (SELECT first_day, count(*) AS cohort_users FROM first GROUP BY first_day) USING (first_day)
GROUP BY ALL
"""

LATE_ROWS = f"""
WITH v AS ({VALID_CHAT}),
j AS (SELECT v.*, o.updated_at, epoch_us(o.updated_at) - epoch_us(v.ts) AS lag_us
      FROM v JOIN landing_objects o USING (object_id))
SELECT CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE lag_us > 3600000000) AS late_rows, max(lag_us) / 3600000000.0 AS max_lag_hours
FROM j GROUP BY 1
"""

LATEST_COMMENT_PER_ID = f"""
WITH v AS ({VALID_COMMENTS}),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC, user_id DESC, comment DESC) AS pos FROM v)
SELECT id, user_id, comment, created_at FROM r WHERE pos = 1
"""

MERGED_COMMENTS = f"""
WITH b AS ({LATEST_COMMENT_PER_ID})
SELECT t.id, coalesce(b.user_id, t.user_id) AS user_id, coalesce(b.comment, t.comment) AS comment,
       CASE WHEN b.id IS NULL THEN t.created_at ELSE b.created_at END AS created_at
FROM comment_base t LEFT JOIN b ON b.id = t.id
UNION ALL
SELECT b.id, b.user_id, b.comment, b.created_at FROM b WHERE b.id NOT IN (SELECT id FROM comment_base)
"""

REPEATED_TARGET_KEYS = """
SELECT id, count(*) AS copies, count(DISTINCT (user_id, comment, created_at)) AS versions
FROM comment_base GROUP BY id HAVING count(*) >= 2
"""

RERUN_AUDIT = """
SELECT source_key, interval_start, count(*) AS runs,
       count(*) FILTER (WHERE run_type = 'retry') AS retry_runs,
       count(*) FILTER (WHERE run_type = 'manual') AS manual_runs,
       max(queued_at) AS last_queued_at,
       (epoch_us(max(queued_at)) - epoch_us(max(interval_end))) / 3600000000.0 AS delay_hours
FROM scheduled_runs GROUP BY source_key, interval_start HAVING count(*) >= 2
"""

COMMENT_VERSIONS = f"""
WITH v AS (SELECT c.*, o.updated_at AS delivered_at FROM ({VALID_COMMENTS}) c JOIN landing_objects o USING (object_id)),
w AS (
  SELECT object_id, row_no, id, created_at, delivered_at,
         CAST(row_number() OVER win AS INTEGER) AS version_no,
         max(created_at) OVER (win ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
         lag(user_id) OVER win AS prev_user, user_id
  FROM v WINDOW win AS (PARTITION BY id ORDER BY delivered_at, object_id, row_no)
)
SELECT object_id, row_no, id, created_at, delivered_at, version_no,
       coalesce(created_at < prev_max, false) AS regressed, coalesce(user_id <> prev_user, false) AS user_changed
FROM w
"""

PATH_DATE_MISMATCH = """
WITH c AS (
  SELECT object_id, object_name, CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date,
         string_split(object_name, '/') AS s
  FROM landing_objects
),
d AS (
  SELECT *, list_filter(list_transform(range(1, len(s) - 1), lambda i:
            CASE WHEN regexp_full_match(s[i], '[0-9]{4}') AND regexp_full_match(s[i + 1], '[0-9]{2}')
                      AND regexp_full_match(s[i + 2], '[0-9]{2}')
                 THEN TRY_CAST(s[i] || '-' || s[i + 1] || '-' || s[i + 2] AS DATE) END), lambda x: x IS NOT NULL) AS dates
  FROM c
)
SELECT object_id, object_name, dates[1] AS path_date, arrival_date,
       CAST(datediff('day', dates[1], arrival_date) AS INTEGER) AS days
FROM d WHERE len(dates) > 0 AND dates[1] <> arrival_date
"""

# ---------------------------------------------------------------- per-source reports
# SOURCES states the selection rule and each source's validity rule from its
# document: positions of REQUIRED and TIMESTAMP fields come from
# schema_fields entries of the column_order keys.

SOURCES = r"""
src AS (
  SELECT source_key,
         json_extract_string(config_json, '$.extract.config.bucket') AS bucket,
         json_extract_string(config_json, '$.extract.config.prefix') AS prefix,
         coalesce(json_extract_string(config_json, '$.extract.config.file_format'), '') AS fmt,
         json_extract_string(config_json, '$.extract.module_name') AS module,
         coalesce(CAST(regexp_extract(json_extract_string(config_json, '$.dag.schedule'), '^\*/([0-9]+)', 1) AS BIGINT), 5) AS step_min,
         CAST(json_extract(config_json, '$.extract.config.column_order') AS VARCHAR[]) AS co,
         config_json
  FROM source_configs WHERE json_valid(config_json)
),
slots AS (
  SELECT source_key, pos, key,
         json_extract_string(config_json, '$.schema_fields."' || key || '".mode') = 'REQUIRED' AS req,
         json_extract_string(config_json, '$.schema_fields."' || key || '".type') = 'TIMESTAMP' AS is_ts,
         coalesce(json_extract_string(config_json, '$.schema_fields."' || key || '".name'), key) AS name
  FROM (SELECT source_key, config_json, unnest(co) AS key, unnest(range(1, len(co) + 1)) AS pos FROM src)
),
sel AS (
  SELECT s.source_key, s.module, s.fmt, s.step_min, o.object_id, o.bucket, o.object_name, o.updated_at, o.header,
         to_timestamp((epoch_us(o.updated_at) // (s.step_min * 60000000)) * s.step_min * 60) AS interval_start
  FROM landing_objects o JOIN src s ON o.bucket = s.bucket
  WHERE starts_with(o.object_name, s.prefix) AND (s.fmt <> 'csv' OR suffix(o.object_name, '.csv'))
    AND NOT regexp_matches(regexp_extract(o.object_name, '[^/]*$'), '^[._]')
),
recs AS (
  SELECT object_id, row_no, [id, user_id, message, "timestamp"] || coalesce(extra, []) AS f FROM chat_rows
  UNION ALL
  SELECT object_id, row_no, [id, user_id, comment, created_at] || coalesce(extra, []) AS f FROM comment_rows
),
checked AS (
  SELECT s.source_key, s.module, s.object_id, s.updated_at, s.interval_start, r.row_no, r.f,
         len(r.f) = (SELECT len(co) FROM src WHERE src.source_key = s.source_key)
         AND NOT EXISTS (SELECT 1 FROM slots x WHERE x.source_key = s.source_key AND
                         ((x.req AND r.f[x.pos] IS NULL)
                          OR (x.is_ts AND r.f[x.pos] IS NOT NULL AND """ + instant("r.f[x.pos]") + r""" IS NULL))) AS valid,
         (SELECT """ + instant("r.f[min(x.pos)]") + r""" FROM slots x WHERE x.source_key = s.source_key AND x.is_ts) AS event_ts
  FROM sel s JOIN recs r USING (object_id)
)
"""

MATCHED_FILES = f"WITH {SOURCES} SELECT source_key, object_id, fmt <> 'csv' AS warned FROM sel"

ARRIVAL_INTERVALS = f"""WITH {SOURCES}
SELECT source_key, object_id, interval_start, strftime(interval_start AT TIME ZONE 'UTC', '%Y%m%dT%H%M%S') AS batch_id FROM sel"""

EMPTY_FILES = f"""WITH {SOURCES}
SELECT source_key, object_id, object_name, CASE WHEN header IS NULL THEN 'zero_byte' ELSE 'header_only' END AS kind
FROM sel WHERE object_id NOT IN (SELECT object_id FROM recs)"""

INTERVAL_VOLUME = f"""WITH {SOURCES},
n AS (SELECT object_id, count(*) AS c FROM recs GROUP BY object_id)
SELECT source_key, interval_start, count(*) AS files, coalesce(sum(n.c), 0) AS rows,
       count(*) FILTER (WHERE n.c IS NULL) AS empty_files
FROM sel LEFT JOIN n USING (object_id) GROUP BY source_key, interval_start"""

FILE_VALIDITY = f"""WITH {SOURCES},
agg AS (SELECT source_key, object_id, count(*) AS lines, count(*) FILTER (WHERE valid) AS valid_lines,
               count(*) FILTER (WHERE NOT valid) AS invalid_lines,
               CAST(min(row_no) FILTER (WHERE NOT valid) AS INTEGER) AS first_invalid_row_no
        FROM checked GROUP BY source_key, object_id)
SELECT s.source_key, s.object_id, coalesce(lines, 0) AS lines, coalesce(valid_lines, 0) AS valid_lines,
       coalesce(invalid_lines, 0) AS invalid_lines, first_invalid_row_no
FROM sel s LEFT JOIN agg a USING (source_key, object_id)"""

FRESHNESS = f"""WITH {SOURCES},
f AS (SELECT source_key, count(*) AS files, max(updated_at) AS last_arrival FROM sel GROUP BY source_key),
e AS (SELECT source_key, max(event_ts) AS last_event FROM checked WHERE valid GROUP BY source_key)
SELECT src.source_key, coalesce(f.files, 0) AS files, f.last_arrival, e.last_event
FROM src LEFT JOIN f USING (source_key) LEFT JOIN e USING (source_key)"""

EVENT_ARRIVAL_DAYS = f"""WITH {SOURCES},
v AS (SELECT source_key, f[1] AS id, event_ts, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_day,
             CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS arrival_day
      FROM checked WHERE valid AND module = 'extract.extract_gcs')
SELECT source_key, event_day, arrival_day, CAST(datediff('day', event_day, arrival_day) AS INTEGER) AS days_late,
       count(*) AS records, count(DISTINCT (id, event_ts)) AS messages
FROM v GROUP BY source_key, event_day, arrival_day"""

SLIDING_HOUR_COUNTS = f"""WITH {SOURCES},
v AS (SELECT source_key, f[1] AS id, f[2] AS user_id, event_ts,
             (epoch_us(event_ts) // 300000000) * 300 AS b
      FROM checked WHERE valid AND module = 'extract.extract_gcs'),
w AS (SELECT *, to_timestamp(b - 300 * k) AS window_start FROM v, range(12) t(k))
SELECT source_key, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS records,
       count(DISTINCT (id, event_ts)) AS messages, count(DISTINCT user_id) AS users
FROM w GROUP BY source_key, window_start"""

ARRIVAL_LAG_PERCENTILES = f"""WITH {SOURCES},
l AS (SELECT source_key, (epoch_us(updated_at) - epoch_us(event_ts)) / 1000000.0 AS lag FROM checked WHERE valid),
r AS (SELECT source_key, lag, row_number() OVER (PARTITION BY source_key ORDER BY lag) AS rn,
             count(*) OVER (PARTITION BY source_key) AS n FROM l)
SELECT source_key, max(n) AS rows,
       min(lag) FILTER (WHERE rn = greatest(1, CAST(ceil(0.5 * n) AS BIGINT))) AS p50_s,
       min(lag) FILTER (WHERE rn = greatest(1, CAST(ceil(0.9 * n) AS BIGINT))) AS p90_s,
       min(lag) FILTER (WHERE rn = greatest(1, CAST(ceil(0.99 * n) AS BIGINT))) AS p99_s
FROM r GROUP BY source_key"""

INTERVAL_FILES_SG_CHAT = f"""WITH {SOURCES}
SELECT object_id, object_name, updated_at FROM sel
WHERE source_key = 'sg_chat' AND updated_at >= TIMESTAMPTZ '2026-02-23 00:00:00+00'
  AND updated_at < TIMESTAMPTZ '2026-03-09 00:00:00+00'"""

PREFIX_OVERLAP = f"""WITH {SOURCES}
SELECT sel.source_key, object_id, object_name,
       s.prefix || split_part(substr(object_name, length(s.prefix) + 1), '/', 1) AS folder
FROM sel JOIN src s USING (source_key)
WHERE substr(object_name, length(s.prefix) + 1, 1) <> '/'"""

HEADER_MISMATCH = f"""WITH {SOURCES},
expected AS (SELECT source_key, list(name ORDER BY pos) AS expected FROM slots GROUP BY source_key)
SELECT sel.source_key, object_id, header, e.expected FROM sel JOIN expected e USING (source_key)
WHERE header IS NOT NULL AND header IS DISTINCT FROM e.expected"""

RUN_FILES = f"""WITH {SOURCES},
pairs AS (SELECT r.run_id, r.source_key, r.interval_start, r.interval_end, s.object_id, s.object_name
          FROM scheduled_runs r JOIN sel s ON s.source_key = r.source_key
           AND s.updated_at >= r.interval_start AND s.updated_at < r.interval_end)
"""

SKIPPED_RUNS = RUN_FILES + """
SELECT r.run_id, r.source_key, r.interval_start, count(p.object_id) AS files, count(p.object_id) = 0 AS skipped
FROM scheduled_runs r LEFT JOIN pairs p USING (run_id)
WHERE r.source_key IN (SELECT source_key FROM src)
GROUP BY r.run_id, r.source_key, r.interval_start"""

MISSED_INTERVAL_FILES = RUN_FILES + """
SELECT source_key, object_id, interval_start FROM sel
WHERE (source_key, object_id) NOT IN (SELECT (source_key, object_id) FROM pairs)"""

BATCH_FOOTPRINT_SG_CHAT = RUN_FILES + """
SELECT p.run_id, strftime(p.interval_start AT TIME ZONE 'UTC', '%Y%m%dT%H%M%S') AS batch_id,
       s.bucket || '/' || s.prefix AS location, CASE WHEN s.fmt = 'csv' THEN '**/*.csv' END AS glob,
       p.interval_start, p.interval_end, p.object_id, p.object_name
FROM pairs p JOIN src s USING (source_key) WHERE p.source_key = 'sg_chat'"""

SCHEDULE_COVERAGE = f"""WITH {SOURCES},
t AS (SELECT source_key, step_min,
             unnest(generate_series(TIMESTAMPTZ '2026-02-23 00:00:00+00',
                                    TIMESTAMPTZ '2026-03-09 00:00:00+00' - to_minutes(step_min),
                                    to_minutes(step_min))) AS t
      FROM src),
cov AS (SELECT t.source_key, CAST(t.t AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS expected,
               count(*) FILTER (WHERE EXISTS (SELECT 1 FROM scheduled_runs r
                                              WHERE r.source_key = t.source_key AND r.interval_start = t.t)) AS covered
        FROM t GROUP BY 1, 2),
runs AS (SELECT source_key, CAST(interval_start AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS runs
         FROM scheduled_runs GROUP BY 1, 2)
SELECT cov.source_key, cov.day, expected, covered, expected - covered AS missed, coalesce(runs.runs, 0) AS runs
FROM cov LEFT JOIN runs USING (source_key, day)"""

REQUIRED_FIELD_NULLS = f"""WITH {SOURCES},
counted AS (SELECT j.source_key, j.f FROM checked j JOIN src s USING (source_key)
            WHERE len(j.f) = len(s.co) AND j.object_id IN (SELECT object_id FROM landing_objects WHERE header IS NOT NULL)),
lines AS (SELECT source_key, count(*) AS lines FROM counted GROUP BY source_key),
nulls AS (SELECT x.source_key, x.name AS field, count(*) FILTER (WHERE c.f[x.pos] IS NULL) AS nulls
          FROM slots x JOIN counted c USING (source_key) WHERE x.req GROUP BY x.source_key, x.name)
SELECT x.source_key, x.name AS field, coalesce(l.lines, 0) AS lines, coalesce(n.nulls, 0) AS nulls,
       coalesce(n.nulls, 0) = 0 AS passed
FROM slots x LEFT JOIN lines l USING (source_key) LEFT JOIN nulls n ON n.source_key = x.source_key AND n.field = x.name
WHERE x.req"""

USER_ACTIVITY = f"""WITH {SOURCES},
v AS (SELECT j.source_key, j.module, j.f[2] AS user_id, j.f[coalesce((SELECT min(pos) FROM slots x
            WHERE x.source_key = j.source_key AND x.name = 'id'), 1)] AS id, j.event_ts
      FROM checked j WHERE valid)
SELECT user_id,
       count(DISTINCT (source_key, id, event_ts)) FILTER (WHERE module = 'extract.extract_gcs') AS chat_messages,
       count(DISTINCT (source_key, id)) FILTER (WHERE module = 'extract.extract_txt') AS comments,
       min(event_ts) AS first_event, max(event_ts) AS last_event
FROM v GROUP BY user_id"""

# Sessions: a message opens a session when it is the user's first or comes more
# than 30 minutes after the previous one; ties in time share the running count.
USER_SESSIONS = f"""
WITH m AS (SELECT DISTINCT user_id, id, ts FROM ({VALID_CHAT})),
g AS (SELECT user_id, ts,
             CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                    OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id ORDER BY ts)) > 1800000000
                  THEN 1 ELSE 0 END AS opens
      FROM m),
s AS (SELECT user_id, ts, sum(opens) OVER (PARTITION BY user_id ORDER BY ts) AS sid FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS messages
FROM s GROUP BY user_id, sid
"""

INTERVAL_VALIDITY = f"""WITH {SOURCES},
i AS (SELECT source_key, object_id, epoch_us(interval_start) // 1000000 AS start FROM sel),
bad AS (SELECT DISTINCT i.source_key, start FROM i JOIN checked USING (source_key, object_id) JOIN landing_objects o USING (object_id)
        WHERE NOT valid AND o.header IS NOT NULL),
s AS (SELECT DISTINCT source_key, start FROM i)
SELECT source_key, to_timestamp(start // 3600 * 3600) AS hour, count(*) AS intervals, count(b.start) AS rejected,
       count(b.start) / count(*) AS rejected_share
FROM s LEFT JOIN bad b USING (source_key, start) GROUP BY ALL"""
