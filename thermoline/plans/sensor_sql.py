"""DuckDB statements stating the expected results of the sensor-line jobs.

Each statement reads the stored tables as views of the same names and is used
by the tests to check the Spark job of the same meaning. They share one
statement of the parse rule, ``PARSED_LINES``. DuckDB cannot read hexadecimal
double literals, which the Spark jobs accept; the stored lines hold none.
"""

from __future__ import annotations

# The JVM white-space characters stripped from each field, as DuckDB chr() codes:
# U+0009-U+000D, U+001C-U+001F, space, U+1680, U+2000-U+2006, U+2008-U+200A,
# U+2028, U+2029, U+205F, U+3000.
_WS = "||".join(
    f"chr({c})"
    for c in [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 5760, 8192, 8193, 8194, 8195, 8196, 8197, 8198,
              8200, 8201, 8202, 8232, 8233, 8287, 12288]
)

_DOUBLE_RE = (
    r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)"
)

# Every line of reading_lines with its parse outcome: reason NULL for valid lines.
PARSED_LINES = f"""
WITH split_lines AS (
  SELECT line_id, file, line_no, value, string_split(rtrim(value, ','), ',') AS parts
  FROM reading_lines
), fields AS (
  SELECT *, len(parts) AS n_fields,
         trim(parts[1], {_WS}) AS f_id,
         trim(parts[2], {_WS}) AS f_temp,
         trim(parts[3], {_WS}) AS f_ts
  FROM split_lines
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f_temp, '{_DOUBLE_RE}')
         THEN TRY_CAST(regexp_replace(f_temp, '[dDfF]$', '') AS DOUBLE) END AS t_temp,
    CASE WHEN regexp_full_match(f_ts, '[+-]?[0-9]+') THEN TRY_CAST(f_ts AS BIGINT) END AS t_ts
  FROM fields
), parsed AS (
  SELECT line_id, file, line_no, value,
    CASE WHEN n_fields < 3 THEN 'too_few_fields'
         WHEN t_temp IS NULL THEN 'bad_temperature'
         WHEN t_ts IS NULL THEN 'bad_timestamp' END AS reason,
    f_id AS id, t_temp AS temperature, t_ts AS ts_ms
  FROM typed
), readings AS (
  SELECT line_id, id, temperature, ts_ms FROM parsed WHERE reason IS NULL
), routed AS (
  SELECT *, (temperature > 60 AND NOT isnan(temperature)) AS high FROM readings
)
"""

PARSED_READINGS = PARSED_LINES + "SELECT line_id, id, temperature, ts_ms FROM readings"

QUARANTINED_LINES = PARSED_LINES + (
    "SELECT line_id, file, line_no, value, reason FROM parsed WHERE reason IS NOT NULL"
)

LINE_QUALITY = PARSED_LINES + (
    "SELECT coalesce(reason, 'valid') AS outcome, count(*) AS lines FROM parsed GROUP BY 1"
)

HIGH_WITH_CONSTANT = PARSED_LINES + (
    "SELECT line_id, id, temperature, 'warming' AS status FROM routed WHERE high"
)

TAGGED_READINGS = PARSED_LINES + (
    "SELECT line_id, id, temperature, ts_ms, "
    "CASE WHEN high THEN ['high'] ELSE ['low'] END AS tags FROM routed"
)

HIGH_READINGS = PARSED_LINES + "SELECT line_id, id, temperature, ts_ms FROM routed WHERE high"

LOW_READINGS = PARSED_LINES + "SELECT line_id, id, temperature, ts_ms FROM routed WHERE NOT high"

READINGS_ON_ANY_ROUTE = PARSED_LINES + (
    "SELECT line_id, id, temperature, ts_ms FROM routed "
    "WHERE list_has_any(CASE WHEN high THEN ['high'] ELSE ['low'] END, ['high', 'low'])"
)

ROUTES_UNION = PARSED_LINES + """
SELECT line_id, id, temperature, ts_ms FROM routed WHERE high
UNION ALL SELECT line_id, id, temperature, ts_ms FROM routed WHERE NOT high
UNION ALL SELECT line_id, id, temperature, ts_ms FROM routed
"""

STATUS_RECORDS = PARSED_LINES + (
    "SELECT line_id, id, temperature, CASE WHEN high THEN 'warming' ELSE 'healthy' END AS status FROM routed"
)

MIXED_RECORDS = PARSED_LINES + """
SELECT 'alert' AS kind, line_id, id, temperature, 'warming' AS status, CAST(NULL AS BIGINT) AS ts_ms
FROM routed WHERE high
UNION ALL
SELECT 'reading', line_id, id, temperature, CAST(NULL AS VARCHAR), ts_ms FROM routed WHERE NOT high
"""

READINGS_PER_ROUTE = PARSED_LINES + (
    "SELECT CASE WHEN high THEN 'high' ELSE 'low' END AS route, count(*) AS readings FROM routed GROUP BY 1"
)

TEMPERATURE_TOTALS = PARSED_LINES + (
    "SELECT id, count(*) AS readings, sum(temperature) AS temperature_sum FROM readings GROUP BY id"
)

LAST_READINGS = PARSED_LINES + """
SELECT id, max(line_id) AS line_id, arg_max(temperature, line_id) AS temperature,
       arg_max(ts_ms, line_id) AS ts_ms
FROM readings GROUP BY id
"""

SQL_TABLE_AFTER_UPSERT = PARSED_LINES + """
, last AS (
  SELECT id AS sensor, arg_max(temperature, line_id) AS t FROM readings GROUP BY id
)
SELECT sensor, CASE WHEN isnan(t) THEN NULL ELSE t END AS temp FROM last
UNION ALL
SELECT s.sensor, s.temp FROM sensor_temps s WHERE s.sensor NOT IN (SELECT sensor FROM last)
"""

TEMPERATURE_RUNNING_SUM = PARSED_LINES + """
SELECT line_id, id,
       sum(temperature) OVER (PARTITION BY id ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature,
       first_value(ts_ms) OVER (PARTITION BY id ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ts_ms
FROM readings
"""

TEMPERATURE_RUNNING_FOLD = PARSED_LINES + """
SELECT line_id, id,
       CASE WHEN row_number() OVER w = 1 THEN temperature
            ELSE first_value(temperature) OVER w + 10 * (row_number() OVER w - 1) END AS temperature,
       ts_ms
FROM readings
WINDOW w AS (PARTITION BY id ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

WARMEST_SO_FAR = PARSED_LINES + """,
ranked AS (
    SELECT line_id, id, temperature, ts_ms,
           max(CASE WHEN isnan(temperature) THEN '-infinity'::DOUBLE ELSE temperature END) OVER w AS warmest
    FROM readings
    WINDOW w AS (PARTITION BY id ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
reached AS (
    SELECT id, warmest, arg_min(temperature, line_id) AS temperature, arg_min(ts_ms, line_id) AS ts_ms FROM ranked GROUP BY id, warmest
)
SELECT line_id, id, reached.temperature, reached.ts_ms FROM ranked JOIN reached USING (id, warmest)
"""

_EVENT_TIME = """
SELECT line_id, id, temperature, ts_ms,
       CASE WHEN ts_ms BETWEEN -{b} AND {b} THEN make_timestamp(ts_ms * {m}) END AS event_time
FROM readings
"""

READINGS_WITH_EVENT_TIME = PARSED_LINES + _EVENT_TIME.format(b=((1 << 63) - 1) // 1000, m=1000)

READINGS_WITH_EVENT_TIME_SECONDS = PARSED_LINES + _EVENT_TIME.format(
    b=((1 << 63) - 1) // 1_000_000, m=1_000_000
)

SENSOR_LINE_FIELDS = """
WITH f AS (
  SELECT line_id,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ','), ',') END AS fields
  FROM reading_lines
)
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, fields[i] AS field
FROM f, range(1, len(fields) + 1) AS r(i)
"""

LATE_READINGS = PARSED_LINES + """
, timed AS (
  SELECT r.line_id, r.id, r.ts_ms,
         CASE WHEN abs(r.ts_ms::HUGEINT) < 100000000000 THEN r.ts_ms * 1000 ELSE r.ts_ms END AS event_ms,
         epoch_ms(try_cast(regexp_extract(l.file, 'dt=([0-9-]{10})', 1) AS TIMESTAMP)) AS landed_ms
  FROM readings r JOIN reading_lines l USING (line_id)
), judged AS (
  SELECT *, coalesce(event_ms < landed_ms + 2 * 86400000, true) AS plausible FROM timed
), before AS (
  SELECT line_id, id, ts_ms, event_ms, plausible,
         max(CASE WHEN plausible THEN event_ms END)
           OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before_ms
  FROM judged
)
SELECT *, coalesce(greatest(max_before_ms - event_ms, 0), 0) AS lateness_ms,
       coalesce(greatest(max_before_ms - event_ms, 0), 0) > 1000 AS late
FROM before
"""

LATE_READING_REPORT = "SELECT id, count(*) AS readings, sum(CAST(late AS BIGINT)) AS late_readings, " \
    "max(lateness_ms) AS max_lateness_ms FROM (" + LATE_READINGS + ") GROUP BY id"

RESENT_LINES = """
SELECT l.line_id, l.file, l.line_no, l.value, f.first_line_id
FROM reading_lines l
JOIN (SELECT value, min(line_id) AS first_line_id FROM reading_lines GROUP BY value HAVING count(*) > 1) f
  ON l.value = f.value
WHERE l.line_id <> f.first_line_id
"""

ROUTE_CHANGES = PARSED_LINES + """
, steps AS (
  SELECT line_id, id, temperature, ts_ms,
         lag(CASE WHEN high THEN 'high' ELSE 'low' END) OVER (PARTITION BY id ORDER BY line_id) AS from_route,
         CASE WHEN high THEN 'high' ELSE 'low' END AS to_route
  FROM routed
)
SELECT * FROM steps WHERE from_route <> to_route
"""

SECONDS_TIMESTAMP_SENSORS = PARSED_LINES + """
SELECT id, count(*) AS readings, sum(CASE WHEN abs(ts_ms) < 100000000000 THEN 1 ELSE 0 END) AS seconds_readings
FROM readings GROUP BY id
"""

SENSOR_READING_SHARE = PARSED_LINES + """
, per_sensor AS (SELECT id, count(*) AS readings FROM readings GROUP BY id)
SELECT id, readings, readings / sum(readings) OVER () AS share,
       rank() OVER (ORDER BY readings DESC) AS rank
FROM per_sensor
"""

# Readings of the week from 2 to 8 March 2026, timed in milliseconds.
_WEEK = PARSED_LINES + """
, timed AS (
  SELECT *, CASE WHEN abs(ts_ms::HUGEINT) < 100000000000 THEN ts_ms * 1000 ELSE ts_ms END AS event_ms FROM routed
), week AS (
  SELECT * FROM timed
  WHERE event_ms >= epoch_ms(TIMESTAMP '2026-03-02') AND event_ms < epoch_ms(TIMESTAMP '2026-03-09')
)
"""

SILENT_SENSORS = _WEEK + """
, pauses AS (
  SELECT id, event_ms, event_ms - lag(event_ms) OVER (PARTITION BY id ORDER BY event_ms) AS pause
  FROM (SELECT DISTINCT id, event_ms FROM week)
), per_sensor AS (
  SELECT id, max(event_ms) AS last_ms, epoch_ms(TIMESTAMP '2026-03-09') - max(event_ms) AS silent_ms,
         max(pause) AS longest_pause_ms
  FROM pauses GROUP BY id
)
SELECT id, make_timestamp(last_ms * 1000) AS last_seen, silent_ms, longest_pause_ms,
       coalesce(silent_ms > longest_pause_ms, false) AS silent
FROM per_sensor
"""

WARMING_EPISODES = _WEEK + """
, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_ms, line_id)
          - row_number() OVER (PARTITION BY id, high ORDER BY event_ms, line_id) AS run,
         lead(event_ms) OVER (PARTITION BY id ORDER BY event_ms, line_id) AS next_ms
  FROM week
)
SELECT arg_min(line_id, (event_ms, line_id)) AS line_id, id, make_timestamp(min(event_ms) * 1000) AS started,
       make_timestamp(list(next_ms ORDER BY event_ms DESC, line_id DESC)[1] * 1000) AS ended,
       count(*) AS readings, max(temperature) AS peak
FROM numbered WHERE high GROUP BY id, run
"""
