"""Independent DuckDB SQL reference implementations of the operational reports."""

from meterlake.functions.check_sql import (
    GATEWAY_NAME,
    parse_json,
    blank_to_null,
    parse_int,
)
from meterlake.sources.check_sql import DAILY_ROWS, LOG_EVENTS

NEWEST_FIRST = "run_start_utc DESC NULLS LAST, run_id DESC"
RUNS = f"SELECT *, {parse_json('gateway_failures_json', 'ARRAY')}::JSON[] AS entries FROM exec_logs"

GATEWAY_STATUS_SQL = f"""
WITH latest AS (FROM ({RUNS}) ORDER BY {NEWEST_FIRST} LIMIT 1),
failed AS (SELECT unnest(entries) ->> 'gateway' AS name FROM latest)
SELECT gateway_id, label, host || ':' || port AS gateway,
       coalesce((SELECT exit_code FROM latest), 0) = 0
           AND NOT EXISTS (FROM failed WHERE name = host || ':' || port) AS ok,
       (SELECT run_start_utc FROM latest) AS last_run_start_utc
FROM gateways
"""
LATEST_RUNS_SQL = f"""
SELECT run_id, (row_number() OVER (ORDER BY {NEWEST_FIRST}))::INT AS list_no, run_start_utc,
       run_end_utc, exit_code, collector, csv_file, log_file,
       CASE WHEN len(list_filter(entries, lambda e: json_type(e) = 'OBJECT')) = len(entries)
            THEN list_transform(entries, lambda e: struct_pack(gateway := (e ->> 'gateway'),
                     unit := {parse_int("(e ->> 'unit')")}, error := (e ->> 'error')))
            ELSE [] END AS gateway_failures,
       readings_count, inserted_count, duplicate_count
FROM ({RUNS}) QUALIFY list_no <= 200
"""
FAILURE_COUNTS_SQL = f"""
SELECT entry ->> 'gateway' AS gateway, {parse_int("(entry ->> 'unit')")} AS unit_id,
       count(*) AS failures,
       count(DISTINCT run_id) AS runs, min(run_start_utc) AS first_run_start,
       max(run_start_utc) AS last_run_start,
       last(entry ->> 'error' ORDER BY run_id, place) AS last_error
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM ({RUNS}))
WHERE json_type(entry, '$.gateway') = 'VARCHAR' AND gateway <> '' AND unit_id IS NOT NULL
GROUP BY ALL
"""
DAILY_HEALTH_SQL = f"""
WITH days AS (
    SELECT collector, run_start_utc::DATE AS utc_day, count(*) AS runs,
           count(*) FILTER (exit_code <> 0) AS failed_runs,
           ceil(86400 / any_value(step))::BIGINT - count(DISTINCT
               date_diff('second', run_start_utc::DATE, run_start_utc) // step) AS missed_slots,
           max(date_diff('us', run_start_utc, run_end_utc)) / 1e6 AS longest_run_sec,
           coalesce(sum(inserted_count), 0)::BIGINT AS inserted,
           coalesce(sum(duplicate_count), 0)::BIGINT AS duplicates
    FROM (SELECT *, CASE WHEN interval_sec > 0 THEN interval_sec ELSE 900 END AS step
          FROM exec_logs LEFT JOIN collectors USING (collector))
    WHERE collector IS NOT NULL AND run_start_utc IS NOT NULL GROUP BY 1, 2
)
SELECT *, (SELECT count(*) FROM ({LOG_EVENTS}) e
           WHERE e.collector = days.collector AND file_name = strftime(utc_day, 'probe_%Y%m%d.log')
           AND (kind = 'collector_error' OR kind = 'ingest' AND http_status <> 200)) AS failed_posts
FROM days
"""

_LOGGED_RUNS = f"""
SELECT *, string_split(log_file, '/')[-1] AS log_name,
       row_number() OVER (PARTITION BY collector ORDER BY {NEWEST_FIRST}) AS age
FROM exec_logs WHERE collector IS NOT NULL AND {blank_to_null("log_file")} IS NOT NULL
"""
LOG_CATALOG_SQL = f"""
WITH entries AS (
    FROM (SELECT collector, file_name AS log_name, file_name AS log_path, 'file' AS origin, 0 AS age
          FROM probe_log_lines WHERE ends_with(file_name, '.log')
          UNION SELECT collector, log_name, log_file, 'db', age FROM ({_LOGGED_RUNS})
          WHERE age <= 400 AND log_name <> '')
    QUALIFY age = min(age) OVER (PARTITION BY collector, log_name)
), kept AS (
    FROM entries QUALIFY row_number()
        OVER (PARTITION BY collector ORDER BY age DESC, log_name DESC) <= 200
)
SELECT collector, log_name,
       (row_number() OVER (PARTITION BY collector ORDER BY age, log_name))::INT AS list_no,
       log_path, origin
FROM kept
"""
LOG_TAILS_SQL = f"""
WITH files AS (
    SELECT collector, file_name AS log_name, 'file' AS origin, line_no, line_text
    FROM probe_log_lines
), texts AS (
    SELECT *, string_split(CASE WHEN ends_with(log_text, chr(10)) THEN log_text[:-2]
                                ELSE nullif(log_text, '') END, chr(10)) AS lines
    FROM ({_LOGGED_RUNS}) ANTI JOIN files USING (collector, log_name) WHERE log_name <> ''
    QUALIFY age = min(age) OVER (PARTITION BY collector, log_name)
), kept AS (
    FROM (FROM files UNION ALL
          SELECT collector, log_name, 'db', generate_subscripts(lines, 1), unnest(lines) FROM texts)
    QUALIFY row_number() OVER (PARTITION BY collector, log_name ORDER BY line_no DESC) <= 400
)
SELECT collector, log_name,
       (row_number() OVER (PARTITION BY collector, log_name ORDER BY line_no))::INT AS tail_no,
       origin, line_text
FROM kept
"""

ERROR_PROFILE_SQL = f"""
SELECT scope, gateway, coalesce({blank_to_null("text")}, '(none)') AS error, count(*) AS failures,
       count(DISTINCT unit_id) AS units, min(ts_utc) AS first_seen, max(ts_utc) AS last_seen
FROM (SELECT 'unit' AS scope, {GATEWAY_NAME} AS gateway, error AS text, unit_id, ts_utc
      FROM readings LEFT JOIN gateways USING (gateway_id) WHERE ok = 0 AND gateway_id IS NOT NULL
      UNION ALL SELECT 'gateway', gateway, error, unit_id, ts_utc FROM ({DAILY_ROWS})
      WHERE reject_reason = 'gateway_down')
GROUP BY ALL
"""
OUTAGES_SQL = """
WITH polls AS (
    SELECT gateway_id, ts_utc, count(*) AS n, max(ts_utc) FILTER (ok = 1) AS good
    FROM readings WHERE gateway_id IS NOT NULL GROUP BY gateway_id, ts_utc
), framed AS (
    SELECT *, max(good) OVER (PARTITION BY gateway_id ORDER BY ts_utc) AS last_good,
           min(good) OVER (PARTITION BY gateway_id ORDER BY ts_utc DESC) AS recovered_at
    FROM polls
)
SELECT gateway_id, min(ts_utc) AS first_down, max(ts_utc) AS last_down, count(*) AS polls,
       sum(n)::BIGINT AS failed_readings, last_good, recovered_at
FROM framed WHERE good IS NULL GROUP BY ALL
"""
METER_STATES_SQL = """
WITH aged AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts_utc DESC, reading_id DESC) AS age
    FROM readings
)
SELECT meter_id, max(ts_utc) AS last_ts, max(ok) FILTER (age = 1) AS last_ok,
       max(error) FILTER (age = 1) AS last_error,
       (max(power_kw) FILTER (age = 1))::DOUBLE AS last_power_kw,
       max(ts_utc) FILTER (kwh_import IS NOT NULL) AS counter_ts,
       arg_min(kwh_import, age)::DOUBLE AS counter_kwh,
       coalesce(min(age) FILTER (ok = 1) - 1, count(age)) AS failures_since_ok
FROM meters LEFT JOIN aged USING (meter_id) GROUP BY meter_id
"""
