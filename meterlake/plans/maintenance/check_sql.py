"""Independent DuckDB reference queries for the output of the maintenance jobs."""

from meterlake.sources.check_sql import DAILY_ROWS

DAY_MANIFEST_SQL = """
SELECT ts_utc::DATE AS utc_day, count(*) AS readings, count(*) FILTER (ok = 1) AS readings_ok,
       count(DISTINCT gateway_id) AS gateways, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts,
       max(reading_id) AS last_reading_id, sum(kwh_import)::DOUBLE AS counter_sum
FROM readings GROUP BY ALL
"""
NEW_LINKS_SQL = """
SELECT reading_id, ts_utc, gateway_id, unit_id, r.meter_id AS old_meter_id,
       min(m.meter_id) AS new_meter_id
FROM (FROM readings ANTI JOIN meters USING (meter_id)) r JOIN meters m USING (gateway_id, unit_id)
GROUP BY ALL
"""
DAY_LOADS_SQL = f"""
WITH selected AS (
    SELECT load_no, unnest(generate_series(since::DATE, until::DATE, INTERVAL 1 DAY))::DATE
               AS file_day
    FROM (VALUES (1, '2026-04-06', '2026-04-07'), (2, '2026-04-05', '2026-04-09'))
        v(load_no, since, until)
), days AS (
    SELECT file_name[10:17] AS digits, count(DISTINCT (collector, file_name)) AS files,
           count(accepted) AS n
    FROM csv_lines LEFT JOIN (SELECT line_id, 1 AS accepted FROM ({DAILY_ROWS})
                              WHERE reject_reason IS NULL) USING (line_id)
    WHERE folder = 'daily' AND file_name GLOB 'readings_????????*.csv' GROUP BY ALL
)
SELECT load_no, file_day,
       CASE WHEN files IS NULL THEN 'no_file'
            WHEN load_no > min(load_no) OVER (PARTITION BY file_day) THEN 'cached'
            ELSE 'loaded' END AS outcome,
       CASE outcome WHEN 'loaded' THEN files ELSE 0 END AS files_read,
       coalesce(n, 0) AS rows_in_cache
FROM selected LEFT JOIN days ON digits = strftime(file_day, '%Y%m%d')
"""
