"""Independent DuckDB reference queries for the streams' output after all input is processed."""

from meterlake.functions.check_sql import HAS_ADDRESS, YEAR_AND_MONTH, cast_to_doubles
from meterlake.plans.billing.check_sql import INVOICES
from meterlake.plans.ingest.check_sql import (
    ACCEPTED_RUN_ROWS,
    INSERTED_DAY_ROWS,
    receipts,
)
from meterlake.plans.operations.check_sql import NEWEST_FIRST, RUNS
from meterlake.sources.check_sql import ACCEPTED_BULK_ROWS, POLL_PLAN_SQL

INSERTED_LINES_SQL = f"""
SELECT ts_utc, host, port, unit_id, line_id, meter_id, {cast_to_doubles("power_kw, kwh_import")}, ok
FROM ({INSERTED_DAY_ROWS})
"""
_BOTH_ENDPOINTS = f"({ACCEPTED_RUN_ROWS}) UNION ALL BY NAME ({ACCEPTED_BULK_ROWS})"
POST_RECEIPTS_SQL = f"""
SELECT post_id, endpoint, rows_seen, inserted, duplicates, rejected, linked
FROM ({receipts(_BOTH_ENDPOINTS, serial="r.device_uid")})
"""

_PRECEDING_ROWS_WINDOW = (
    "ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
LIVE_ENERGY_SQL = f"""
WITH judged AS (
    SELECT *, coalesce(ts_utc <= max(ts_utc) OVER (PARTITION BY gateway_id, unit_id {_PRECEDING_ROWS_WINDOW}),
           false)
              AS late
    FROM readings WHERE {HAS_ADDRESS}
), stepped AS (
    SELECT *, CASE WHEN NOT late THEN kwh_import - lag(kwh_import)
                   OVER (PARTITION BY gateway_id, unit_id, late ORDER BY reading_id) END AS step
    FROM judged
)
SELECT gateway_id, unit_id, ts_utc::DATE AS utc_day, sum(greatest(step, 0))::DOUBLE AS kwh,
       count(*) FILTER (step >= 0) AS steps, count(*) FILTER (step < 0) AS falls,
       count(*) FILTER (late) AS late_rows
FROM stepped GROUP BY ALL
"""
DAYS_TO_RECOMPUTE_SQL = f"""
SELECT gateway_id, ts_utc::DATE AS utc_day, count(*) AS late_rows, min(ts_utc) AS earliest_ts,
       max(micros) // 1000000 AS max_lag_sec
FROM (SELECT *, date_diff('us', ts_utc, max(ts_utc) OVER (PARTITION BY gateway_id {_PRECEDING_ROWS_WINDOW}))
    AS micros
      FROM readings WHERE gateway_id IS NOT NULL)
WHERE micros > 3600000000 GROUP BY ALL
"""
GATEWAY_STATES_SQL = f"""
WITH latest AS (
    FROM ({RUNS}) WHERE run_start_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY collector ORDER BY {NEWEST_FIRST}) = 1
), failed AS (SELECT collector, unnest(entries) ->> 'gateway' AS gateway, 1 AS one FROM latest)
SELECT collector, gateway, coalesce(exit_code, 0) = 0 AND count(one) = 0 AS ok,
       count(one) AS failed_units, run_start_utc AS last_run_start_utc,
       inserted_count AS last_inserted
FROM (SELECT DISTINCT collector, host || ':' || port AS gateway FROM ({POLL_PLAN_SQL}))
LEFT JOIN latest USING (collector) LEFT JOIN failed USING (collector, gateway)
GROUP BY collector, gateway, exit_code, run_start_utc, inserted_count
"""
RUNNING_BILLS_SQL = f"""
SELECT meter_id, {YEAR_AND_MONTH}, round(periods_kwh, 3)::DOUBLE AS energy_kwh,
       {cast_to_doubles("energy_cost")}, through_ts
FROM ({INVOICES}) WHERE through_ts IS NOT NULL
"""
