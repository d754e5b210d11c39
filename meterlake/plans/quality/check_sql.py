"""Independent DuckDB SQL reference implementations of the data quality checks."""

from meterlake.functions.check_sql import (
    HAS_ADDRESS,
    GATEWAY_NAME,
    LATEST_METERS,
    YEAR_AND_MONTH,
    cast_to_doubles,
    local_month,
)
from meterlake.sources.check_sql import DECODED_READS, POLL_PLAN_SQL

_STEPS = f"""
SELECT *, lag(ts_utc) OVER series AS before_ts, lag(kwh_import) OVER series AS before_kwh,
       kwh_import - before_kwh AS step
FROM readings WHERE ok = 1 AND kwh_import IS NOT NULL AND {HAS_ADDRESS}
WINDOW series AS (PARTITION BY gateway_id, unit_id ORDER BY ts_utc, reading_id)
"""
COUNTER_RESETS_SQL = f"""
SELECT reading_id, gateway_id, unit_id, meter_id, before_ts, ts_utc, {cast_to_doubles("before_kwh")},
       kwh_import::DOUBLE AS after_kwh, (-step)::DOUBLE AS drop_kwh
FROM ({_STEPS}) WHERE step < 0
"""
INCONSISTENT_MONTHS_SQL = f"""
WITH months AS (
    SELECT gateway_id, unit_id, month, first(kwh_import ORDER BY ts_utc, reading_id) AS first_kwh,
           last(kwh_import ORDER BY ts_utc, reading_id) AS last_kwh,
           last_kwh - first_kwh AS span_kwh,
           coalesce(sum(step) FILTER (step > 0 AND {local_month("before_ts")} = month), 0)
               AS steps_kwh,
           steps_kwh - span_kwh AS difference_kwh
    FROM (SELECT *, {local_month("ts_utc")} AS month FROM ({_STEPS}))
    GROUP BY gateway_id, unit_id, month
)
SELECT gateway_id, unit_id, {YEAR_AND_MONTH},
       {cast_to_doubles("first_kwh, last_kwh, span_kwh, steps_kwh, difference_kwh")}
FROM months WHERE months.difference_kwh > 0.01
"""
POLLING_GAPS_SQL = f"""
WITH instants AS (
    SELECT gateway_id, unit_id, ts_utc FROM readings
    WHERE ok = 1 AND ts_utc >= '2026-02-23' AND ts_utc < '2026-04-07 12:00:00'
    UNION SELECT gateway_id, unit_id, unnest(['2026-02-23', '2026-04-07 12:00:00']::TIMESTAMP[])
    FROM meters
), neighbours AS (
    SELECT gateway_id, unit_id, ts_utc AS gap_start,
           lead(ts_utc) OVER (PARTITION BY gateway_id, unit_id ORDER BY ts_utc) AS gap_end,
           date_diff('us', gap_start, gap_end) AS micros
    FROM instants
)
SELECT gateway_id, unit_id, gap_start, gap_end, meter_id,
       (micros + 450000000) // 900000000 - 1 AS missing_polls
FROM neighbours JOIN ({LATEST_METERS}) USING (gateway_id, unit_id) WHERE micros > 1350000000
"""
UNMAPPED_CONSUMERS_SQL = f"""
SELECT gateway_id, unit_id, sum(greatest(step, 0))::DOUBLE AS consumed_kwh, count(*) AS readings,
       min(ts_utc) AS first_seen, max(ts_utc) AS last_seen
FROM ({_STEPS}) ANTI JOIN meters USING (gateway_id, unit_id)
GROUP BY ALL HAVING consumed_kwh >= 0.5
"""
UNMAPPED_REPORTERS_SQL = f"""
SELECT gateway_id, unit_id, {GATEWAY_NAME} AS gateway, count(*) AS readings,
       row_number() OVER (ORDER BY count(*) DESC, min(ts_utc), gateway_id, unit_id) AS list_no
FROM readings ANTI JOIN meters USING (gateway_id, unit_id) LEFT JOIN gateways USING (gateway_id)
WHERE kwh_import > 2 AND {HAS_ADDRESS} GROUP BY gateway_id, unit_id, host, port
"""
VALIDATION_COUNTS_SQL = f"""
SELECT gateway_id, unit_id, {GATEWAY_NAME} AS gateway, count(consumed_kwh) > 0 AS unmapped,
       count(gap_start) AS gaps, coalesce(sum(missing_polls), 0)::BIGINT AS missing_polls,
       count(difference_kwh) AS inconsistent_months, count(drop_kwh) AS resets
FROM (({UNMAPPED_CONSUMERS_SQL}) UNION ALL BY NAME ({POLLING_GAPS_SQL})
      UNION ALL BY NAME ({INCONSISTENT_MONTHS_SQL}) UNION ALL BY NAME ({COUNTER_RESETS_SQL}))
LEFT JOIN gateways USING (gateway_id) GROUP BY ALL
"""
MAPPING_CONFLICTS_SQL = """
WITH claims AS (
    SELECT DISTINCT meter_id, is_active, unnest(['address', 'serial', 'serial', 'slot']) AS kind,
           unnest([gateway_id || '|' || unit_id, device_id, device_uid, slot_code]) AS shared_value
    FROM meters
)
SELECT kind, shared_value, meter_id, count(*) OVER claim AS claimants,
       count(*) FILTER (is_active = 1) OVER claim AS active_claimants,
       min(meter_id) OVER claim AS lowest_meter_id, max(meter_id) OVER claim AS highest_meter_id
FROM claims WHERE shared_value <> ''
WINDOW claim AS (PARTITION BY kind, shared_value) QUALIFY claimants > 1
"""
SILENT_ADDRESSES_SQL = f"""
SELECT collector, host, port, unit_id, gateway_id, count(reading_id) AS attempts,
       max(ts_utc) AS last_attempt,
       CASE WHEN gateway_id IS NULL THEN 'unknown_gateway' WHEN attempts = 0 THEN 'never_polled'
            ELSE 'always_failed' END AS reason
FROM ({POLL_PLAN_SQL}) LEFT JOIN gateways USING (host, port)
LEFT JOIN readings USING (gateway_id, unit_id)
GROUP BY collector, host, port, unit_id, gateway_id HAVING count(*) FILTER (ok = 1) = 0
"""
SERIAL_FINDINGS_SQL = f"""
WITH seen AS (
    SELECT *, (SELECT min(meter_id) FROM meters m
               WHERE r.device_uid IN (m.device_id, m.device_uid)) AS meter_id
    FROM ({DECODED_READS}) r WHERE field_name = 'serial'
)
SELECT read_id, s.device_uid, meter_id, CASE
    WHEN s.device_uid IS NULL THEN 'unreadable' WHEN meter_id IS NULL THEN 'unknown_device'
    WHEN m.gateway_id IS NULL OR m.unit_id IS NULL THEN 'no_address'
    WHEN g.host = s.host AND g.port = s.port AND m.unit_id = s.unit_id THEN 'as_configured'
    ELSE 'elsewhere' END AS finding
FROM seen s LEFT JOIN meters m USING (meter_id) LEFT JOIN gateways g USING (gateway_id)
"""
STORE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM gateways) AS gateways, count(*) AS readings,
       count(*) FILTER (ok = 1) AS readings_ok
FROM readings
"""
