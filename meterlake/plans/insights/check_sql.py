"""Independent DuckDB reference queries for the insights that have exact results."""

from meterlake.plans.billing.check_sql import DELTAS

CHARGING_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(lag(power_kw) OVER series > 0.5
                       AND ts_utc <= lag(ts_utc) OVER series + INTERVAL 90 MINUTE, false)
                           AS continues
    FROM readings SEMI JOIN meters USING (meter_id) WHERE power_kw IS NOT NULL
    WINDOW series AS (PARTITION BY meter_id ORDER BY ts_utc, reading_id)
), charging AS (
    SELECT *, count(*) FILTER (NOT continues)
              OVER (PARTITION BY meter_id ORDER BY ts_utc, reading_id) AS session_no
    FROM marked WHERE power_kw > 0.5
)
SELECT first(reading_id ORDER BY ts_utc, reading_id) AS first_reading_id, meter_id,
       min(ts_utc) AS start_ts, max(ts_utc) AS end_ts, count(*) AS readings,
       max(power_kw)::DOUBLE AS peak_kw, coalesce(sum(delta_kwh), 0)::DOUBLE AS energy_kwh
FROM charging LEFT JOIN (SELECT reading_id, delta_kwh FROM ({DELTAS})) USING (reading_id)
GROUP BY meter_id, session_no
"""
IDENTITY_GROUPS_SQL = """
WITH RECURSIVE addresses AS (
    SELECT meter_id, gateway_id || '|' || unit_id AS token FROM meters UNION
    SELECT meter_id, gateway_id || '|' || unit_id FROM readings SEMI JOIN meters USING (meter_id)
), held AS (
    FROM addresses UNION
    SELECT meter_id, 'serial ' || nullif(serial, '')
    FROM (SELECT meter_id, unnest([device_id, device_uid]) AS serial FROM meters)
), reach(meter_id, other) AS (
    SELECT meter_id, meter_id FROM meters UNION
    SELECT reach.meter_id, b.meter_id
    FROM reach JOIN held a ON a.meter_id = other JOIN held b ON a.token = b.token
), grouped AS (SELECT meter_id, min(other) AS group_id, count(*) AS group_meters
FROM reach GROUP BY ALL)
SELECT meter_id, group_id, group_meters, group_addresses
FROM grouped JOIN (SELECT group_id, count(DISTINCT token) AS group_addresses
                   FROM grouped LEFT JOIN addresses USING (meter_id) GROUP BY ALL) USING (group_id)
"""
