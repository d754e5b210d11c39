"""Independent DuckDB reference queries for validating the dashboard results."""

from meterlake.functions.check_sql import (
    HAS_ADDRESS,
    MEASURES,
    LATEST_METERS,
    cast_to_doubles,
    floor_to_quarter_hour,
)
from meterlake.sources.check_sql import DAILY_ROWS, MATCH_KEY_SLOTS

_LABEL = """coalesce(nullif(slot_code, ''), 'G' || coalesce(gateway_id::VARCHAR, 'None')
    || '-U' || coalesce(unit_id::VARCHAR, 'None'))"""
_IN_RANGE = "(FROM readings WHERE ts_utc >= '2026-02-23' AND ts_utc < '2026-04-08')"


def _build_energy_sql(condition: str, bucket_expr: str) -> str:
    return f"""
    WITH kept AS (
        SELECT reading_id, ts_utc, kwh_import, gateway_id, unit_id, multiplier, {_LABEL} AS name,
               kwh_import - lag(kwh_import) OVER series AS step,
               first((ts_utc, reading_id)) OVER series AS opening
        FROM readings r LEFT JOIN ({LATEST_METERS}) USING (gateway_id, unit_id)
        WHERE coalesce(status, 'Activo') = 'Activo' AND {condition}
        WINDOW series AS (PARTITION BY coalesce(r.meter_id, 0), gateway_id, unit_id
                          ORDER BY ts_utc, reading_id)
    ), copies AS (
        SELECT *, dense_rank() OVER (PARTITION BY name
                      ORDER BY gateway_id NULLS FIRST, unit_id NULLS FIRST, opening) AS n
        FROM kept
    )
    SELECT {bucket_expr} AS bucket, CASE n WHEN 1 THEN name ELSE name || ' (' || n || ')' END AS label,
           round(sum(step::DECIMAL(20,2) * coalesce(multiplier, 1)), 3)::DOUBLE AS kwh
    FROM copies WHERE step >= 0 GROUP BY ALL
    """


QUARTER_HOUR_ENERGY_SQL = _build_energy_sql(
    "is_active IS DISTINCT FROM 0 AND ts_utc BETWEEN '2025-09-01' AND '2026-04-07'",
    floor_to_quarter_hour("ts_utc"),
)
DAILY_MATRIX_SQL = f"""
WITH cells AS ({_build_energy_sql("true", "ts_utc::DATE::TIMESTAMP")}), grid AS (
    SELECT label, unnest((SELECT list(DISTINCT bucket) FROM cells)) AS bucket
    FROM (SELECT DISTINCT label FROM cells)
)
SELECT bucket, label, dense_rank() OVER (ORDER BY bucket) AS row_no,
       dense_rank() OVER (ORDER BY label) AS column_no, coalesce(kwh, 0) AS kwh
FROM grid LEFT JOIN cells USING (bucket, label)
"""


def _build_hourly_counters_sql(source: str, keys: str, tie_break: str) -> str:
    return f"""
    SELECT {keys}, date_trunc('hour', ts_utc) AS hour_utc,
           last(kwh_import ORDER BY minute(ts_utc) DESC, ts_utc, {tie_break}) AS first_kwh,
           last(kwh_import ORDER BY ts_utc, {tie_break}) AS last_kwh
    FROM {source} WHERE kwh_import IS NOT NULL AND minute(ts_utc) > 1 GROUP BY ALL
    """


def _build_counter_bounds_sql(readings: str = "readings") -> str:
    return f"""
    SELECT gateway_id, unit_id, hour_utc, {_LABEL} AS slot, first_kwh, last_kwh,
           CASE WHEN last_kwh >= first_kwh
                THEN (last_kwh - first_kwh)::DECIMAL(20,2) * coalesce(multiplier, 1) END AS kwh
    FROM ({_build_hourly_counters_sql(readings, "gateway_id, unit_id", "reading_id")})
    JOIN ({LATEST_METERS}) USING (gateway_id, unit_id)
    """


def _build_bars_sql(readings: str = "readings") -> str:
    return f"""SELECT slot, hour_utc, sum(kwh) AS bar FROM ({_build_counter_bounds_sql(readings)})
        WHERE kwh IS NOT NULL GROUP BY ALL"""


def _build_ranking_sql(readings: str = "readings") -> str:
    return f"""
    SELECT slot, row_number() OVER (ORDER BY sum(kwh) DESC, min(hour_utc), slot) AS slot_rank,
           round(sum(kwh), 3)::DOUBLE AS total_kwh,
           count(DISTINCT (gateway_id, unit_id)) AS addresses, min(hour_utc) AS first_hour
    FROM ({_build_counter_bounds_sql(readings)}) WHERE kwh IS NOT NULL GROUP BY slot
    """


def _build_power_sql(readings: str = "readings") -> str:
    return f"""
    SELECT {floor_to_quarter_hour("ts_utc")} AS bucket, sum(r.power_kw)::DOUBLE AS power_kw,
           count(*) AS readings,
           count(DISTINCT (gateway_id, unit_id)) FILTER (r.power_kw > 0.5) AS active_meters
    FROM {readings} r SEMI JOIN meters USING (gateway_id, unit_id)
    WHERE r.power_kw IS NOT NULL GROUP BY ALL
    """


HOURLY_BOUNDS_SQL = f"SELECT * REPLACE ({cast_to_doubles('first_kwh, last_kwh, kwh')}) FROM ({_build_counter_bounds_sql()})"
SLOT_RANKING_SQL = _build_ranking_sql()
FLEET_POWER_SQL = _build_power_sql()
HOURLY_CHART_SQL = f"""
WITH grid AS (
    SELECT *, unnest(range(TIMESTAMP '2026-02-23', TIMESTAMP '2026-04-08', INTERVAL 1 HOUR))
               AS hour_utc
    FROM ({_build_ranking_sql(_IN_RANGE)})
)
SELECT hour_utc, slot, slot_rank, round(coalesce(bar, 0), 3)::DOUBLE AS kwh
FROM grid LEFT JOIN ({_build_bars_sql(_IN_RANGE)}) USING (slot, hour_utc)
"""
HEADLINE_FIGURES_SQL = f"""
SELECT (SELECT round(coalesce(sum(kwh), 0), 3)::DOUBLE FROM ({_build_counter_bounds_sql(_IN_RANGE)})) AS total_kwh,
       coalesce(max(power_kw), 0) AS max_kw, coalesce(max(active_meters), 0) AS max_active_meters,
       (SELECT count(*) FROM gateways) AS gateways,
       (SELECT count(*) FROM ({LATEST_METERS})) AS meters,
       (SELECT count(DISTINCT (gateway_id, unit_id))
        FROM {_IN_RANGE} ANTI JOIN meters USING (gateway_id, unit_id)
        WHERE kwh_import > 2 AND {HAS_ADDRESS}) AS unmapped_meters
FROM ({_build_power_sql(_IN_RANGE)})
"""
READINGS_UNDER_HIGHEST_BARS_SQL = f"""
WITH highest AS (
    FROM ({_build_bars_sql()}) QUALIFY row_number() OVER (PARTITION BY slot ORDER BY bar DESC, hour_utc) = 1
), labelled AS (
    SELECT r.*, {_LABEL} AS slot, date_trunc('hour', ts_utc) AS hour_utc
    FROM readings r JOIN ({LATEST_METERS}) USING (gateway_id, unit_id)
)
SELECT reading_id, slot, hour_utc, round(bar, 3)::DOUBLE AS bar_kwh, ts_utc, gateway_id, unit_id,
       {cast_to_doubles("power_kw, kwh_import")}, ok
FROM labelled JOIN highest USING (slot, hour_utc)
"""
BAR_PAGES_SQL = f"""
WITH labelled AS (
    SELECT r.*, {_LABEL} AS slot, date_trunc('hour', ts_utc) AS hour_utc
    FROM readings r JOIN ({LATEST_METERS}) USING (gateway_id, unit_id)
), placed AS (
    SELECT *, count(*) OVER (PARTITION BY slot, hour_utc) AS in_bar, row_number() OVER (
               PARTITION BY slot, hour_utc ORDER BY ts_utc, gateway_id, unit_id, reading_id) AS n
    FROM labelled JOIN ({_build_bars_sql()}) USING (slot, hour_utc)
)
SELECT slot, hour_utc, (n + 999) // 1000 AS page_no, round(bar, 3)::DOUBLE AS bar_kwh,
       list(reading_id ORDER BY n) AS reading_ids, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts,
       max(n) < max(in_bar) AS has_more
FROM placed GROUP BY ALL
"""
STACKED_HOURS_SQL = f"""
WITH polls AS (
    FROM ({DAILY_ROWS}) WHERE ok = 1 AND reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY ts_utc, host, port, unit_id ORDER BY line_id) = 1
), hours AS (
    SELECT *, last_kwh - first_kwh AS used
    FROM ({_build_hourly_counters_sql("polls", "host, port, unit_id", "line_id")}) WHERE used >= 0
    QUALIFY sum(used) OVER (PARTITION BY host, port, unit_id) >= 0.5
), quarters AS (
    SELECT sum(power_kw) AS kw FROM polls SEMI JOIN hours USING (host, port, unit_id)
    GROUP BY {floor_to_quarter_hour("ts_utc")}
)
SELECT hour_utc, coalesce(slot_code, host || ':' || port || '|' || unit_id) AS slot,
       sum(used)::DOUBLE AS kwh,
       (sum(sum(used)) OVER (PARTITION BY hour_utc))::DOUBLE AS hour_total_kwh,
       (SELECT coalesce(max(kw), 0)::DOUBLE FROM quarters) AS capacity_kw
FROM hours LEFT JOIN ({MATCH_KEY_SLOTS}) USING (host, port, unit_id) GROUP BY hour_utc, slot
"""
LATEST_READINGS_SQL = f"""
SELECT reading_id, (row_number() OVER (ORDER BY ts_utc DESC, reading_id DESC))::INT AS list_no,
       ts_utc, gateway_id, unit_id, r.meter_id, {cast_to_doubles(MEASURES)},
       coalesce(nullif(device_id, ''), device_uid) AS serial, slot_code, owner_name, parking_slot,
       is_active <> 0 AS is_active
FROM readings r LEFT JOIN ({LATEST_METERS}) USING (gateway_id, unit_id) QUALIFY list_no <= 200
"""
PAGED_READINGS_SQL = f"""
SELECT reading_id, n // 1000 + 1 AS page_no, (n % 1000 + 1)::INT AS row_in_page, ts_utc, gateway_id,
       unit_id, {cast_to_doubles("volt_v, current_a, power_kw, kwh_import")}
FROM (SELECT *, row_number() OVER (
          ORDER BY ts_utc, gateway_id NULLS FIRST, unit_id NULLS FIRST, reading_id) - 1 AS n
      FROM readings WHERE ok = 1)
"""
