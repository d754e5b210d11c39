"""Independent DuckDB reference queries for verifying billing results."""

from meterlake.functions.check_sql import (
    HAS_ADDRESS,
    LATEST_METERS,
    YEAR_AND_MONTH,
    cast_to_doubles,
    repeat_per_period,
    is_holiday,
    json_number,
    parse_json,
    local,
    local_month,
    floor_to_quarter_hour,
    tariff_period,
)
from meterlake.plans.ingest.check_sql import INSERTED_DAY_ROWS, INSERTED_HISTORY_ROWS
from meterlake.sources.check_sql import MATCH_KEY_SLOTS

_KWH_COLUMNS = repeat_per_period("p#_kwh")
_KWH_SUMS = repeat_per_period(
    "coalesce(sum(delta_kwh) FILTER (tariff_period = 'P#'), 0) AS p#_kwh"
)
_PRICING = """SELECT make_date(bill_year, bill_month, 1) AS month, * EXCLUDE (bill_year, bill_month)
    FROM invoice_pricing"""


def _build_deltas_sql(readings: str = "readings") -> str:
    return f"""
    WITH counted AS (
        SELECT meter_id, reading_id, ts_utc, kwh_import FROM {readings} WHERE kwh_import IS NOT NULL
        QUALIFY ts_utc > min(ts_utc) OVER (PARTITION BY meter_id)
             OR row_number() OVER (PARTITION BY meter_id ORDER BY ts_utc, reading_id) = 1
    ), steps AS (
        SELECT *, lag(ts_utc) OVER series AS previous_ts, {local("ts_utc")} AS local_ts,
               kwh_import - lag(kwh_import) OVER series AS step
        FROM counted WINDOW series AS (PARTITION BY meter_id ORDER BY ts_utc, reading_id)
    )
    SELECT steps.*, date_trunc('month', local_ts)::DATE AS month,
           {tariff_period("local_ts")} AS tariff_period,
           CASE WHEN step >= 0 THEN step::DECIMAL(20,2) * coalesce(multiplier, 1) END AS delta_kwh
    FROM steps JOIN meters USING (meter_id)
    """


def _build_billed_meter_months_sql(readings: str = "readings") -> str:
    return f"""SELECT meter_id, slot_code, owner_name, coalesce(multiplier, 1) AS factor,
        unnest((SELECT list(DISTINCT {local_month("ts_utc")}) FROM {readings})) AS month
        FROM meters WHERE is_active = 1"""


def _build_invoices_sql(readings: str = "readings") -> str:
    return f"""
    WITH ends AS (
        SELECT meter_id, {local_month("ts_utc")} AS month, count(*) AS counters,
               first(kwh_import ORDER BY ts_utc, reading_id) AS first_kwh,
               last(kwh_import ORDER BY ts_utc, reading_id) AS end_kwh
        FROM {readings} WHERE kwh_import IS NOT NULL GROUP BY ALL
    ), energy AS (
        SELECT meter_id, month, slot_code, owner_name, factor, {_KWH_SUMS},
               count(*) FILTER (step < 0) AS falls, max(ts_utc) FILTER (step >= 0) AS through_ts
        FROM ({_build_billed_meter_months_sql(readings)}) LEFT JOIN ({_build_deltas_sql(readings)}) USING (meter_id, month)
        GROUP BY ALL
    ), opened AS (
        SELECT *, (SELECT arg_max(end_kwh, e.month) FROM ends e
                   WHERE e.meter_id = energy.meter_id AND e.month < energy.month)
                       AS previous_end_kwh
        FROM energy
    )
    SELECT *, coalesce(previous_end_kwh, first_kwh) AS baseline_kwh,
           {repeat_per_period("p#_kwh", " + ")} AS periods_kwh,
           greatest((end_kwh - baseline_kwh)::DECIMAL(20,2) * factor, 0) AS span_kwh,
           {repeat_per_period("round(p#_kwh * coalesce(p#_price, 0), 2)", " + ")} AS energy_cost,
           energy_cost + coalesce(capacity_fee + admin_fee, 0) AS invoice_total
    FROM opened LEFT JOIN ends USING (meter_id, month) LEFT JOIN ({_PRICING}) USING (month)
    """


def _round_columns_sql(columns: str) -> str:
    return ", ".join(
        f"round({name}, 3)::DOUBLE AS {name}" for name in columns.split(", ")
    )


DELTAS = f"SELECT * FROM ({_build_deltas_sql()}) WHERE step >= 0"
INVOICES = _build_invoices_sql()

BILLABLE_STEPS_SQL = f"""
SELECT reading_id, meter_id, previous_ts, ts_utc, local_ts, tariff_period, {cast_to_doubles("delta_kwh")}
FROM ({DELTAS})
"""
MONTHLY_INVOICES_SQL = f"""
SELECT meter_id, {YEAR_AND_MONTH}, slot_code, owner_name,
       {cast_to_doubles("previous_end_kwh, baseline_kwh, end_kwh")},
       {_round_columns_sql(f"{_KWH_COLUMNS}, periods_kwh, span_kwh")}, {cast_to_doubles("energy_cost")},
       coalesce(capacity_fee, 0)::DOUBLE AS capacity_fee,
       coalesce(admin_fee, 0)::DOUBLE AS admin_fee, {cast_to_doubles("invoice_total")}
FROM ({INVOICES})
"""
DAILY_BREAKDOWN_SQL = f"""
WITH days AS (
    SELECT meter_id, unnest(generate_series(month, last_day(month), INTERVAL 1 DAY))::DATE
               AS local_date
    FROM ({_build_billed_meter_months_sql()})
), sums AS (
    SELECT meter_id, local_date, {_KWH_SUMS}
    FROM days LEFT JOIN (SELECT *, local_ts::DATE AS local_date FROM ({DELTAS}))
         USING (meter_id, local_date)
    GROUP BY ALL
)
SELECT meter_id, local_date, {_round_columns_sql(_KWH_COLUMNS)},
       ({repeat_per_period("round(p#_kwh, 3)", " + ")})::DOUBLE AS total_kwh
FROM sums
"""
PERIOD_LINES_SQL = f"""
WITH lines AS (
    SELECT meter_id, month, unnest([{repeat_per_period("'P#'")}]) AS tariff_period,
           unnest([{_KWH_COLUMNS}]) AS kwh, unnest([{repeat_per_period("coalesce(p#_price, 0)")}]) AS rate
    FROM ({INVOICES})
), peaks AS (
    SELECT meter_id, date_trunc('month', local_ts)::DATE AS month,
           {tariff_period("local_ts")} AS tariff_period,
           max(power_kw::DECIMAL(20,3) * coalesce(multiplier, 1)) AS peak
    FROM (SELECT *, {local("ts_utc")} AS local_ts FROM readings) JOIN meters USING (meter_id)
    GROUP BY ALL
)
SELECT meter_id, {YEAR_AND_MONTH}, tariff_period, round(kwh, 3)::DOUBLE AS energy_kwh,
       round(greatest(peak, 0), 3)::DOUBLE AS max_power_kw, rate::DOUBLE AS price,
       round(kwh * rate, 2)::DOUBLE AS cost
FROM lines LEFT JOIN peaks USING (meter_id, month, tariff_period)
"""
SPAN_CHECK_SQL = f"""
SELECT meter_id, {YEAR_AND_MONTH},
       CASE WHEN previous_end_kwh IS NOT NULL THEN 'previous' WHEN counters > 0 THEN 'first'
            ELSE 'none' END AS baseline_source,
       coalesce(counters, 0) AS counters, falls, {_round_columns_sql("span_kwh, periods_kwh")},
       round(span_kwh - periods_kwh, 6)::DOUBLE AS gap_kwh
FROM ({INVOICES})
"""
PRINT_ORDER_SQL = """
SELECT meter_id, row_number() OVER (ORDER BY slot_code NULLS FIRST, meter_id) AS list_no, slot_code,
       owner_name, parking_slot, coalesce(nullif(device_id, ''), device_uid) AS serial,
       coalesce(nullif(slot_code, ''), 'Meter ' || meter_id) AS invoice_label
FROM meters WHERE is_active = 1
"""
INVOICE_RECORDS_SQL = f"""
WITH line_lists AS (
    SELECT meter_id, bill_year, bill_month,
           list(struct_pack(tariff_period, energy_kwh, max_power_kw, price, cost)
                ORDER BY tariff_period) AS period_lines
    FROM ({PERIOD_LINES_SQL}) GROUP BY ALL
), day_lists AS (
    SELECT meter_id, year(local_date) AS bill_year, month(local_date) AS bill_month,
           list(struct_pack(local_date, {_KWH_COLUMNS}, total_kwh) ORDER BY local_date) AS days
    FROM ({DAILY_BREAKDOWN_SQL}) GROUP BY ALL
), details AS (
    SELECT meter_id, struct_pack(slot_code, owner_name, parking_slot,
               serial := coalesce(nullif(device_id, ''), device_uid),
               multiplier := coalesce(multiplier, 1)::DOUBLE) AS meter
    FROM meters
)
SELECT meter_id, i.bill_year, i.bill_month, meter, 'Europe/Madrid' AS time_zone, previous_end_kwh,
       baseline_kwh, end_kwh, i.span_kwh, i.periods_kwh, gap_kwh, period_lines, days, energy_cost,
       capacity_fee, admin_fee, invoice_total
FROM ({MONTHLY_INVOICES_SQL}) i JOIN details USING (meter_id)
JOIN ({SPAN_CHECK_SQL}) USING (meter_id, bill_year, bill_month)
JOIN line_lists USING (meter_id, bill_year, bill_month)
JOIN day_lists USING (meter_id, bill_year, bill_month)
"""


def _build_quote_amount_sql(column: str) -> str:
    return f"coalesce({json_number('doc', column, 'DECIMAL(24,14)')}, {column}, 0)"


QUOTES_SQL = f"""
WITH asked AS (
    SELECT request_id, meter_id, {parse_json("body", "OBJECT")} AS doc, CASE
               WHEN is_active IS NULL THEN 'meter_not_found'
               WHEN is_active = 0 THEN 'meter_inactive'
               WHEN bill_year BETWEEN 1 AND 9998 AND bill_month BETWEEN 1 AND 12 THEN 'ok'
               ELSE 'bad_month' END AS outcome,
           CASE WHEN outcome = 'ok' THEN make_date(bill_year, bill_month, 1) END AS month
    FROM admin_requests LEFT JOIN meters USING (meter_id) WHERE request_kind = 'quote_invoice'
), energy AS (
    SELECT request_id, month, doc, {_KWH_SUMS}
    FROM asked LEFT JOIN ({DELTAS}) USING (meter_id, month) WHERE outcome = 'ok' GROUP BY ALL
), amounts AS (
    SELECT request_id, round({repeat_per_period("p#_kwh", " + ")}, 3) AS energy_kwh,
           {repeat_per_period(f"round(p#_kwh * {_build_quote_amount_sql('p#_price')}, 2)", " + ")} AS energy_cost,
           round(energy_cost + {_build_quote_amount_sql("capacity_fee")} + {_build_quote_amount_sql("admin_fee")}, 2)
               AS invoice_total,
           coalesce({repeat_per_period("round(p#_kwh * p#_price, 2)", " + ")} + capacity_fee + admin_fee,
           0)
               AS saved_total
    FROM energy LEFT JOIN ({_PRICING}) USING (month)
)
SELECT request_id, outcome, {cast_to_doubles("energy_kwh, energy_cost, invoice_total, saved_total")}
FROM asked LEFT JOIN amounts USING (request_id)
"""
CORRECTIONS_SQL = f"""
WITH backfilled AS (
    SELECT meter_id, reading_id, ts_utc, kwh_import FROM readings UNION ALL
    SELECT meter_id, line_id + (SELECT coalesce(max(reading_id), 0) FROM readings), ts_utc,
           kwh_import
    FROM ({INSERTED_HISTORY_ROWS})
), compared AS (
    SELECT meter_id, month, round(o.periods_kwh, 3) AS old_kwh, round(n.periods_kwh, 3) AS new_kwh,
           o.invoice_total AS old_total, n.invoice_total AS new_total,
           new_total - coalesce(old_total, 0) AS correction_eur
    FROM ({_build_invoices_sql("backfilled")}) n LEFT JOIN ({INVOICES}) o USING (meter_id, month)
)
SELECT meter_id, {YEAR_AND_MONTH},
       {cast_to_doubles("old_kwh, new_kwh, old_total, new_total, correction_eur")}
FROM compared WHERE old_kwh IS DISTINCT FROM new_kwh OR old_total <> new_total
"""

_ENERGY_COLUMNS = f"start_kwh, end_kwh, {_KWH_COLUMNS}, energy_kwh"
_CONSUMPTION = f"""
WITH counters AS (
    SELECT *, {local("ts_utc")} AS local_ts, {local_month("ts_utc")} AS month FROM readings
    WHERE ok = 1 AND kwh_import IS NOT NULL AND {HAS_ADDRESS}
), steps AS (
    SELECT *, {tariff_period("local_ts")} AS tariff_period, greatest(0, kwh_import - lag(kwh_import)
           OVER (PARTITION BY gateway_id, unit_id, month ORDER BY ts_utc, reading_id)) AS delta_kwh
    FROM counters
), months AS (
    SELECT gateway_id, unit_id, month, first(kwh_import ORDER BY ts_utc, reading_id) AS start_kwh,
           last(kwh_import ORDER BY ts_utc, reading_id) AS end_kwh, {_KWH_SUMS},
           sum(delta_kwh) AS energy_kwh
    FROM steps GROUP BY ALL HAVING energy_kwh >= 0.5
)
SELECT * FROM months LEFT JOIN gateways USING (gateway_id)
LEFT JOIN ({MATCH_KEY_SLOTS}) USING (host, port, unit_id)
"""
CONSUMPTION_SQL = f"""
SELECT gateway_id, unit_id, {YEAR_AND_MONTH}, collector, slot_code, {cast_to_doubles(_ENERGY_COLUMNS)},
       end_kwh - start_kwh = energy_kwh AS consistent
FROM ({_CONSUMPTION})
"""
_SLOT_MONTHS = f"""
SELECT collector, slot_code, month, sum(COLUMNS('_kwh$')) FROM ({_CONSUMPTION})
WHERE slot_code IS NOT NULL GROUP BY ALL
"""
_EXCESS_SHARE = f"""coalesce({json_number("doc", "p#_excess", "DOUBLE")}, 0)
    * coalesce(p#_kwh::DOUBLE / nullif(sum(p#_kwh) OVER site, 0), 1 / count(*) OVER site)"""
SLOT_INVOICES_SQL = f"""
WITH excess AS (
    SELECT collector, bill_year, bill_month, arg_max({parse_json("body", "OBJECT")}, request_id) AS doc
    FROM admin_requests WHERE request_kind = 'set_excess_power' GROUP BY ALL
), shares AS (
    SELECT collector, slot_code, bill_year, bill_month, {cast_to_doubles(_ENERGY_COLUMNS)},
           coalesce({repeat_per_period("p#_kwh * p#_price", " + ")}, 0)::DOUBLE AS energy_eur,
           coalesce(capacity_fee, 0)::DOUBLE / count(*) OVER site AS capacity_eur,
           coalesce(admin_fee, 0)::DOUBLE / count(*) OVER site AS admin_eur,
           {repeat_per_period(_EXCESS_SHARE, " + ")} AS excess_eur
    FROM (SELECT *, {YEAR_AND_MONTH} FROM ({_SLOT_MONTHS}))
    LEFT JOIN invoice_pricing USING (bill_year, bill_month)
    LEFT JOIN excess USING (collector, bill_year, bill_month)
    WINDOW site AS (PARTITION BY collector, month)
)
SELECT *, energy_eur + capacity_eur + admin_eur + excess_eur AS total_eur FROM shares
"""
MONTH_CLOSE_SQL = f"""
WITH slots AS ({_SLOT_MONTHS}), before AS (
    SELECT collector, slot_code, (month + INTERVAL 1 MONTH)::DATE AS month,
           end_kwh AS previous_end_kwh
    FROM slots
)
SELECT collector, slot_code, {YEAR_AND_MONTH},
       {cast_to_doubles("previous_end_kwh, start_kwh, end_kwh, energy_kwh")},
       (start_kwh - previous_end_kwh)::DOUBLE AS opening_gap_kwh,
       (end_kwh - start_kwh)::DOUBLE AS jump_kwh,
       start_kwh = previous_end_kwh AS starts_at_previous_end,
       energy_kwh = end_kwh - start_kwh AS energy_matches_jump
FROM slots LEFT JOIN before USING (collector, slot_code, month)
"""
REVIEWED_SLOT_INVOICES_SQL = f"""
WITH imported AS (
    SELECT * REPLACE (coalesce(gateway_id, -1e15::BIGINT - dense_rank() OVER (ORDER BY host, port))
                      AS gateway_id)
    FROM ({INSERTED_DAY_ROWS})
), all_readings AS (
    SELECT reading_id, ts_utc, gateway_id, unit_id, kwh_import, ok FROM readings UNION ALL
    SELECT line_id + 1e18::BIGINT, ts_utc, gateway_id, unit_id, kwh_import, ok FROM imported
), all_gateways AS (
    SELECT gateway_id, host, port FROM gateways UNION SELECT gateway_id, host, port FROM imported
)
FROM (
    WITH readings AS (FROM all_readings), gateways AS (FROM all_gateways), pauses AS (
        SELECT gateway_id, unit_id, {local_month("ts_utc")} AS month, epoch_us(ts_utc) - epoch_us(
                   lag(ts_utc) OVER (PARTITION BY gateway_id, unit_id ORDER BY ts_utc)) AS micros
        FROM readings WHERE ok = 1
    ), gap_counts AS (
        SELECT collector, slot_code, {YEAR_AND_MONTH},
               count(*) FILTER (micros > 1.5e6 * if(interval_sec >= 1, interval_sec, 900)) AS gaps
        FROM ({_CONSUMPTION}) JOIN pauses USING (gateway_id, unit_id, month)
        LEFT JOIN collectors USING (collector) GROUP BY ALL
    )
    SELECT collector, slot_code, bill_year, bill_month, i.energy_kwh, total_eur, opening_gap_kwh,
           energy_matches_jump, gaps, pricing_id IS NOT NULL AS priced,
           NOT priced OR coalesce(opening_gap_kwh, 0) <> 0 OR NOT energy_matches_jump
               AS needs_review
    FROM ({SLOT_INVOICES_SQL}) i
    JOIN ({MONTH_CLOSE_SQL}) USING (collector, slot_code, bill_year, bill_month)
    JOIN gap_counts USING (collector, slot_code, bill_year, bill_month)
    LEFT JOIN invoice_pricing USING (bill_year, bill_month)
)
"""

TARIFF_CALENDAR_SQL = f"""
WITH counts AS (
    SELECT date_trunc('hour', {local("ts_utc")}) AS local_ts, count(*) AS n
    FROM readings GROUP BY ALL
), hours AS (
    SELECT unnest(range(start, start + INTERVAL 1 YEAR, INTERVAL 1 HOUR)) AS local_ts
    FROM (SELECT DISTINCT date_trunc('year', local_ts)::TIMESTAMP AS start FROM counts)
)
SELECT local_ts::DATE AS local_date, hour(local_ts)::INT AS local_hour,
       {is_holiday("local_ts")} AS is_holiday, {tariff_period("local_ts")} AS tariff_period,
       coalesce(n, 0) AS readings
FROM hours LEFT JOIN counts USING (local_ts)
"""
UNBILLED_ENERGY_SQL = f"""
WITH steps AS (
    SELECT gateway_id, meter_id, {local_month("ts_utc")} AS month, kwh_import - lag(kwh_import)
           OVER (PARTITION BY gateway_id, unit_id ORDER BY ts_utc, reading_id) AS step
    FROM readings WHERE kwh_import IS NOT NULL AND {HAS_ADDRESS}
)
SELECT steps.gateway_id, {YEAR_AND_MONTH},
       coalesce(sum(step) FILTER (is_active = 1), 0)::DOUBLE AS billable_kwh,
       coalesce(sum(step) FILTER (is_active <> 1), 0)::DOUBLE AS inactive_kwh,
       coalesce(sum(step) FILTER (is_active IS NULL), 0)::DOUBLE AS unlinked_kwh,
       sum(step)::DOUBLE AS total_kwh
FROM steps LEFT JOIN meters USING (meter_id) WHERE step >= 0 GROUP BY ALL
"""
PEAK_DEMAND_SQL = f"""
WITH units AS (
    SELECT gateway_id, unit_id, {floor_to_quarter_hour("ts_utc")} AS bucket, greatest(max(power_kw), 0) AS kw
    FROM readings WHERE ok = 1 AND power_kw IS NOT NULL AND {HAS_ADDRESS} GROUP BY ALL
), quarters AS (
    SELECT gateway_id, bucket, {local("bucket")} AS local_ts, {local_month("bucket")} AS month,
           sum(kw::DECIMAL(20,3) * coalesce(multiplier, 1)) AS demand,
           count(*) FILTER (kw > 0.5) AS charging_units
    FROM units LEFT JOIN ({LATEST_METERS}) USING (gateway_id, unit_id) GROUP BY ALL
)
SELECT gateway_id, {YEAR_AND_MONTH}, {tariff_period("local_ts")} AS tariff_period,
       demand::DOUBLE AS peak_kw, bucket AS peak_bucket, charging_units
FROM quarters
QUALIFY row_number() OVER (PARTITION BY gateway_id, month, tariff_period ORDER BY demand DESC,
bucket) = 1
"""
PRORATED_ENERGY_SQL = f"""
WITH steps AS (SELECT * FROM ({DELTAS}) WHERE delta_kwh <> 0), hours AS (
    SELECT *, unnest(range(date_trunc('hour', previous_ts), ts_utc, INTERVAL 1 HOUR)) AS since
    FROM steps WHERE ts_utc > previous_ts
), shares AS (
    SELECT meter_id, local_ts, delta_kwh AS billed,
           CASE WHEN ts_utc = previous_ts THEN delta_kwh::DOUBLE ELSE 0 END AS prorated
    FROM steps UNION ALL
    SELECT meter_id, {local("since")}, 0, delta_kwh::DOUBLE
           * date_diff('us', greatest(previous_ts, since), least(ts_utc, since + INTERVAL 1 HOUR))
           / date_diff('us', previous_ts, ts_utc)
    FROM hours
)
SELECT meter_id, year(local_ts)::INT AS bill_year, month(local_ts)::INT AS bill_month,
       {tariff_period("local_ts")} AS tariff_period, sum(billed)::DOUBLE AS billed_kwh,
       sum(prorated) AS prorated_kwh
FROM shares GROUP BY ALL
"""
