"""Independent DuckDB reference queries for validating the configuration jobs' output."""

from meterlake.functions.check_sql import (
    LATEST_METERS,
    PERIOD_NUMBERS,
    json_number,
    parse_json,
)
from meterlake.sources.check_sql import MAPPING_ROWS, POLL_PLAN_SQL

METER_GRID_SQL = f"""
SELECT gateway_id, unit_id, slot_code, description, phase,
       coalesce(status, CASE WHEN line_id IS NULL THEN 'Desactivado' ELSE 'Activo' END) AS status,
       1::DOUBLE AS multiplier, 1 AS is_active, line_id IS NOT NULL AS mapped
FROM (SELECT gateway_id, unnest(range(1, 33))::INT AS unit_id FROM gateways
      UNION ALL BY NAME
      SELECT * FROM ({MAPPING_ROWS}) JOIN gateways USING (host, port)
      WHERE valid AND layout = 'topology')
QUALIFY row_number() OVER (PARTITION BY gateway_id, unit_id ORDER BY line_id DESC NULLS LAST) = 1
"""
MERGED_METERS_SQL = f"""
WITH placed AS (FROM meters LEFT JOIN gateways USING (gateway_id)), targeted AS (
    SELECT *, host IS NOT NULL AND port IS NOT NULL AND unit_id IS NOT NULL AS moves,
           (SELECT min(meter_id) FROM placed m
            WHERE t.device_uid IN (m.device_id, m.device_uid) OR t.device_uid IS NULL
            AND m.host = t.host AND m.port = t.port AND m.unit_id = t.unit_id) AS meter_id
    FROM ({MAPPING_ROWS}) t WHERE valid AND layout = 'template'
), winners AS (
    FROM targeted QUALIFY line_id = max(line_id) OVER (PARTITION BY coalesce(
        'meter ' || meter_id, 'serial ' || device_uid, concat_ws(' ', 'at', port, unit_id, host)))
)
SELECT line_id, meter_id AS stored_meter_id, t.device_uid,
       CASE WHEN moves THEN t.host ELSE m.host END AS host,
       CASE WHEN moves THEN t.port ELSE m.port END AS port,
       CASE WHEN moves THEN t.unit_id ELSE m.unit_id END AS unit_id,
       coalesce(t.slot_code, m.slot_code) AS slot_code,
       coalesce(t.description, m.description) AS description, coalesce(t.phase, m.phase) AS phase,
       coalesce(t.status, m.status, CASE WHEN meter_id IS NULL THEN 'Activo' END) AS status,
       coalesce(t.multiplier, m.multiplier, CASE WHEN meter_id IS NULL THEN 1 END)::DOUBLE
           AS multiplier,
       coalesce(t.owner_name, m.owner_name) AS owner_name,
       coalesce(t.parking_slot, m.parking_slot) AS parking_slot,
       coalesce(t.is_active, m.is_active, 1) AS is_active
FROM winners t LEFT JOIN placed m USING (meter_id)
"""


def _build_requests_sql(kind: str) -> str:
    return f"""SELECT *, {parse_json("body", "OBJECT")} AS doc FROM admin_requests
        WHERE request_kind = '{kind}' AND doc IS NOT NULL"""


def _text(name: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{name}') = 'VARCHAR' THEN doc ->> '{name}' END"


_EDITS = {
    **{name: _text(name) for name in ("slot_code", "description", "phase", "status")},
    "multiplier": f"({json_number('doc', 'multiplier', 'DECIMAL(9,4)')})::DOUBLE",
    **{name: _text(name) for name in ("owner_name", "parking_slot")},
    "is_active": """CASE json_type(doc, '$.is_active') WHEN 'NULL' THEN 0
        WHEN 'BOOLEAN' THEN (doc ->> 'is_active')::BOOLEAN::INT END""",
}
_EDIT_IS_VALID = " AND ".join(
    f"(coalesce(json_type(doc, '$.{name}'), 'NULL') = 'NULL' OR {value} IS NOT NULL)"
    for name, value in _EDITS.items()
)
_FINAL_VALUES = ", ".join(
    f"""coalesce(arg_max([{value}], request_id) FILTER (json_exists(doc, '$.{name}')),
        [first({name})])[1] AS {name}""" for name, value in _EDITS.items()
)
EDITED_METERS_SQL = f"""
SELECT meter_id, gateway_id, unit_id, {_FINAL_VALUES}, count(request_id) AS edits_applied
FROM meters LEFT JOIN (FROM ({_build_requests_sql("edit_meter")}) WHERE {_EDIT_IS_VALID}) USING (meter_id)
GROUP BY meter_id, gateway_id, unit_id
"""

_AMOUNT_TYPES = {f"p{number}_price": "DECIMAL(12,6)" for number in PERIOD_NUMBERS}
_AMOUNT_TYPES |= dict.fromkeys(["capacity_fee", "admin_fee"], "DECIMAL(12,2)")
_SAVED_AMOUNTS = ", ".join(
    f"""CASE WHEN json_exists(doc, '$.{name}') THEN {json_number("doc", name, data_type)}
        ELSE 0 END AS {name}"""
    for name, data_type in _AMOUNT_TYPES.items()
)
SAVED_PRICES_SQL = f"""
WITH saved AS (
    FROM (SELECT request_id, bill_year, bill_month, {_SAVED_AMOUNTS}
    FROM ({_build_requests_sql("save_pricing")}))
    WHERE bill_month BETWEEN 1 AND 12 AND COLUMNS(*) IS NOT NULL
    QUALIFY request_id = max(request_id) OVER (PARTITION BY bill_year, bill_month)
)
SELECT bill_year, bill_month,
       {", ".join(f"coalesce(s.{name}, p.{name})::DOUBLE AS {name}" for name in _AMOUNT_TYPES)},
       CASE WHEN request_id IS NULL THEN 'kept' WHEN pricing_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS change, request_id
FROM invoice_pricing p FULL JOIN saved s USING (bill_year, bill_month)
"""
METERS_PER_GATEWAY_SQL = """
SELECT *, (SELECT count(*) FROM meters m WHERE m.gateway_id = g.gateway_id) AS meters,
       count(*) OVER () AS total_gateways, (SELECT count(*) FROM meters) AS total_meters
FROM gateways g
"""
METERS_BY_ADDRESS_SQL = """
SELECT meter_id,
       row_number() OVER (ORDER BY gateway_id NULLS LAST, unit_id NULLS LAST, meter_id) AS list_no,
       gateway_id, host || ':' || port AS gateway, unit_id,
       coalesce(nullif(device_id, ''), device_uid) AS serial, slot_code, description, phase, status,
       multiplier::DOUBLE AS multiplier, owner_name, parking_slot, is_active <> 0 AS is_active
FROM meters LEFT JOIN gateways USING (gateway_id)
"""
MATCH_KEYS_SQL = f"""
SELECT meter_id AS id, host || ':' || port || '|' || unit_id AS match_key, slot_code, description,
       status, coalesce(site, 'unassigned') AS collector
FROM ({LATEST_METERS}) JOIN gateways USING (gateway_id)
LEFT JOIN (SELECT host, port, min(collector) AS site FROM ({POLL_PLAN_SQL}) GROUP BY ALL)
     USING (host, port)
"""
STAYS_SQL = """
WITH heard AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts_utc, reading_id) AS place,
           row_number() OVER (PARTITION BY meter_id, gateway_id, unit_id
                              ORDER BY ts_utc, reading_id) AS place_at_address
    FROM readings WHERE ok = 1 AND gateway_id IS NOT NULL AND unit_id IS NOT NULL
), stays AS (
    SELECT meter_id, gateway_id, unit_id, place - place_at_address, min(place) AS start,
           min(ts_utc) AS first_ts, max(ts_utc) AS last_ts, count(*) AS readings
    FROM heard GROUP BY ALL
)
SELECT meter_id, row_number() OVER own AS stay_no, s.gateway_id, s.unit_id, first_ts, last_ts,
       lead(first_ts) OVER own AS valid_to, s.readings,
       CASE WHEN valid_to IS NOT NULL THEN 'past'
            WHEN m.gateway_id IS NULL OR m.unit_id IS NULL THEN 'completed'
            WHEN m.gateway_id = s.gateway_id AND m.unit_id = s.unit_id THEN 'as_configured'
            ELSE 'elsewhere' END AS finding
FROM stays s JOIN meters m USING (meter_id) WINDOW own AS (PARTITION BY meter_id ORDER BY start)
"""
