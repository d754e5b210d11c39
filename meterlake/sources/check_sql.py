"""Independent DuckDB reference queries for validating the readers' output."""

from meterlake.functions.check_sql import (
    ISO_TIME,
    MEASURE_TYPES,
    MEASURES,
    split_csv_fields,
    cast_to_doubles,
    endpoint,
    parse_iso_timestamp,
    parse_json,
    blank_to_null,
    number,
    trim_whitespace,
    parse_int,
)

_DAILY_LINES = f"SELECT *, {split_csv_fields('line_text')} AS f FROM csv_lines WHERE folder = 'daily'"
_DAILY_MEASURES = ", ".join(
    f"{number(f'g[{position}]', dtype)} AS {name}"
    for position, (name, dtype) in enumerate(MEASURE_TYPES.items(), start=5)
)
DAILY_ROWS = f"""
WITH twelve AS (
    SELECT *, CASE len(f) WHEN 11 THEN f[:3] || [NULL] || f[4:] WHEN 12 THEN f
                          WHEN 13 THEN f[:4] || f[6:] END AS g
    FROM ({_DAILY_LINES})
    WHERE {blank_to_null("line_text")} IS NOT NULL AND f[1] IS DISTINCT FROM 'timestamp_utc'
), typed AS (
    SELECT line_id, collector, file_name, CASE WHEN g IS NOT NULL THEN len(f)::INT END AS layout,
           {parse_iso_timestamp("g[1]")} AS ts_utc, g[2] AS gateway, {endpoint("g[2]")},
           {parse_int("g[3]")} AS unit_id, g[4] AS device_uid, {_DAILY_MEASURES}, g[11] AS ok_text,
           CASE WHEN lower(g[11]) IN ('false', '0', 'no') THEN 0
                WHEN g IS NOT NULL THEN 1 END AS ok,
           g[12] AS error
    FROM twelve
)
SELECT *, CASE WHEN layout IS NULL THEN 'bad_layout' WHEN ts_utc IS NULL THEN 'bad_time'
               WHEN port IS NULL THEN 'bad_gateway' WHEN unit_id = 0 THEN 'gateway_down'
               WHEN unit_id IS NULL OR unit_id < 0 THEN 'bad_unit' END AS reject_reason
FROM typed
"""
TYPED_DAY_ROWS_SQL = f"""
SELECT line_id, collector, layout, ts_utc, gateway, unit_id, device_uid, {cast_to_doubles(MEASURES)},
       ok, error, reject_reason
FROM ({DAILY_ROWS})
"""
FILE_PROFILE_SQL = f"""
WITH files AS (
    SELECT collector, file_name, count(*) AS total_lines,
           max(len(f)::INT) FILTER (line_no = 1 AND f[1] = 'timestamp_utc') AS header_fields
    FROM ({_DAILY_LINES}) GROUP BY ALL
), data AS (SELECT *, reject_reason IS NULL AS accepted FROM ({DAILY_ROWS}))
SELECT collector, file_name, total_lines, header_fields, count(line_id) AS data_rows,
       count(*) FILTER (layout = 11) AS rows_11, count(*) FILTER (layout = 12) AS rows_12,
       count(*) FILTER (layout = 13) AS rows_13,
       count(*) FILTER (layout <> header_fields) AS drifted_rows,
       count(*) FILTER (reject_reason = 'gateway_down') AS gateway_down_rows,
       count(*) FILTER (reject_reason <> 'gateway_down') AS other_rejects,
       count(*) FILTER (accepted AND ok = 1) AS ok_rows,
       count(*) FILTER (accepted)
           - count(DISTINCT (ts_utc, host, port, unit_id)) FILTER (accepted) AS repeated_keys
FROM files LEFT JOIN data USING (collector, file_name)
GROUP BY collector, file_name, total_lines, header_fields
"""


def _field_by_name(name: str) -> str:
    return f"f[list_position(names, '{name}')]"


TYPED_HISTORY_ROWS = f"""
WITH lines AS (
    SELECT *, {split_csv_fields("line_text")} AS f FROM csv_lines
    WHERE folder = 'bootstrap' AND lower(file_name) LIKE '%.csv'
), typed AS (
    SELECT line_id, file_name, {parse_iso_timestamp(_field_by_name("ts_utc"))} AS ts_utc,
           {_field_by_name("gateway_host")} AS host,
           {parse_int(f"coalesce({_field_by_name('gateway_port')}, '502')")} AS port,
           {parse_int(_field_by_name("unit_id"))} AS unit_id,
           {", ".join(f"{number(_field_by_name(n), dtype)} AS {n}" for n, dtype in MEASURE_TYPES.items())},
           1 AS ok
    FROM lines JOIN (SELECT collector, file_name, f AS names FROM lines WHERE line_no = 1)
         USING (collector, file_name)
    WHERE line_no > 1
)
SELECT *, CASE WHEN ts_utc IS NULL THEN 'bad_time'
               WHEN host IS NULL OR port IS NULL THEN 'bad_gateway'
               WHEN coalesce(unit_id, 0) = 0 THEN 'bad_unit' END AS reject_reason
FROM typed
"""
HISTORY_ROWS = f"SELECT * FROM ({TYPED_HISTORY_ROWS}) WHERE reject_reason IS NULL"
TYPED_HISTORY_SQL = (
    f"SELECT * REPLACE ({cast_to_doubles(MEASURES)}) FROM ({TYPED_HISTORY_ROWS})"
)

MAPPING_ROWS = f"""
WITH lines AS (
    SELECT *, {split_csv_fields("line_text")} AS f FROM mapping_lines
    WHERE line_no <> 1 AND {blank_to_null("line_text")} IS NOT NULL
), twelve AS (
    SELECT *, CASE len(f)
        WHEN 12 THEN f
        WHEN 7 THEN [f[1], coalesce(f[2], '502')] || f[3:]
        WHEN 5 THEN CASE WHEN regexp_replace(f[2], '[^:|]', '', 'g') = ':|'
            THEN list_transform(regexp_split_to_array(f[2], '[:|]'), lambda x: {blank_to_null("x")})
            ELSE [NULL, NULL, NULL] END || [f[3], f[4], NULL, f[5]] END AS g
    FROM lines
)
SELECT line_id, collector,
       CASE len(f) WHEN 7 THEN 'topology' WHEN 12 THEN 'template' WHEN 5 THEN 'match_key'
                   ELSE 'unknown' END AS layout,
       g[1] AS host, {parse_int("g[2]")} AS port, {parse_int("g[3]")} AS unit_id, g[4] AS slot_code,
       g[5] AS description, g[6] AS phase, g[7] AS status,
       {number("g[8]", "DECIMAL(9,4)")} AS multiplier, g[9] AS owner_name, g[10] AS parking_slot,
       CASE WHEN lower(g[11]) IN ('1', 'true', 'yes') THEN 1
            WHEN lower(g[11]) IN ('0', 'false', 'no', 'inactive') THEN 0 END AS is_active,
       g[12] AS device_uid,
       g[12] IS NOT NULL OR host IS NOT NULL AND port IS NOT NULL AND unit_id IS NOT NULL AS valid
FROM twelve
"""
TYPED_MAPPINGS_SQL = (
    f"SELECT * REPLACE ({cast_to_doubles('multiplier')}) FROM ({MAPPING_ROWS})"
)
MATCH_KEY_SLOTS = f"""
SELECT host, port, unit_id, collector, slot_code FROM ({MAPPING_ROWS})
WHERE valid AND layout = 'match_key'
QUALIFY row_number() OVER (PARTITION BY host, port, unit_id ORDER BY line_id DESC) = 1
"""

LOG_EVENTS = rf"""
WITH lines AS (
    SELECT *, {parse_iso_timestamp(f"regexp_extract(line, '{ISO_TIME}')")} AS first_time
    FROM (SELECT *, {trim_whitespace("line_text")} AS line FROM probe_log_lines) WHERE line <> ''
), kinds AS (
    SELECT *, CASE
        WHEN regexp_full_match(line, '\[GATEWAY OPEN\] \S+') THEN 'gateway_open'
        WHEN regexp_matches(line, '^\[GATEWAY ERROR\] \S+ :: ') THEN 'gateway_error'
        WHEN starts_with(line, '[DONE] ') THEN 'done'
        WHEN regexp_matches(line, '^\[ingest\] status=\d{{1,9}} resp=') THEN 'ingest'
        WHEN starts_with(line, '[collector] ERROR: ') THEN 'collector_error'
        WHEN first_time IS NULL THEN 'other'
        WHEN regexp_full_match(line, '=== RUN {ISO_TIME} ===') THEN 'run'
        WHEN regexp_matches(line, '^\[finalize\] {ISO_TIME} status=\d{{1,9}} resp=') THEN 'finalize'
        WHEN regexp_matches(line, '^{ISO_TIME}  \S+  u=\d{{1,9}}  ') THEN 'unit'
        ELSE 'other' END AS kind
    FROM lines
)
SELECT line_id, collector, file_name, kind,
       CASE WHEN kind IN ('run', 'finalize', 'unit') THEN first_time END AS event_ts,
       CASE WHEN kind LIKE 'gateway%' THEN split_part(line, ' ', 3)
            WHEN kind = 'unit' THEN split_part(line, '  ', 2) END AS gateway,
       CASE WHEN kind = 'unit' THEN split_part(line, '  ', 3)[3:]::INT END AS unit_id,
       CASE WHEN kind IN ('ingest', 'finalize')
            THEN regexp_extract(line, 'status=(\d+)', 1)::INT END AS http_status,
       CASE WHEN kind = 'other' THEN line
            WHEN kind = 'done' THEN line[8:]
            WHEN kind = 'collector_error' THEN line[20:]
            WHEN kind = 'gateway_error' THEN regexp_replace(line, '^\S+ \S+ \S+ :: ', '')
            WHEN kind IN ('ingest', 'finalize') THEN line[strpos(line, 'resp=') + 5:] END AS message
FROM kinds
"""
LOG_EVENTS_SQL = f"SELECT * EXCLUDE (file_name) FROM ({LOG_EVENTS})"

POST_DOCUMENTS = f"""
SELECT post_id, endpoint, doc, coalesce({parse_json("items", "ARRAY")}::JSON[], []) AS items
FROM (SELECT *, {parse_json("body", "OBJECT")} AS doc,
             doc -> CASE endpoint WHEN 'run' THEN '$.readings' ELSE '$.rows' END AS items
      FROM ingest_posts)
WHERE doc IS NOT NULL AND endpoint IN ('run', 'bulk_day')
"""


def _items(endpoint_name: str) -> str:
    return f"""SELECT post_id, generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item
        FROM ({POST_DOCUMENTS}) WHERE endpoint = '{endpoint_name}'"""


def _item_field(name: str) -> str:
    return f"(item ->> '{name}')"


_RUN_TEXTS = {name: _item_field(name) for name in MEASURE_TYPES}
_RUN_TEXTS["power_kw"] = f"coalesce({_item_field('power_kw')}, {_item_field('pow_kw')})"
_SERIALS = ", ".join(
    blank_to_null(_item_field(n))
    for n in ("deviceID", "device_uid", "meter_uid", "uid")
)
RUN_ROWS = f"""
SELECT post_id, item_no, {parse_iso_timestamp(_item_field("timestamp_utc"))} AS ts_utc,
       {_item_field("gateway")} AS gateway,
       {endpoint(_item_field("gateway"))}, {parse_int(_item_field("unit"))} AS unit_id,
       coalesce({_SERIALS}) AS device_uid,
       {", ".join(f"{number(_RUN_TEXTS[n], dtype)} AS {n}" for n, dtype in MEASURE_TYPES.items())},
       CASE WHEN lower({_item_field("ok")}) IN ('1', 'true', 'yes', 'ok') THEN 1 ELSE 0 END AS ok,
       {_item_field("error")} AS error,
       CASE WHEN ts_utc IS NULL THEN 'bad_time' WHEN port IS NULL THEN 'bad_gateway'
            WHEN device_uid IS NULL AND coalesce(unit_id, 0) < 1 THEN 'bad_unit' END
                AS reject_reason
FROM ({_items("run")})
"""
RUN_READINGS_SQL = f"SELECT * EXCLUDE (host, port) REPLACE ({cast_to_doubles(MEASURES)}) FROM ({RUN_ROWS})"

_BULK_MEASURES = ", ".join(
    f"{number(trim_whitespace(_item_field(name)), dtype)} AS {name}"
    for name, dtype in MEASURE_TYPES.items()
)
_BULK_ROWS = f"""
SELECT post_id, item_no, {parse_iso_timestamp(trim_whitespace(_item_field("timestamp_utc")))} AS ts_utc,
       {blank_to_null(_item_field("gateway"))} AS gateway, {endpoint(trim_whitespace(_item_field("gateway")))},
       {parse_int(f"coalesce({blank_to_null(_item_field('unit'))}, {blank_to_null(_item_field('unit_id'))})")} AS unit_id,
       {_BULK_MEASURES},
       CASE WHEN lower({trim_whitespace(_item_field("ok"))}) IN ('false', '0', 'no') THEN 0 ELSE 1 END AS ok,
       {blank_to_null(_item_field("error"))} AS error,
       CASE WHEN ts_utc IS NULL THEN 'bad_time' WHEN port IS NULL THEN 'bad_gateway'
            WHEN unit_id = 0 THEN 'gateway_down'
            WHEN unit_id IS NULL OR unit_id < 0 THEN 'bad_unit' END AS reject_reason
FROM ({_items("bulk_day")})
"""
ACCEPTED_BULK_ROWS = f"SELECT * FROM ({_BULK_ROWS}) WHERE reject_reason IS NULL"
BULK_ROWS_SQL = f"SELECT * EXCLUDE (host, port) REPLACE ({cast_to_doubles(MEASURES)}) FROM ({_BULK_ROWS})"

POLL_PLAN_SQL = rf"""
WITH gateway_entries AS (
    SELECT collector, {blank_to_null("unnest(string_split(gateway_spec, ','))")} AS entry
    FROM collectors
), endpoints AS (
    SELECT DISTINCT collector, {trim_whitespace("split_part(entry, ':', 1)")} AS host,
           CASE WHEN contains(entry, ':') THEN {parse_int(trim_whitespace("entry[strpos(entry, ':') + 1:]"))}
                ELSE 502 END AS port
    FROM gateway_entries WHERE entry IS NOT NULL
), unit_entries AS (
    SELECT collector, unnest(string_split(coalesce({blank_to_null("unit_spec")}, '1-32'), ',')) AS entry
    FROM collectors
), ranges AS (
    SELECT collector, regexp_extract_all(entry, '\d+')::DOUBLE[] AS ends FROM unit_entries
    WHERE regexp_full_match({trim_whitespace("entry")}, '\d+(\s*-\s*\d+)?')
), units AS (
    SELECT DISTINCT collector,
           unnest(generate_series(list_min(ends)::INT, list_max(ends)::INT))::INT AS unit_id
    FROM ranges WHERE list_max(ends) <= 255
)
SELECT collector, host, port, unit_id,
       CASE WHEN interval_sec >= 1 THEN interval_sec ELSE 900 END AS interval_sec
FROM endpoints JOIN units USING (collector) JOIN collectors USING (collector)
WHERE port IS NOT NULL
"""

DECODED_READS = r"""
WITH checked AS (
    SELECT *, list_transform(words, lambda x: CASE WHEN x BETWEEN 0 AND 65535 THEN x::BIGINT END)
               AS w
    FROM register_reads
), joined AS (
    SELECT *, w[1] * 65536 + w[2] AS be, w[2] * 65536 + w[1] AS le,
           CASE word_type WHEN 'float32_be' THEN be WHEN 'float32_le' THEN
               (w[1] % 256 * 256 + w[1] // 256) * 65536 + w[2] % 256 * 256 + w[2] // 256 END
                   AS bits,
           bits // 8388608 % 256 AS exponent, bits % 8388608 / 8388608 AS fraction,
           printf('%04x%04x%04x', w[1], w[2], w[3]) AS digits
    FROM checked
)
SELECT read_id, ts_utc, host, port, unit_id, field_name, word_type, error,
       CASE WHEN field_name = 'serial' AND regexp_full_match(digits, '\d+') THEN digits END
           AS device_uid,
       CASE WHEN field_name <> 'serial' THEN CASE word_type
           WHEN 'u16' THEN w[1]
           WHEN 's16' THEN (w[1] + 32768) % 65536 - 32768
           WHEN 'uint32_be' THEN be
           WHEN 'uint32_le' THEN le
           WHEN 'int32_be' THEN (be + 2147483648) % 4294967296 - 2147483648
           WHEN 'int32_le' THEN (le + 2147483648) % 4294967296 - 2147483648
           WHEN 'u16_scale_0p1' THEN w[1] / 10
           WHEN 'u16_scale_0p001' THEN w[1] / 1000
           WHEN 'uint32_be_scale_0p01' THEN be / 100
           WHEN 'uint32_be_scale_0p001' THEN be / 1000
           WHEN 'int32_be_scale_0p001' THEN ((be + 2147483648) % 4294967296 - 2147483648) / 1000
           ELSE (1 - 2 * (bits // 2147483648)) * CASE
               WHEN exponent = 0 THEN fraction * pow(2, -126)
               WHEN exponent < 255 THEN (1 + fraction) * pow(2, exponent - 127) END
       END END AS decoded_value
FROM joined
"""
REGISTER_VALUES_SQL = f"""
SELECT read_id, field_name, word_type, decoded_value FROM ({DECODED_READS})
WHERE field_name <> 'serial'
"""
