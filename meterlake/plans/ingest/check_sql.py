"""DuckDB reference queries for independently validating the ingestion results."""

from meterlake.functions.check_sql import (
    MEASURE_TYPES,
    MEASURES,
    cast_to_doubles,
    parse_iso_timestamp,
    parse_json,
    parse_int,
)
from meterlake.sources.check_sql import (
    ACCEPTED_BULK_ROWS,
    DAILY_ROWS,
    DECODED_READS,
    HISTORY_ROWS,
    LOG_EVENTS,
    POLL_PLAN_SQL,
    POST_DOCUMENTS,
    RUN_ROWS,
)

_POLL_KEY = "ts_utc, host, port, unit_id"
_STORED_POLL_KEYS = f"SELECT {_POLL_KEY} FROM readings JOIN gateways USING (gateway_id)"


def inserted(
    rows: str,
    order: str,
    stored: str = _STORED_POLL_KEYS,
    serial: str = "NULL",
    pick: str = "min",
) -> str:
    """Build SQL selecting the first row per new poll key, with its gateway and meter IDs."""
    return f"""
    SELECT r.*, g.gateway_id, g.gateway_id IS NULL AS new_gateway,
           CASE WHEN {serial} IS NULL
               THEN (SELECT {pick}(meter_id) FROM meters m
                     WHERE m.gateway_id = g.gateway_id AND m.unit_id = r.unit_id)
               ELSE (SELECT min(meter_id) FROM meters m
               WHERE {serial} IN (m.device_id, m.device_uid))
           END AS meter_id
    FROM (SELECT * FROM ({rows}) ANTI JOIN ({stored}) USING ({_POLL_KEY})
          QUALIFY unit_id IS NULL OR row_number()
              OVER (PARTITION BY {_POLL_KEY} ORDER BY {order}) = 1) r
    LEFT JOIN gateways g ON g.host = r.host AND g.port = r.port
    """


ACCEPTED_RUN_ROWS = f"SELECT * FROM ({RUN_ROWS}) WHERE reject_reason IS NULL"
_ACCEPTED_DAY_ROWS = f"SELECT * FROM ({DAILY_ROWS}) WHERE reject_reason IS NULL"
_LATEST_VALUES = ", ".join(
    f"""TRY_CAST((arg_max(decoded_value, read_id) FILTER (field_name = '{name}'))::VARCHAR
        AS {sql_type})
        AS {name}"""
    for name, sql_type in MEASURE_TYPES.items()
)
_POLLS = f"""
SELECT * FROM (SELECT {_POLL_KEY}, {_LATEST_VALUES}, 1 AS ok FROM ({DECODED_READS}) GROUP BY {_POLL_KEY})
WHERE coalesce({MEASURES}) IS NOT NULL
"""

INSERTED_DAY_ROWS = inserted(_ACCEPTED_DAY_ROWS, "line_id")
INSERTED_HISTORY_ROWS = inserted(
    f"SELECT * FROM ({HISTORY_ROWS}) SEMI JOIN gateways USING (host, port)",
    "file_name, line_id",
    pick="max",
)
_INSERTED_RUN_ROWS = inserted(
    ACCEPTED_RUN_ROWS, "post_id, item_no", serial="r.device_uid"
)
_VALUE_COLUMNS = f"meter_id, {cast_to_doubles(MEASURES)}, ok"

IMPORTED_DAY_ROWS_SQL = f"SELECT {_POLL_KEY}, line_id, new_gateway, {_VALUE_COLUMNS}, error FROM ({INSERTED_DAY_ROWS})"
IMPORTED_HISTORY_SQL = f"SELECT ts_utc, gateway_id, unit_id, line_id, {_VALUE_COLUMNS} FROM ({INSERTED_HISTORY_ROWS})"
INGESTED_RUN_READINGS_SQL = f"SELECT post_id, item_no, {_POLL_KEY}, new_gateway, {_VALUE_COLUMNS}, error FROM ({_INSERTED_RUN_ROWS})"
INGESTED_POLLS_SQL = f"SELECT {_POLL_KEY}, new_gateway, {_VALUE_COLUMNS} FROM ({inserted(_POLLS, 'ts_utc')})"


def receipts(accepted_rows: str, serial: str = "NULL") -> str:
    """Build SQL counting the inserted, duplicate and rejected rows of each parseable post."""
    return f"""
    WITH accepted AS ({accepted_rows}), added AS (
        SELECT post_id, count(*) AS n, count(*) FILTER (ok = 1) AS good, count(meter_id) AS links
        FROM ({inserted("FROM accepted", "post_id, item_no", serial=serial)}) GROUP BY ALL
    ), offered AS (SELECT post_id, count(*) AS offers FROM accepted GROUP BY ALL)
    SELECT post_id, endpoint, doc, len(items) AS rows_seen, coalesce(n, 0) AS inserted,
           coalesce(offers, 0) - inserted AS duplicates,
           rows_seen - coalesce(offers, 0) AS rejected,
           coalesce(good, 0) AS inserted_ok, coalesce(links, 0) AS linked
    FROM ({POST_DOCUMENTS}) LEFT JOIN added USING (post_id) LEFT JOIN offered USING (post_id)
    """


RUN_RECEIPTS_SQL = f"""
WITH runs AS (
    SELECT post_id, {parse_iso_timestamp("(doc ->> 'run_start_utc')")} AS run_start_utc,
           {parse_iso_timestamp("(doc ->> 'run_end_utc')")} AS run_end_utc,
           {parse_int("(doc ->> 'exit_code')")} AS exit_code, doc ->> 'source' AS collector,
           doc ->> 'csv_file' AS csv_file, doc ->> 'log_file' AS log_file,
           rows_seen AS readings_count,
           coalesce(json_array_length({parse_json("(doc -> 'gateway_failures')", "ARRAY")}), 0)::BIGINT
               AS failure_count,
           inserted AS inserted_count, duplicates AS duplicate_count, rejected AS rejected_count
    FROM ({receipts(ACCEPTED_RUN_ROWS)}) WHERE endpoint = 'run'
)
SELECT *, run_start_utc IS NULL
          OR post_id = min(post_id) OVER (PARTITION BY run_start_utc)
          AND NOT EXISTS (FROM exec_logs e WHERE e.run_start_utc = runs.run_start_utc) AS logged
FROM runs
"""
BULK_RECEIPTS_SQL = f"""
SELECT post_id, doc ->> 'source' AS collector, doc ->> 'csv_file' AS csv_file, rows_seen, inserted,
       duplicates AS ignored_duplicates, rejected AS skipped, inserted_ok, linked AS inserted_linked
FROM ({receipts(ACCEPTED_BULK_ROWS)}) WHERE endpoint = 'bulk_day'
"""

RECONCILED_DAYS_SQL = f"""
WITH held AS ({_STORED_POLL_KEYS} UNION SELECT {_POLL_KEY} FROM ({_INSERTED_RUN_ROWS})), judged AS (
    SELECT collector, ts_utc, CASE
        WHEN is_held THEN 'stored'
        WHEN line_id = min(line_id) OVER (PARTITION BY {_POLL_KEY}) THEN 'repaired'
        ELSE 'repeated' END AS fate
    FROM ({_ACCEPTED_DAY_ROWS}) LEFT JOIN (SELECT *, true AS is_held FROM held) USING ({_POLL_KEY})
)
SELECT collector, ts_utc::DATE AS utc_day, count(*) AS file_rows,
       count(*) FILTER (fate = 'stored') AS already_stored,
       count(*) FILTER (fate = 'repaired') AS repaired,
       count(*) FILTER (fate = 'repeated') AS repeated,
       min(ts_utc) FILTER (fate = 'repaired') AS first_repaired,
       max(ts_utc) FILTER (fate = 'repaired') AS last_repaired
FROM judged GROUP BY ALL
"""


def _build_append_route_sql(
    table: str, origin: str, rows: str, order: str, **meter_lookup_options: str
) -> str:
    inserted_sql = inserted(rows, order, stored=f"FROM {table}", **meter_lookup_options)
    return f"""FROM {table}
    UNION ALL SELECT '{origin}', {_POLL_KEY}, meter_id, kwh_import, ok FROM ({inserted_sql})"""


_KNOWN_HISTORY = f"""SELECT * FROM ({HISTORY_ROWS})
    SEMI JOIN (SELECT host, port FROM gateways UNION SELECT host, port FROM t3)
    USING (host, port)"""
READINGS_BY_ORIGIN_SQL = f"""
WITH t0 AS (
    SELECT 'stored' AS origin, {_POLL_KEY}, meter_id, kwh_import, ok
    FROM readings LEFT JOIN gateways USING (gateway_id)
),
t1 AS ({_build_append_route_sql("t0", "run", ACCEPTED_RUN_ROWS, "post_id, item_no", serial="r.device_uid")}),
t2 AS ({_build_append_route_sql("t1", "bulk_day", ACCEPTED_BULK_ROWS, "post_id, item_no")}),
t3 AS ({_build_append_route_sql("t2", "daily_csv", _ACCEPTED_DAY_ROWS, "line_id")}),
t4 AS ({_build_append_route_sql("t3", "bootstrap", _KNOWN_HISTORY, "file_name, line_id", pick="max")}),
t5 AS ({_build_append_route_sql("t4", "registers", _POLLS, "ts_utc")})
SELECT origin, coalesce(host || ':' || port, 'unknown') AS gateway, ts_utc::DATE AS utc_day,
       count(*) AS readings, count(*) FILTER (ok = 1) AS readings_ok, count(meter_id) AS linked,
       sum(kwh_import)::DOUBLE AS counter_sum
FROM t5 GROUP BY ALL
"""

DISCOVERED_GATEWAYS_SQL = f"""
WITH mentioned AS (
    SELECT host, port, count(*) AS n, min(place) AS first_place FROM (
        SELECT host, port, [1, post_id, item_no] AS place FROM ({RUN_ROWS})
        WHERE coalesce(reject_reason, 'bad_unit') = 'bad_unit'
        UNION ALL SELECT host, port, [2, line_id] FROM ({_ACCEPTED_DAY_ROWS})
    ) GROUP BY ALL
)
SELECT host, port,
       coalesce(g.gateway_id, (SELECT coalesce(max(gateway_id), 0) FROM gateways)
           + row_number() OVER (PARTITION BY g.gateway_id ORDER BY first_place)) AS gateway_id,
       coalesce(label, host || ':' || port) AS label, g.gateway_id IS NULL AS is_new,
       coalesce(n, 0) AS mentions
FROM gateways g FULL JOIN mentioned USING (host, port)
"""

RUN_CONTENTS_SQL = f"""
WITH runs AS (
    SELECT DISTINCT collector, event_ts AS run_start_utc FROM ({LOG_EVENTS}) WHERE kind = 'run'
), seconds AS (
    SELECT collector, date_trunc('second', run_start_utc) AS since,
           max(run_start_utc) AS run_start_utc
    FROM runs GROUP BY 1, 2
), from_files AS (
    SELECT collector, run_start_utc, count(*) AS n, count(*) FILTER (is_failure) AS failures,
           count(DISTINCT gateway) FILTER (is_failure) AS failing
    FROM (SELECT r.*, run_start_utc, gateway IS NOT NULL AND unit_id <> 0
                 AND coalesce(lower(ok_text), '') NOT IN ('true', '1', 'yes', 'y') AS is_failure
          FROM ({DAILY_ROWS}) r ASOF JOIN seconds s ON r.collector = s.collector AND ts_utc >= since
          WHERE ts_utc IS NOT NULL)
    GROUP BY ALL
), planned AS (
    SELECT collector, count(DISTINCT (host, port)) AS stand_ins FROM ({POLL_PLAN_SQL}) GROUP BY ALL
)
SELECT collector, run_start_utc, n IS NULL AS failed, coalesce(n, stand_ins, 0) AS readings_count,
       readings_count - coalesce(n, 0) AS synthetic_count,
       coalesce(failures, stand_ins, 0) AS failure_count,
       coalesce(failing, stand_ins, 0) AS failed_gateways
FROM runs LEFT JOIN from_files USING (collector, run_start_utc) LEFT JOIN planned USING (collector)
"""

_FIELD_NAMES = ["serial", *MEASURE_TYPES]
DAY_FILE_LINES_SQL = rf"""
WITH newest AS (
    SELECT *, coalesce(device_uid, CASE WHEN field_name = 'kwh_import'
                  THEN decoded_value::VARCHAR::DECIMAL(38,2)::VARCHAR
                  ELSE decoded_value::VARCHAR::DECIMAL(38,3)::VARCHAR END) AS shown
    FROM ({DECODED_READS})
    QUALIFY row_number() OVER (PARTITION BY {_POLL_KEY}, field_name ORDER BY read_id DESC) = 1
), expected AS (
    SELECT *, unnest({_FIELD_NAMES}) AS field_name, unnest(range(7)) AS place
    FROM (SELECT DISTINCT {_POLL_KEY} FROM register_reads)
), polls AS (
    SELECT {_POLL_KEY}, list(shown ORDER BY place) AS texts, count(shown) = 7 AS good,
           first(error ORDER BY place) FILTER (shown IS NULL) AS failure
    FROM expected LEFT JOIN newest USING ({_POLL_KEY}, field_name) GROUP BY ALL
)
SELECT {_POLL_KEY}, strftime(ts_utc, 'readings_%Y%m%d.csv') AS file_name,
       array_to_string(list_transform(
           [strftime(ts_utc, '%Y-%m-%dT%H:%M:%SZ'), host || ':' || port, unit_id::VARCHAR, texts[1]]
           || CASE WHEN good THEN texts[2:] || ['True', '']
                   ELSE ['', '', '', '', '', '', 'False', failure] END,
           lambda x: CASE WHEN regexp_matches(x, '[,"\r\n]')
                          THEN '"' || replace(x, '"', '""') || '"' ELSE coalesce(x, '') END
       ), ',') AS line_text
FROM polls
"""
RUN_LOGS_SQL = f"""
WITH lines AS (
    SELECT l.*, kind, event_ts, http_status, row_number() OVER file AS place,
           coalesce(kind IN ('run', 'ingest', 'collector_error'), false) AS is_border
    FROM probe_log_lines l LEFT JOIN ({LOG_EVENTS}) USING (line_id)
    WINDOW file AS (PARTITION BY l.collector, l.file_name ORDER BY line_no, line_id)
), borders AS (
    SELECT *, lead(place, 1, 1e12) OVER file AS stop, lead(http_status) OVER file AS status
    FROM lines WHERE is_border WINDOW file AS (PARTITION BY collector, file_name ORDER BY place)
), markers AS (
    FROM borders WHERE kind = 'run'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY collector, event_ts)
), own AS (
    SELECT m.collector, m.event_ts, m.file_name, status, l.place, l.line_text
    FROM markers m JOIN lines l ON l.collector = m.collector AND l.file_name = m.file_name
         AND l.place >= m.place AND l.place < stop
    QUALIFY l.place <= max(l.place) FILTER (l.kind IS NOT NULL) OVER (PARTITION BY m.line_id)
)
SELECT collector, event_ts AS run_start_utc, file_name AS log_file, count(*) AS line_count,
       string_agg(line_text || chr(10), '' ORDER BY place) AS log_text, status AS http_status
FROM own GROUP BY ALL
"""
