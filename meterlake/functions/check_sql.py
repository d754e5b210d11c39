"""DuckDB expressions for the text, time and tariff rules, used by the reference SQL in tests."""

PERIOD_NUMBERS = range(1, 7)
MEASURE_TYPES = {
    "volt_v": "DECIMAL(12,3)",
    "current_a": "DECIMAL(12,3)",
    "power_kw": "DECIMAL(12,3)",
    "freq_hz": "DECIMAL(8,3)",
    "pf": "DECIMAL(8,3)",
    "kwh_import": "DECIMAL(14,2)",
}
MEASURES = ", ".join(MEASURE_TYPES)
SPACE = r"[\t-\r\x{85}\p{Z}]"
ISO_TIME = r"\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:[0-5]\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?"


def cast_to_doubles(columns: str) -> str:
    """Cast each column in a comma-separated list to DOUBLE, preserving its name."""
    return ", ".join(
        f"{name}::DOUBLE AS {name}" for name in map(str.strip, columns.split(","))
    )


def repeat_per_period(template: str, separator: str = ", ") -> str:
    """Repeat the template for each tariff period, replacing ``#`` with the period number."""
    return separator.join(
        template.replace("#", str(period)) for period in PERIOD_NUMBERS
    )


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def blank_to_null(text: str) -> str:
    return f"nullif({trim_whitespace(text)}, '')"


def parse_int(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+') THEN TRY_CAST({text} AS INTEGER) END"


def number(text: str, dtype: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {dtype}) END"


def parse_iso_timestamp(text: str) -> str:
    without_offset = rf"regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '')"
    is_iso = f"regexp_full_match({text}, '{ISO_TIME}')"
    return f"CASE WHEN {is_iso} THEN TRY_CAST({without_offset} AS TIMESTAMP) END"


def endpoint(gateway: str) -> str:
    """Split a gateway string into ``host`` and ``port`` columns."""
    port = parse_int(f"regexp_extract({gateway}, '^[^:]+:([^:]*)$', 1)")
    return f"split_part({gateway}, ':', 1) AS host, {port} AS port"


def split_csv_fields(line: str) -> str:
    """Split a CSV line into a list of unquoted, trimmed fields. Blank fields become null."""
    raw_fields = (
        f"""regexp_extract_all(',' || {line}, ',(\\s*"(?:[^"]|"")*"\\s*|[^,]*)', 1)"""
    )
    unquoted = f"""replace({trim_whitespace("x")}[2:-2], '""', '"')"""
    field = (
        f"""CASE WHEN {trim_whitespace("x")} LIKE '"%"' THEN {unquoted} ELSE x END"""
    )
    return f"list_transform({raw_fields}, lambda x: {blank_to_null(field)})"


def parse_json(text: str, expected_type: str) -> str:
    """Parse the text as JSON; null unless it is a complete 'OBJECT' or 'ARRAY', as requested."""
    parsed = f"TRY_CAST({text} AS JSON)"
    return f"CASE WHEN json_type({parsed}) = '{expected_type}' THEN {parsed} END"


def json_number(document: str, key: str, dtype: str) -> str:
    is_number = f"json_type({document}, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN TRY_CAST({document} ->> '{key}' AS {dtype}) END"


def local(ts: str) -> str:
    return f"(({ts} AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Madrid')"


def local_month(ts: str) -> str:
    return f"date_trunc('month', {local(ts)})::DATE"


def floor_to_quarter_hour(ts: str) -> str:
    return f"time_bucket(INTERVAL 15 MINUTE, {ts})"


def is_holiday(day: str) -> str:
    """Check whether a date is a national holiday. Valid for 1900-2199.

    Good Friday is the first Friday on or after the day before the paschal full moon.
    """
    age = f"((19 * (year({day}) % 19) + 24) % 30)"
    full_moon = f"make_date(year({day}), 3, 21) + ({age} - ({age} >= 28)::INT)::INT"
    fixed_dates = "'01-01', '01-06', '05-01', '08-15', '10-12', '11-01', '12-06', '12-08', '12-25'"
    return f"""(strftime({day}, '%m-%d') IN ({fixed_dates})
        OR isodow({day}) = 5 AND date_diff('day', {full_moon}, {day}::DATE) BETWEEN -1 AND 5)"""


def tariff_period(local_ts: str) -> str:
    hour = f"hour({local_ts})"
    peak_period = f"[1, 1, 2, 4, 4, 3, 1, 3, 3, 4, 2, 1][month({local_ts})]"
    return f"""'P' || CASE
        WHEN {hour} < 8 OR isodow({local_ts}) > 5 OR {is_holiday(local_ts)} THEN 6
        WHEN {hour} BETWEEN 10 AND 13 OR {hour} BETWEEN 18 AND 21 THEN {peak_period}
        ELSE {peak_period} + 1 END"""


YEAR_AND_MONTH = "year(month)::INT AS bill_year, month(month)::INT AS bill_month"
HAS_ADDRESS = "gateway_id IS NOT NULL AND unit_id IS NOT NULL"
GATEWAY_NAME = "coalesce(host || ':' || port, 'gateway_id=' || gateway_id)"
LATEST_METERS = f"""SELECT * FROM meters WHERE {HAS_ADDRESS}
    QUALIFY row_number() OVER (PARTITION BY gateway_id, unit_id ORDER BY meter_id DESC) = 1"""
