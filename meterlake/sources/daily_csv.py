"""Parsing of the collectors' daily CSV files, whose schema drifts between 11, 12 and 13 fields.

All layouts start with timestamp, gateway and unit and end with the six measures, ok and error.
Rows may not match the file's header, so each row's layout is inferred from its field count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    element_at,
    greatest,
    lit,
    lower,
    size,
    when,
)

from meterlake.functions import ColumnOrName, text
from meterlake.operators.parsing import with_parsed
from meterlake.operators.sizing import repartition_for_parsing
from meterlake.tables import MEASURES

# The 12-field header. With 11 fields device_uid is absent; with 13 a serial follows it.
HEADER = ("timestamp_utc", "gateway", "unit", "device_uid", *MEASURES, "ok", "error")
LAYOUTS = (11, 12, 13)
FILE_NAME = "readings_%s.csv"
FILE_KEY = ["collector", "file_name"]

# Values of the ok field that indicate a failed poll in a daily file.
FAILURE_VALUES = ("false", "0", "no")


def parse_ok_flag(ok_text: ColumnOrName) -> Column:
    """Return 0 for a failure value and 1 for anything else, including blanks."""
    return when(lower(ok_text).isin(*FAILURE_VALUES), 0).otherwise(1)


def parse_gateway(gateway: Column) -> dict[str, Column]:
    """Return ``gateway`` with its parsed ``host`` and ``port`` (null port if malformed)."""
    host = text.gateway_host(gateway)
    port = text.gateway_port(gateway)
    return {"gateway": gateway, "host": host, "port": port}


def day_row_reject_reason() -> Column:
    """Return the reject reason for a parsed daily row, or null if the row is valid."""
    return (
        when(col("ts_utc").isNull(), "bad_time")
        .when(col("port").isNull(), "bad_gateway")
        .when(col("unit_id") == 0, "gateway_down")
        .when(col("unit_id").isNull() | (col("unit_id") < 0), "bad_unit")
    )


def text_if_rejected() -> Column:
    """Return ``line_text`` for rejected rows so an operator can repair them, otherwise null."""
    return when(col("reject_reason").isNotNull(), col("line_text"))


def _parse_fields(fields: Column) -> dict[str, Column]:
    field_count = size(fields)
    valid_fields = when(field_count.between(min(LAYOUTS), max(LAYOUTS)), fields)

    def get_trailing_field(name: str) -> Column:
        return element_at(valid_fields, HEADER.index(name) - len(HEADER))

    return {
        "field_count": field_count,
        "is_header": fields[0] == HEADER[0],
        "ts_utc": text.iso_time(valid_fields[0]),
        **parse_gateway(text.non_empty(valid_fields[1])),
        "unit_id": text.whole_number(valid_fields[2]),
        "device_uid": when(field_count >= len(HEADER), text.non_empty(valid_fields[3])),
        **{
            name: text.number(get_trailing_field(name), dtype)
            for name, dtype in MEASURES.items()
        },
        "ok_text": get_trailing_field("ok"),
        "error": text.non_empty(get_trailing_field("error")),
    }


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse all daily file lines, adding ``field_count``, ``is_header`` and ``is_data``."""
    daily_lines = repartition_for_parsing(lines.filter(col("folder") == "daily"))
    field_count = col("field_count")
    has_known_layout = field_count.isin(*LAYOUTS)
    is_blank = (field_count == 1) & ~text.has_content("line_text")
    status_columns = {
        "is_data": ~col("is_header") & ~is_blank,
        "layout": when(has_known_layout, field_count),
        "ok": when(has_known_layout, parse_ok_flag("ok_text")),
        "reject_reason": when(has_known_layout, day_row_reject_reason()).otherwise(
            "bad_layout"
        ),
    }
    parsed = with_parsed(daily_lines, text.csv_fields("line_text"), _parse_fields)
    return parsed.withColumns(status_columns).withColumn(
        "line_text", text_if_rejected()
    )


def parse_daily_rows(lines: DataFrame) -> DataFrame:
    """Parse the data lines of daily files and add ``reject_reason`` (null for valid rows).

    Blank lines and headers are dropped wherever they appear. The probe writes unit 0 when
    the gateway does not respond.
    """
    data = _parse_lines(lines).filter("is_data")
    return data.drop("folder", "field_count", "is_header", "is_data")


def profile_files(lines: DataFrame) -> DataFrame:
    """Profile each daily file: layouts, drift from its header, rejected rows and duplicate keys."""
    reason = col("reject_reason")
    is_data = col("is_data")
    is_accepted = is_data & reason.isNull()
    count_conditions = {
        "total_lines": lit(True),
        "data_rows": is_data,
        **{f"rows_{n}": is_data & (col("layout") == n) for n in LAYOUTS},
        "gateway_down_rows": is_data & (reason == "gateway_down"),
        "other_rejects": is_data & (reason != "gateway_down"),
        "ok_rows": is_accepted & (col("ok") == 1),
    }
    header_fields = when((col("line_no") == 1) & col("is_header"), col("field_count"))
    key_stats = (
        _parse_lines(lines)
        .groupBy(*FILE_KEY, "ts_utc", "host", "port", "unit_id")
        .agg(
            F.max(header_fields).alias("header_fields"),
            greatest(count_if(is_accepted) - 1, lit(0)).alias("repeated_keys"),
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )
    file_stats = key_stats.groupBy(*FILE_KEY).agg(
        F.max("header_fields").alias("header_fields"),
        *(F.sum(name).alias(name) for name in [*count_conditions, "repeated_keys"]),
    )
    drifted_count = sum(
        when(col("header_fields") != n, col(f"rows_{n}")).otherwise(0) for n in LAYOUTS
    )
    return file_stats.select(
        *FILE_KEY,
        "total_lines",
        "header_fields",
        "data_rows",
        *(f"rows_{n}" for n in LAYOUTS),
        drifted_count.alias("drifted_rows"),
        "gateway_down_rows",
        "other_rejects",
        "ok_rows",
        "repeated_keys",
    )
