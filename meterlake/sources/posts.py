"""Parse the JSON documents that collectors post: one per run and one per completed day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    current_timestamp,
    from_json,
    lit,
    lower,
    struct,
    transform,
    unix_seconds,
    when,
)

from meterlake.functions import clock, text
from meterlake.functions.json_values import wrap_in_envelope, is_single_value
from meterlake.operators.parsing import explode_and_parse, with_parsed
from meterlake.operators.sizing import repartition_for_parsing
from meterlake.sources.daily_csv import (
    day_row_reject_reason,
    parse_gateway,
    parse_ok_flag,
)
from meterlake.tables import MEASURES

RUN, BULK_DAY = "run", "bulk_day"

# Fields that may contain a reading's serial number, in order of precedence.
SERIAL_FIELDS = ("deviceID", "device_uid", "meter_uid", "uid")
# Values of the ok field that indicate a successful poll in a run post.
SUCCESS_VALUES = ("1", "true", "yes", "ok")

# Fields arrive with inconsistent JSON types, so they are read as strings and cast later.
_HEADER_FIELDS = (
    "run_start_utc",
    "run_end_utc",
    "exit_code",
    "source",
    "csv_file",
    "log_file",
    "log_text",
)
_READING_FIELDS = ("timestamp_utc", "gateway", "unit", *MEASURES, "ok", "error")
_ARRAY_FIELDS = {
    "readings": (*_READING_FIELDS, *SERIAL_FIELDS, "pow_kw"),
    "rows": (*_READING_FIELDS, "unit_id"),
    "gateway_failures": ("gateway", "unit", "error"),
}
_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "unparsed"}


def _string_fields_ddl(field_names: tuple[str, ...]) -> str:
    return ", ".join(f"`{name}` string" for name in field_names)


def _parse_body(fields_ddl: str) -> Column:
    schema = f"doc struct<{fields_ddl}>, sealed boolean, unparsed string"
    return from_json(wrap_in_envelope("body"), schema, _JSON_OPTIONS)


def _is_fully_parsed(parsed: Column) -> Column:
    return parsed["sealed"] & parsed["unparsed"].isNull()


def _parse_with_schema() -> Column:
    array_ddls = (
        f"`{name}` array<struct<{_string_fields_ddl(fields)}>>"
        for name, fields in _ARRAY_FIELDS.items()
    )
    return _parse_body(", ".join([_string_fields_ddl(_HEADER_FIELDS), *array_ddls]))


def _parse_per_element() -> Column:
    """On schema mismatch, parse array elements separately so a malformed one affects no others."""
    arrays_ddl = ", ".join(f"`{name}` array<string>" for name in _ARRAY_FIELDS)

    def parse_elements(elements: Column, field_names: tuple[str, ...]) -> Column:
        return transform(
            elements,
            lambda element: from_json(element, _string_fields_ddl(field_names)),
        )

    def parse_arrays(document: Column) -> Column:
        return struct(
            *(document[name].alias(name) for name in _HEADER_FIELDS),
            *(
                parse_elements(document[name], fields).alias(name)
                for name, fields in _ARRAY_FIELDS.items()
            ),
        )

    is_complete = _is_fully_parsed(
        _parse_body(_string_fields_ddl((*_HEADER_FIELDS, *_ARRAY_FIELDS)))
    )
    raw_document = _parse_body(f"{_string_fields_ddl(_HEADER_FIELDS)}, {arrays_ddl}")[
        "doc"
    ]
    return when(is_complete, transform(array(raw_document), parse_arrays)[0])


def _build_document(parsed: Column) -> dict[str, Column]:
    document = when(_is_fully_parsed(parsed), parsed["doc"]).otherwise(
        _parse_per_element()
    )
    return {"doc": when(is_single_value("body"), document)}


def _array_size_or_zero(items: Column) -> Column:
    return coalesce(array_size(items), lit(0)).cast("bigint")


def posts_from_lines(lines: DataFrame, id_offset: int = 0) -> DataFrame:
    """Convert JSON lines to posts, with ``post_id`` set to ``line_id`` plus ``id_offset``.

    Files whose name starts with 'bulk_day' contain bulk-day posts; all others contain run posts.
    """
    is_bulk = col("file_name").startswith(BULK_DAY)
    return lines.select(
        (col("line_id") + id_offset).alias("post_id"),
        clock.from_epoch_seconds(unix_seconds(current_timestamp())).alias(
            "received_at"
        ),
        when(is_bulk, BULK_DAY).otherwise(RUN).alias("endpoint"),
        col("line_text").alias("body"),
    )


def parse_post_documents(posts: DataFrame) -> DataFrame:
    """Parse each run or bulk post once. A post is ``readable`` if it is one complete JSON object."""
    is_run = col("endpoint") == RUN
    return (
        repartition_for_parsing(posts.filter(col("endpoint").isin(RUN, BULK_DAY)))
        .transform(with_parsed, _parse_with_schema(), _build_document)
        .select(
            "post_id",
            "endpoint",
            col("doc").isNotNull().alias("readable"),
            when(col("doc").isNull(), col("body")).alias("unreadable_body"),
            text.iso_time("doc.run_start_utc").alias("run_start_utc"),
            text.iso_time("doc.run_end_utc").alias("run_end_utc"),
            text.whole_number("doc.exit_code").alias("exit_code"),
            col("doc.source").alias("collector"),
            "doc.csv_file",
            "doc.log_file",
            "doc.log_text",
            "doc.gateway_failures",
            when(is_run, col("doc.readings")).alias("readings"),
            when(~is_run, col("doc.rows")).alias("rows"),
        )
        .withColumns(
            {
                "rows_seen": _array_size_or_zero(col("readings"))
                + _array_size_or_zero(col("rows")),
                "failure_count": _array_size_or_zero(col("gateway_failures")),
            }
        )
    )


def _parse_run_reading(item: Column) -> dict[str, Column]:
    raw = {name: item[name] for name in MEASURES}
    raw["power_kw"] = coalesce(item["power_kw"], item["pow_kw"])
    return {
        "ts_utc": text.iso_time(item["timestamp_utc"]),
        **parse_gateway(item["gateway"]),
        "unit_id": text.whole_number(item["unit"]),
        "device_uid": coalesce(*(text.non_blank(item[name]) for name in SERIAL_FIELDS)),
        **{
            name: text.number(raw[name], data_type)
            for name, data_type in MEASURES.items()
        },
        "ok": when(lower(item["ok"]).isin(*SUCCESS_VALUES), 1).otherwise(0),
        "error": item["error"],
    }


def parse_run_rows(documents: DataFrame) -> DataFrame:
    """Explode run posts into typed readings. The unit is optional when a serial is present."""
    is_invalid_unit = col("unit_id").isNull() | (col("unit_id") < 1)
    return documents.select(
        "post_id", explode_and_parse("readings", _parse_run_reading)
    ).withColumn(
        "reject_reason",
        when(col("ts_utc").isNull(), "bad_time")
        .when(col("port").isNull(), "bad_gateway")
        .when(col("device_uid").isNull() & is_invalid_unit, "bad_unit"),
    )


def _parse_bulk_row(item: Column) -> dict[str, Column]:
    raw = {name: text.trimmed(item[name]) for name in _ARRAY_FIELDS["rows"]}
    return {
        "ts_utc": text.iso_time(raw["timestamp_utc"]),
        **parse_gateway(text.non_empty(raw["gateway"])),
        "unit_id": text.whole_number(
            coalesce(text.non_empty(raw["unit"]), raw["unit_id"])
        ),
        **{
            name: text.number(raw[name], data_type)
            for name, data_type in MEASURES.items()
        },
        "ok": parse_ok_flag(raw["ok"]),
        "error": text.non_empty(raw["error"]),
    }


def parse_bulk_rows(documents: DataFrame) -> DataFrame:
    """Explode bulk-day posts into typed rows, validated by the same rules as daily CSV files."""
    rows = documents.select("post_id", explode_and_parse("rows", _parse_bulk_row))
    return rows.withColumn("reject_reason", day_row_reject_reason())
