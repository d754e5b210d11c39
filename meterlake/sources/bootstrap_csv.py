"""Parsing of historical CSV files, each with a header that defines its column layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    lower,
    min_by,
    nullif,
    struct,
    try_element_at,
    when,
)

from meterlake.functions import text
from meterlake.operators.joins import lookup
from meterlake.operators.parsing import with_parsed
from meterlake.operators.sizing import repartition_for_parsing
from meterlake.sources.daily_csv import FILE_KEY, text_if_rejected
from meterlake.sources.poll_plan import DEFAULT_PORT
from meterlake.tables import MEASURES

COLUMNS = ("ts_utc", "gateway_host", "gateway_port", "unit_id", *MEASURES)


def _get_column_positions(lines: DataFrame) -> DataFrame:
    """Return each file's known column positions as the struct ``at``, null for missing columns."""
    positions = (
        nullif(array_position("names", name), lit(0)).cast("int").alias(name)
        for name in COLUMNS
    )
    return (
        lines.filter(col("line_no") == 1)
        .groupBy(*FILE_KEY)
        .agg(min_by("line_text", "line_id").alias("header"))
        .withColumn("names", text.csv_fields("header"))
        .select(*FILE_KEY, struct(*positions).alias("at"))
    )


def _parse_fields(fields: Column) -> dict[str, Column]:
    fields_by_name = {name: try_element_at(fields, f"at.{name}") for name in COLUMNS}
    port = coalesce(
        text.non_empty(fields_by_name["gateway_port"]), lit(str(DEFAULT_PORT))
    )
    return {
        "ts_utc": text.iso_time(fields_by_name["ts_utc"]),
        "host": text.non_empty(fields_by_name["gateway_host"]),
        "port": text.whole_number(port),
        "unit_id": text.whole_number(fields_by_name["unit_id"]),
        **{
            name: text.number(fields_by_name[name], dtype)
            for name, dtype in MEASURES.items()
        },
        "ok": lit(1),
        "error": lit(None).cast("string"),
    }


def parse_bootstrap_rows(lines: DataFrame) -> DataFrame:
    """Parse the data lines of history files and add ``reject_reason`` (null for valid rows)."""
    history = lines.filter(
        (col("folder") == "bootstrap") & lower("file_name").endswith(".csv")
    )
    data = history.filter((col("line_no") != 1) & text.has_content("line_text"))
    data = lookup(
        repartition_for_parsing(data),
        _get_column_positions(history),
        FILE_KEY,
        spread_by=["line_id"],
    )
    reject_reason = (
        when(col("ts_utc").isNull(), "bad_time")
        .when(col("host").isNull() | col("port").isNull(), "bad_gateway")
        .when(col("unit_id").isNull() | (col("unit_id") == 0), "bad_unit")
    )
    return (
        with_parsed(data, text.csv_fields("line_text"), _parse_fields)
        .withColumn("reject_reason", reject_reason)
        .withColumn("line_text", text_if_rejected())
        .drop("folder", "at")
    )
