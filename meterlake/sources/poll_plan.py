"""The addresses that each collector is configured to poll."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    explode,
    flatten,
    get,
    inline,
    lit,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from meterlake.functions import text

DEFAULT_PORT = 502
DEFAULT_INTERVAL_SEC = 900
UNITS_PER_GATEWAY = 32
MAX_UNIT_ID = 255

_UNIT_ENTRY_PATTERN = rf"^([0-9]+)(?:{text.SPACE}*-{text.SPACE}*([0-9]+))?\z"


def poll_interval() -> Column:
    """Return a collector's ``interval_sec``, or the default if it is null or below 1."""
    interval_sec = col("interval_sec")
    return when(interval_sec >= 1, interval_sec).otherwise(DEFAULT_INTERVAL_SEC)


def _split_spec(spec: Column | str) -> Column:
    return array_compact(transform(split(spec, ","), text.non_blank))


def _parse_endpoint(entry: Column) -> Column:
    parts = split(entry, ":", 2)
    port_text = coalesce(text.trimmed(get(parts, 1)), lit(str(DEFAULT_PORT)))
    port = text.whole_number(port_text)
    endpoint = struct(text.trimmed(parts[0]).alias("host"), port.alias("port"))
    return when(port.isNotNull(), endpoint)


def _parse_unit_range(entry: Column) -> Column:
    start_text, stop_text = (
        text.non_empty(regexp_extract(entry, _UNIT_ENTRY_PATTERN, group))
        for group in (1, 2)
    )
    start = start_text.try_cast("int")
    stop = coalesce(stop_text, start_text).try_cast("int")
    return when((start <= MAX_UNIT_ID) & (stop <= MAX_UNIT_ID), sequence(start, stop))


def parse_unit_ids(spec: Column | str) -> Column:
    """Parse a spec like ``1-8,10`` into sorted, distinct unit IDs, skipping invalid entries."""
    spec = coalesce(text.non_blank(spec), lit(f"1-{UNITS_PER_GATEWAY}"))
    ranges = array_compact(transform(_split_spec(spec), _parse_unit_range))
    return array_sort(array_distinct(flatten(ranges)))


def get_planned_gateways(collectors: DataFrame) -> DataFrame:
    """Return one row per collector and distinct gateway it polls, with an array of ``units``."""
    endpoints = array_compact(transform(_split_spec("gateway_spec"), _parse_endpoint))
    return (
        collectors.withColumn("units", parse_unit_ids("unit_spec"))
        .filter(size("units") > 0)
        .select(
            "collector",
            inline(array_distinct(endpoints)),
            "units",
            poll_interval().alias("interval_sec"),
        )
    )


def get_planned_addresses(collectors: DataFrame) -> DataFrame:
    """Return one row per collector, gateway and unit."""
    return get_planned_gateways(collectors).select(
        "collector", "host", "port", explode("units").alias("unit_id"), "interval_sec"
    )
