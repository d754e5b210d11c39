"""Meter and gateway dimension views with one row per key, so joins never duplicate a reading."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
)

from meterlake.functions.text import format_gateway_address, non_empty
from meterlake.operators.ordering import get_last_per_key
from meterlake.tables import ADDRESS_KEY, ENDPOINT_KEY

ACTIVE_STATUS = "Activo"
# A charger that draws more than this many kW is charging.
CHARGING_KW = 0.5
# A device that uses less than this many kWh in a period is idle.
MIN_CONSUMPTION_KWH = 0.5


def has_address() -> Column:
    """Check whether both ``gateway_id`` and ``unit_id`` are non-null."""
    return col("gateway_id").isNotNull() & col("unit_id").isNotNull()


def is_successful_poll() -> Column:
    """Check whether a poll succeeded. A null ``ok`` counts as a failure."""
    return col("ok").eqNullSafe(1)


def is_charging() -> Column:
    """Check whether ``power_kw`` exceeds the charging threshold."""
    return col("power_kw") > lit(CHARGING_KW).cast("decimal(12,3)")


def mean_power() -> Column:
    """Average ``power_kw`` using an exact sum, clamping negative values to 0. Assumes no nulls."""
    return F.sum(greatest("power_kw", lit(0))).cast("double") / count("*")


def filter_valid_counters(readings: DataFrame) -> DataFrame:
    """Return the successful polls that have an address and a counter value."""
    return readings.filter(
        is_successful_poll() & has_address() & col("kwh_import").isNotNull()
    )


def active_meters(meters: DataFrame) -> DataFrame:
    """Return the billable meters (``is_active`` is 1), regardless of ``status``."""
    return meters.filter(col("is_active") == 1)


def get_meter_ids_by_address(
    meters: DataFrame, agg_func: Callable[[str], Column] = F.min
) -> DataFrame:
    """Return one ``meter_id`` per mapped address, by default the lowest."""
    return (
        meters.filter(has_address())
        .groupBy(*ADDRESS_KEY)
        .agg(agg_func("meter_id").alias("meter_id"))
    )


def get_mapped_addresses(meters: DataFrame) -> DataFrame:
    """Return the distinct addresses that have a meter."""
    return meters.filter(has_address()).select(*ADDRESS_KEY).distinct()


def get_current_meters(meters: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` of the latest meter (highest ``meter_id``) for each mapped address."""
    mapped_meters = meters.filter(has_address()).select(
        *ADDRESS_KEY, "meter_id", *columns
    )
    return get_last_per_key(mapped_meters, ADDRESS_KEY, ["meter_id"]).drop("meter_id")


def distinct_serials() -> Column:
    """Return the distinct, non-empty serials from ``device_id`` and the legacy ``device_uid``."""
    serials = array(non_empty("device_id"), non_empty("device_uid"))
    return array_distinct(array_compact(serials))


def get_meter_ids_by_serial(meters: DataFrame) -> DataFrame:
    """Map each serial, as ``device_uid``, to its lowest ``meter_id``."""
    meter_serials = meters.select(
        "meter_id", explode(distinct_serials()).alias("device_uid")
    )
    return meter_serials.groupBy("device_uid").agg(F.min("meter_id").alias("meter_id"))


def display_serial() -> Column:
    """Return the serial to display: ``device_id``, falling back to ``device_uid``."""
    return coalesce(non_empty("device_id"), "device_uid")


def slot_label() -> Column:
    """Return ``slot_code``, falling back to a label built from the address."""
    gateway, unit = (
        coalesce(col(name).cast("string"), lit("None")) for name in ADDRESS_KEY
    )
    return coalesce(non_empty("slot_code"), concat(lit("G"), gateway, lit("-U"), unit))


def get_gateway_ids_by_endpoint(gateways: DataFrame) -> DataFrame:
    """Return the lowest ``gateway_id`` for each host and port."""
    return gateways.groupBy(*ENDPOINT_KEY).agg(F.min("gateway_id").alias("gateway_id"))


def add_gateway_name(df: DataFrame, gateways: DataFrame) -> DataFrame:
    """Add ``gateway`` to aggregated rows: host:port, or the id if the gateway was deleted."""
    gateway_names = gateways.select(
        "gateway_id", format_gateway_address().alias("gateway")
    )
    fallback_name = concat(lit("gateway_id="), col("gateway_id").cast("string"))
    joined = df.join(gateway_names, "gateway_id", "left")
    return joined.withColumn("gateway", coalesce("gateway", fallback_name))


def row_count_subquery(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery."""
    return df.agg(count("*")).scalar()
