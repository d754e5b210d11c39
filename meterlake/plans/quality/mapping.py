"""Checks for mismatches between the meter configuration and the deployed devices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    lit,
    struct,
    when,
)

from meterlake.functions.text import non_empty
from meterlake.operators.counters import aggregate_steps
from meterlake.operators.joins import lookup, salted_join
from meterlake.operators.ordering import add_global_row_number
from meterlake.plans import dimensions
from meterlake.sources.register_reads import SERIAL_FIELD, decode_reads
from meterlake.tables import ADDRESS_KEY, ENDPOINT_KEY

# A device whose counter is at or below this threshold is considered unused.
UNUSED_COUNTER_KWH = 2


def find_unmapped_readings(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Return readings from addresses that are not mapped to a meter."""
    with_address = readings.filter(dimensions.has_address())
    return lookup(
        with_address, dimensions.get_mapped_addresses(meters), ADDRESS_KEY, "left_anti"
    )


def filter_consumers(address_totals: DataFrame) -> DataFrame:
    """Keep addresses whose total counter increase is at least ``MIN_CONSUMPTION_KWH``."""
    return address_totals.filter(col("rise") >= dimensions.MIN_CONSUMPTION_KWH).select(
        *ADDRESS_KEY,
        col("rise").alias("consumed_kwh"),
        col("counters").alias("readings"),
        col("first.ts_utc").alias("first_seen"),
        col("last.ts_utc").alias("last_seen"),
    )


def find_unmapped_consumers(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Return unmapped addresses that consume energy, as defined by `filter_consumers`."""
    counters = find_unmapped_readings(
        dimensions.filter_valid_counters(readings), meters
    )
    return filter_consumers(aggregate_steps(counters, ADDRESS_KEY))


def find_unmapped_reporters(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Return unmapped addresses with a counter above ``UNUSED_COUNTER_KWH``, even if constant."""
    return (
        readings.filter(
            dimensions.has_address() & (col("kwh_import") > UNUSED_COUNTER_KWH)
        )
        .groupBy(*ADDRESS_KEY)
        .agg(count("*").alias("readings"), F.min("ts_utc").alias("first_seen"))
        .join(meters, ADDRESS_KEY, "left")
        .filter(col("meter_id").isNull())
        .select(*ADDRESS_KEY, "readings", "first_seen")
    )


def rank_unmapped_reporters(
    readings: DataFrame, meters: DataFrame, gateways: DataFrame
) -> DataFrame:
    """Add gateway names to `find_unmapped_reporters` and rank by descending reading count."""
    reporters = dimensions.add_gateway_name(
        find_unmapped_reporters(readings, meters), gateways
    )
    ranked = add_global_row_number(
        reporters, [desc("readings"), "first_seen", *ADDRESS_KEY], "list_no"
    )
    return ranked.select(*ADDRESS_KEY, "gateway", "readings", "list_no")


def find_mapping_conflicts(meters: DataFrame) -> DataFrame:
    """Return one row per meter and address, serial or slot code shared with another meter."""

    def explode_mappings(kind: str, values: Column) -> DataFrame:
        value = explode(array_compact(values)).alias("shared_value")
        return meters.select(lit(kind).alias("kind"), value, "meter_id", "is_active")

    address = when(dimensions.has_address(), concat_ws("|", *ADDRESS_KEY))
    mappings = (
        explode_mappings("address", array(address))
        .unionByName(explode_mappings("serial", dimensions.distinct_serials()))
        .unionByName(explode_mappings("slot", array(non_empty("slot_code"))))
    )
    join_keys = ["kind", "shared_value"]
    conflicts = (
        mappings.groupBy(*join_keys)
        .agg(
            count("*").alias("claimants"),
            count_if(col("is_active") == 1).alias("active_claimants"),
            F.min("meter_id").alias("lowest_meter_id"),
            F.max("meter_id").alias("highest_meter_id"),
        )
        .filter(col("claimants") > 1)
    )
    return salted_join(
        mappings.drop("is_active"),
        conflicts,
        join_keys,
        "inner",
        spread_by=["meter_id"],
    )


def check_serials(
    reads: DataFrame, meters: DataFrame, gateways: DataFrame
) -> DataFrame:
    """Check whether each device serial was read at its configured address."""
    address = struct(*ENDPOINT_KEY, "unit_id")
    serial_reads = decode_reads(reads.filter(col("field_name") == SERIAL_FIELD))
    serial_reads = serial_reads.select(
        "read_id", "device_uid", address.alias("seen_at")
    )
    for dimension, join_key in (
        (dimensions.get_meter_ids_by_serial(meters), "device_uid"),
        (meters.select("meter_id", *ADDRESS_KEY), "meter_id"),
        (gateways.select("gateway_id", *ENDPOINT_KEY), "gateway_id"),
    ):
        serial_reads = lookup(
            serial_reads, dimension, [join_key], spread_by=["read_id"]
        )
    finding = (
        when(col("device_uid").isNull(), "unreadable")
        .when(col("meter_id").isNull(), "unknown_device")
        .when(~dimensions.has_address(), "no_address")
        .when(col("seen_at") == address, "as_configured")
        .otherwise("elsewhere")
    )
    return serial_reads.select(
        "read_id", "device_uid", "meter_id", finding.alias("finding")
    )
