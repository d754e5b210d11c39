"""Checks for polling gaps and for addresses with no successful readings."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, when

from meterlake.functions import clock
from meterlake.functions.amounts import coalesce_zero
from meterlake.operators.series import add_previous_reading
from meterlake.plans.dimensions import (
    has_address,
    is_successful_poll,
    get_meter_ids_by_address,
)
from meterlake.sources.poll_plan import DEFAULT_INTERVAL_SEC, get_planned_addresses
from meterlake.tables import ADDRESS_KEY, ENDPOINT_KEY, READING_ORDER

# Consecutive readings more than this many polling intervals apart count as a gap.
GAP_THRESHOLD_INTERVALS = 1.5


def find_polling_gaps(
    readings: DataFrame,
    meters: DataFrame,
    start: datetime,
    end: datetime,
    interval_sec: int = DEFAULT_INTERVAL_SEC,
) -> DataFrame:
    """Find each mapped address's polling gaps in a period, including leading and trailing gaps."""
    meters_by_address = get_meter_ids_by_address(meters, F.max)
    period_bounds = explode(
        array(clock.timestamp_literal(start), clock.timestamp_literal(end))
    ).alias("ts_utc")
    timestamps = (
        readings.filter(
            is_successful_poll() & has_address() & clock.in_range(start, end)
        )
        .select(*ADDRESS_KEY, *READING_ORDER)
        .unionByName(
            meters_by_address.select(*ADDRESS_KEY, period_bounds),
            allowMissingColumns=True,
        )
    )
    gap_threshold = clock.interval_seconds(lit(interval_sec * GAP_THRESHOLD_INTERVALS))
    is_gap = col("ts_utc") - col("previous.ts_utc") > gap_threshold
    gap_seconds = clock.elapsed_seconds("previous.ts_utc", "ts_utc")
    return (
        add_previous_reading(timestamps, ADDRESS_KEY, where=is_gap)
        .join(meters_by_address, ADDRESS_KEY)
        .select(
            *ADDRESS_KEY,
            col("previous.ts_utc").alias("gap_start"),
            col("ts_utc").alias("gap_end"),
            "meter_id",
            (F.round(gap_seconds / interval_sec).cast("bigint") - 1).alias(
                "missing_polls"
            ),
        )
    )


def find_unresponsive_addresses(
    collectors: DataFrame, gateways: DataFrame, readings: DataFrame
) -> DataFrame:
    """Find addresses in the poll plan that have no successful readings, with the ``reason``."""
    poll_stats = (
        readings.filter(has_address())
        .groupBy(*ADDRESS_KEY)
        .agg(
            count("*").alias("attempts"),
            count_if(is_successful_poll()).alias("good"),
            F.max("ts_utc").alias("last_attempt"),
        )
    )
    reason = (
        when(col("gateway_id").isNull(), "unknown_gateway")
        .when(col("attempts").isNull(), "never_polled")
        .otherwise("always_failed")
    )
    return (
        get_planned_addresses(collectors)
        .join(gateways, ENDPOINT_KEY, "left")
        .join(poll_stats, ADDRESS_KEY, "left")
        .filter(coalesce_zero("good") == 0)
        .select(
            "collector",
            *ENDPOINT_KEY,
            "unit_id",
            "gateway_id",
            coalesce_zero("attempts").alias("attempts"),
            "last_attempt",
            reason.alias("reason"),
        )
    )
