"""Checks for counter resets and the inconsistent monthly energy totals they cause."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct, trunc, when

from meterlake.functions import clock
from meterlake.operators.counters import aggregate_steps
from meterlake.operators.series import add_previous_reading
from meterlake.plans.dimensions import filter_valid_counters
from meterlake.session import checkpoint_reliably
from meterlake.tables import ADDRESS_KEY, READING_ORDER

TOLERANCE_KWH = Decimal("0.01")


def _step() -> Column:
    return col("kwh_import") - col("previous.kwh_import")


def _with_previous_counter(
    readings: DataFrame, where: Column | None = None
) -> DataFrame:
    counters = filter_valid_counters(readings).select(
        *ADDRESS_KEY, *READING_ORDER, "meter_id", "kwh_import"
    )
    return add_previous_reading(counters, ADDRESS_KEY, ["kwh_import"], where=where)


def _format_resets(reset_readings: DataFrame) -> DataFrame:
    return reset_readings.select(
        "reading_id",
        *ADDRESS_KEY,
        "meter_id",
        col("previous.ts_utc").alias("before_ts"),
        "ts_utc",
        col("previous.kwh_import").alias("before_kwh"),
        col("kwh_import").alias("after_kwh"),
        (-_step()).alias("drop_kwh"),
    )


def _find_inconsistent_months(
    monthly_totals: DataFrame, tolerance: Decimal
) -> DataFrame:
    net_change = col("last.kwh_import") - col("first.kwh_import")
    return monthly_totals.select(
        *ADDRESS_KEY,
        *clock.year_and_month(),
        col("first.kwh_import").alias("first_kwh"),
        col("last.kwh_import").alias("last_kwh"),
        net_change.alias("span_kwh"),
        col("rise").alias("steps_kwh"),
        (col("rise") - net_change).alias("difference_kwh"),
    ).filter(col("difference_kwh") > tolerance)


def resets(readings: DataFrame) -> DataFrame:
    """Find valid readings whose counter is lower than the previous one at the same address."""
    return _format_resets(_with_previous_counter(readings, where=_step() < 0))


def inconsistent_months(
    readings: DataFrame, tolerance: Decimal = TOLERANCE_KWH
) -> DataFrame:
    """Find months in which an address's counter increases sum to more than its net change."""
    counters = (
        filter_valid_counters(readings)
        .withColumn("local_date", clock.local_date("ts_utc"))
        .withColumn("billing_month", trunc("local_date", "month"))
    )
    monthly_totals = aggregate_steps(
        counters, [*ADDRESS_KEY, "billing_month"], day="local_date"
    )
    return _find_inconsistent_months(monthly_totals, tolerance)


class CounterCheckResults(NamedTuple):
    """Results of `resets` and `inconsistent_months`, plus total counter increases per address."""

    resets: DataFrame
    inconsistent_months: DataFrame
    address_totals: DataFrame


def check_counters(readings: DataFrame) -> CounterCheckResults:
    """Run all counter checks in one pass, checkpointing one row per address-month and per reset."""
    month = clock.local_month("ts_utc")
    increase = greatest(_step(), lit(0))
    counter_reading = struct(*READING_ORDER, "kwh_import")
    reset_reading = when(
        _step() < 0, struct(*READING_ORDER, "meter_id", "kwh_import", "previous")
    )
    increase_within_month = when(
        clock.local_month("previous.ts_utc") == month, increase
    ).otherwise(0)
    partial_totals = checkpoint_reliably(
        _with_previous_counter(readings)
        .groupBy(
            *ADDRESS_KEY, month.alias("billing_month"), reset_reading.alias("fall")
        )
        .agg(
            count("*").alias("counters"),
            F.sum(increase).alias("any_rise"),
            F.sum(increase_within_month).alias("rise_within_month"),
            F.min(counter_reading).alias("first"),
            F.max(counter_reading).alias("last"),
        )
    )

    def aggregate_totals(increase_col: str, *keys: str) -> DataFrame:
        sums = F.sum("counters").alias("counters"), F.sum(increase_col).alias("rise")
        bounds = F.min("first").alias("first"), F.max("last").alias("last")
        return partial_totals.groupBy(*ADDRESS_KEY, *keys).agg(*sums, *bounds)

    return CounterCheckResults(
        _format_resets(
            partial_totals.filter(col("fall").isNotNull()).select(
                *ADDRESS_KEY, "fall.*"
            )
        ),
        _find_inconsistent_months(
            aggregate_totals("rise_within_month", "billing_month"), TOLERANCE_KWH
        ),
        aggregate_totals("any_rise"),
    )
