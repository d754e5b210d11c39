"""The hourly dashboard: energy within each hour, by slot.

Hourly energy is the hour's last counter value minus its first. Consumption between one hour's
last reading and the next hour's first is excluded by design; invoices still include it.
"""

from collections.abc import Collection, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    max_by,
    min_by,
    minute,
    sequence,
    struct,
    when,
)

from meterlake.functions import clock
from meterlake.functions.amounts import metered_energy, coalesce_zero
from meterlake.operators.joins import lookup
from meterlake.operators.ordering import add_global_row_number
from meterlake.operators.sizing import spread_for_expansion
from meterlake.plans.dimensions import (
    get_current_meters,
    has_address,
    is_charging,
    get_mapped_addresses,
    row_count_subquery,
    slot_label,
)
from meterlake.plans.quality.mapping import UNUSED_COUNTER_KWH
from meterlake.session import checkpoint_reliably
from meterlake.tables import ADDRESS_KEY, READING_ORDER

# Readings before this minute of the hour are excluded from hourly energy.
FIRST_COUNTED_MINUTE = 2


def _is_counted_reading() -> Column:
    return col("kwh_import").isNotNull() & (minute("ts_utc") >= FIRST_COUNTED_MINUTE)


def _build_first_last_aggregates(order_by: Sequence[str]) -> list[Column]:
    sort_keys = {
        "first_kwh": struct(-minute("ts_utc"), *order_by),
        "last_kwh": struct(*order_by),
    }
    return [
        max_by("kwh_import", when(_is_counted_reading(), sort_key)).alias(name)
        for name, sort_key in sort_keys.items()
    ]


def _non_negative_delta() -> Column:
    delta = col("last_kwh") - col("first_kwh")
    return when(delta >= 0, delta)


def aggregate_hourly_counters(
    readings: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Compute ``first_kwh``, ``last_kwh`` and their delta ``rise`` per key and ``hour_utc``.

    ``first_kwh`` is the last value in the earliest counted minute. ``rise`` is null if the
    delta is negative.
    """
    return (
        readings.filter(_is_counted_reading())
        .groupBy(*keys, clock.floor_time("ts_utc", clock.HOUR).alias("hour_utc"))
        .agg(*_build_first_last_aggregates(order_by))
        .withColumn("rise", _non_negative_delta())
    )


def _get_slots_by_address(meters: DataFrame) -> DataFrame:
    current_meters = get_current_meters(meters, "slot_code", "multiplier")
    return current_meters.select(*ADDRESS_KEY, slot_label().alias("slot"), "multiplier")


def compute_counter_bounds(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Compute the first and last counter values and the energy per mapped address and hour."""
    hourly_counters = aggregate_hourly_counters(readings, ADDRESS_KEY, READING_ORDER)
    mapped_counters = lookup(
        hourly_counters,
        _get_slots_by_address(meters),
        ADDRESS_KEY,
        "inner",
        spread_by=["hour_utc"],
    )
    kwh = metered_energy("rise").alias("kwh")
    return mapped_counters.select(
        *ADDRESS_KEY, "hour_utc", "slot", "first_kwh", "last_kwh", kwh
    )


def _get_valid_counter_bounds(readings: DataFrame, meters: DataFrame) -> DataFrame:
    return compute_counter_bounds(readings, meters).filter(
        col("last_kwh") >= col("first_kwh")
    )


def _aggregate_by_slot_hour(readings: DataFrame, meters: DataFrame) -> DataFrame:
    counter_bounds = _get_valid_counter_bounds(readings, meters)
    return counter_bounds.groupBy("slot", "hour_utc").agg(F.sum("kwh").alias("kwh"))


def _add_slot_rank(slot_totals: DataFrame) -> DataFrame:
    return add_global_row_number(
        slot_totals, [desc("total_kwh"), "first_hour", "slot"], "slot_rank"
    )


def rank_slots(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Rank slots by total energy, aggregating meters that share a label."""
    slot_totals = (
        _get_valid_counter_bounds(readings, meters)
        .groupBy("slot", *ADDRESS_KEY)
        .agg(F.sum("kwh").alias("kwh"), F.min("hour_utc").alias("first_hour"))
        .groupBy("slot")
        .agg(
            F.sum("kwh").alias("total_kwh"),
            count("*").alias("addresses"),
            F.min("first_hour").alias("first_hour"),
        )
    )
    total_kwh = F.round("total_kwh", 3).alias("total_kwh")
    return _add_slot_rank(slot_totals).select(
        "slot", "slot_rank", total_kwh, "addresses", "first_hour"
    )


def build_hourly_chart(
    readings: DataFrame, meters: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return each slot's rank and its energy for every hour in ``[start, end)``, zero-filled."""
    bars = checkpoint_reliably(
        _aggregate_by_slot_hour(readings.filter(clock.in_range(start, end)), meters)
    )
    slot_totals = bars.groupBy("slot").agg(
        F.sum("kwh").alias("total_kwh"), F.min("hour_utc").alias("first_hour")
    )
    hours = sequence(
        clock.timestamp_literal(start.replace(minute=0, second=0, microsecond=0)),
        clock.timestamp_literal(end - timedelta(microseconds=1)),
        clock.interval_seconds(clock.HOUR),
    )
    return (
        spread_for_expansion(_add_slot_rank(slot_totals))
        .withColumn("hour_utc", explode(hours))
        .join(bars, ["slot", "hour_utc"], "left")
        .select(
            "hour_utc",
            "slot",
            "slot_rank",
            F.round(coalesce_zero("kwh"), 3).alias("kwh"),
        )
    )


def compute_headline_metrics(
    readings: DataFrame,
    meters: DataFrame,
    gateways: DataFrame,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Summarize a time range in one row: energy, peak power, peak active chargers, device counts.

    Readings are pre-aggregated per address and hour, so all metrics share a single scan.
    """
    quarter_conditions = [
        floor(minute("ts_utc") / 15) == quarter for quarter in range(4)
    ]
    power_sums = (
        F.sum(when(in_quarter, col("power_kw"))) for in_quarter in quarter_conditions
    )
    charging_flags = (
        bool_or(in_quarter & is_charging()) for in_quarter in quarter_conditions
    )
    hourly_stats = (
        readings.filter(clock.in_range(start, end) & has_address())
        .groupBy(*ADDRESS_KEY, clock.floor_time("ts_utc", clock.HOUR).alias("hour_utc"))
        .agg(
            *_build_first_last_aggregates(READING_ORDER),
            array(*power_sums).alias("powers"),
            array(*charging_flags).alias("charging"),
            bool_or(col("kwh_import") > UNUSED_COUNTER_KWH).alias("in_use"),
        )
    )
    is_mapped = col("slot").isNotNull()
    fleet_stats = (
        lookup(
            hourly_stats,
            _get_slots_by_address(meters),
            ADDRESS_KEY,
            spread_by=["hour_utc"],
        )
        .filter(is_mapped | col("in_use"))
        # Group mapped addresses by hour; each unmapped address gets one row with a null hour.
        .groupBy(
            when(is_mapped, col("hour_utc")).alias("hour"),
            when(~is_mapped, struct(*ADDRESS_KEY)).alias("unmapped"),
        )
        .agg(
            F.sum(metered_energy(_non_negative_delta())).alias("kwh"),
            greatest(*(F.sum(col("powers")[i]) for i in range(4))).alias("kw"),
            greatest(*(count_if(col("charging")[i]) for i in range(4))).alias(
                "chargers"
            ),
        )
    )
    kwh, kw, chargers = (
        when(isnull("unmapped"), col(name)) for name in ("kwh", "kw", "chargers")
    )
    metrics = fleet_stats.agg(
        F.round(coalesce_zero(F.sum(kwh)), 3).alias("total_kwh"),
        coalesce_zero(F.max(kw)).alias("max_kw"),
        coalesce_zero(F.max(chargers)).alias("max_active_meters"),
        count("unmapped").alias("unmapped_meters"),
    )
    return metrics.select(
        *metrics.columns[:-1],
        row_count_subquery(gateways).alias("gateways"),
        row_count_subquery(get_mapped_addresses(meters)).alias("meters"),
        "unmapped_meters",
    )


def get_highest_bars(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Return each slot's peak hour and its energy ``bar_kwh``, breaking ties by earliest hour."""
    bar = struct("hour_utc", F.round("kwh", 3).alias("bar_kwh"))
    highest_bar = min_by(bar, struct(-col("kwh"), "hour_utc")).alias("bar")
    return (
        _aggregate_by_slot_hour(readings, meters)
        .groupBy("slot")
        .agg(highest_bar)
        .select("slot", "bar.*")
    )


def get_all_bars(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Return ``bar_kwh`` for every slot and hour with a valid energy value, including zero."""
    return _aggregate_by_slot_hour(readings, meters).select(
        "slot", "hour_utc", F.round("kwh", 3).alias("bar_kwh")
    )


def get_readings_for_bars(
    readings: DataFrame,
    meters: DataFrame,
    bars: DataFrame,
    measures: Collection[str] = ("power_kw", "kwh_import"),
    few_bars: bool = True,
) -> DataFrame:
    """Return the readings matching each bar's ``slot`` and ``hour_utc``, including failed polls."""
    bars_by_address = bars.join(
        _get_slots_by_address(meters).drop("multiplier"), "slot"
    )
    readings_with_hour = readings.withColumn(
        "hour_utc", clock.floor_time("ts_utc", clock.HOUR)
    )
    return lookup(
        readings_with_hour,
        bars_by_address,
        [*ADDRESS_KEY, "hour_utc"],
        "inner",
        few_match=few_bars,
    ).select("reading_id", *bars.columns, "ts_utc", *ADDRESS_KEY, *measures, "ok")
