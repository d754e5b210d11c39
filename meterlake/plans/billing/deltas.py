"""Billable energy: each meter's counter deltas, assigned to local dates and tariff periods.

Readings are attributed to a meter by their own ``meter_id``. Null counters are skipped. A negative
delta is dropped, but its reading is the baseline for the next delta. Each delta is attributed
entirely to the later reading. At a meter's earliest timestamp, only the first reading is used.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    inline,
    struct,
    trunc,
    when,
)

from meterlake.functions import clock
from meterlake.functions.amounts import metered_energy, coalesce_zero
from meterlake.functions.tariff import period_columns, with_tariff
from meterlake.operators.counters import merge_slice_summaries, summarize_slices
from meterlake.operators.joins import lookup
from meterlake.operators.series import add_previous_reading
from meterlake.tables import READING_ORDER

METER_KEY = ["meter_id"]
METER_MONTH_KEY = ["meter_id", "billing_month"]
RISE_COLUMNS = period_columns("rise")
KWH_COLUMNS = period_columns("kwh")


def select_meter_counters(readings: DataFrame, *extra_columns: str) -> DataFrame:
    """Select readings with a non-null meter ID and counter, including any ``extra_columns``."""
    has_counter = col("meter_id").isNotNull() & col("kwh_import").isNotNull()
    return readings.filter(has_counter).select(
        *METER_KEY, *READING_ORDER, "kwh_import", *extra_columns
    )


def compute_counter_steps(
    readings: DataFrame, *extra_columns: str, only_rises: bool = False
) -> DataFrame:
    """Add ``previous_ts`` and the delta ``step`` to `select_meter_counters`; null without a prior reading."""
    counters = select_meter_counters(readings, *extra_columns)
    step = col("kwh_import") - col("previous.kwh_import")
    step_filter = step > 0 if only_rises else None
    with_previous = add_previous_reading(
        counters, METER_KEY, ["kwh_import"], first_instant_once=True, where=step_filter
    )
    previous_ts = col("previous.ts_utc").alias("previous_ts")
    return with_previous.select(*counters.columns, previous_ts, step.alias("step"))


def compute_billable_steps(
    readings: DataFrame, meters: DataFrame, only_rises: bool = False
) -> DataFrame:
    """Return one row per non-negative counter delta, with ``previous_ts`` and the exact ``delta_kwh``."""
    steps = compute_counter_steps(readings, only_rises=only_rises).filter(
        col("step") >= 0
    )
    return lookup(
        steps, meters.select(*METER_KEY, "multiplier"), METER_KEY, "inner"
    ).select(
        "reading_id",
        "meter_id",
        "previous_ts",
        "ts_utc",
        metered_energy("step").alias("delta_kwh"),
    )


def select_counters_for_month(readings: DataFrame, month: date | None) -> DataFrame:
    """Select the counters needed to bill ``month``, or all counters if it is None.

    Only each meter's first and last counter before the month can affect the result, and an
    aggregation finds them without shuffling the full history.
    """
    counters = select_meter_counters(readings)
    if month is None:
        return counters
    counter_struct = struct(*READING_ORDER, "kwh_import")
    history_bounds = (
        counters.filter(
            col("ts_utc") < clock.timestamp_literal(clock.local_midnight(month))
        )
        .groupBy(*METER_KEY)
        .agg(
            array_distinct(array(F.min(counter_struct), F.max(counter_struct))).alias(
                "ends"
            )
        )
        .select(*METER_KEY, inline("ends"))
    )
    return counters.filter(clock.in_local_month(month)).unionByName(history_bounds)


def summarize_counters_by_day(readings: DataFrame) -> DataFrame:
    """Pre-aggregate each meter's counters to a few rows per ``local_date`` and ``tariff_period``."""
    counters = with_tariff(select_meter_counters(readings))
    group_columns = ["local_date", "tariff_period"]
    return summarize_slices(
        counters, METER_KEY, group_columns, day="local_date", first_instant_once=True
    )


def sum_rise_by_period(column_names: dict[str, str]) -> list[Column]:
    """Build aggregates that pivot ``rise`` into one sum per tariff period, defaulting to 0."""
    return [
        coalesce_zero(F.sum(when(col("tariff_period") == period, col("rise")))).alias(
            name
        )
        for period, name in column_names.items()
    ]


def aggregate_usage(summaries: DataFrame, per: str = "billing_month") -> DataFrame:
    """Aggregate counter deltas per meter and ``billing_month`` or ``local_date``, before multipliers."""
    summaries = summaries.withColumn("billing_month", trunc("local_date", "month"))
    totals = merge_slice_summaries(
        summaries, METER_KEY, [per, "tariff_period"], first_instant_once=True
    )
    return totals.groupBy(*METER_KEY, per).agg(
        *sum_rise_by_period(RISE_COLUMNS),
        *(F.sum(name).alias(name) for name in ("counters", "steps", "falls")),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("last_step_ts").alias("through_ts"),
    )


def with_energy(rows: DataFrame) -> DataFrame:
    """Convert `aggregate_usage` rows joined to their meters into unrounded ``p1_kwh`` to ``p6_kwh``."""
    energy_columns = {
        KWH_COLUMNS[period]: metered_energy(coalesce_zero(rise))
        for period, rise in RISE_COLUMNS.items()
    }
    return rows.withColumns(energy_columns).drop(*RISE_COLUMNS.values())
