"""Billing analytics: the tariff calendar, unbilled energy, peak demand and proration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    make_date,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
    year,
)

from meterlake.functions import clock, tariff
from meterlake.functions.amounts import multiplier, coalesce_zero
from meterlake.operators.counters import aggregate_steps
from meterlake.operators.joins import lookup
from meterlake.operators.sizing import compute_partition_count, spread_for_expansion
from meterlake.plans.billing.deltas import METER_MONTH_KEY, compute_billable_steps
from meterlake.plans.dimensions import (
    get_current_meters,
    has_address,
    is_charging,
    is_successful_poll,
)
from meterlake.tables import ADDRESS_KEY


def build_tariff_calendar(readings: DataFrame) -> DataFrame:
    """Return the tariff period and reading count for every local hour of years with readings."""
    hour_keys = ["local_date", "local_hour"]
    hourly_counts = (
        tariff.with_tariff(readings)
        .groupBy(*hour_keys)
        .agg(count("*").alias("readings"))
    )
    # Filtering on the count lets both branches reuse one aggregation of the readings.
    years = (
        hourly_counts.filter("readings > 0")
        .select(year("local_date").alias("year"))
        .distinct()
    )
    days = sequence(
        make_date("year", lit(1), lit(1)), make_date("year", lit(12), lit(31))
    )
    return (
        years.select(explode(days).alias("local_date"))
        .withColumn("local_hour", explode(sequence(lit(0), lit(23))))
        .join(hourly_counts, hour_keys, "left")
        .select(
            *hour_keys,
            tariff.is_holiday("local_date").alias("is_holiday"),
            tariff.tariff_period(*hour_keys).alias("tariff_period"),
            coalesce_zero("readings").alias("readings"),
        )
    )


def compute_energy_by_billability(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Sum energy per gateway and month for active meters, inactive meters and unlinked readings."""
    counters = readings.filter(has_address() & col("kwh_import").isNotNull())
    counters = counters.withColumn("billing_month", clock.local_month("ts_utc"))
    is_active = col("is_active")
    categories = {
        "billable_kwh": is_active == 1,
        "inactive_kwh": is_active != 1,
        "unlinked_kwh": is_active.isNull(),
        "total_kwh": lit(True),
    }
    return (
        aggregate_steps(counters, ADDRESS_KEY, by=METER_MONTH_KEY)
        .filter(col("steps") > 0)
        .transform(
            lookup,
            meters.select("meter_id", "is_active"),
            ["meter_id"],
            spread_by=ADDRESS_KEY,
        )
        .groupBy("gateway_id", "billing_month")
        .agg(
            *(
                coalesce_zero(F.sum(when(condition, col("rise")))).alias(name)
                for name, condition in categories.items()
            )
        )
        .select("gateway_id", *clock.year_and_month(), *categories)
    )


def compute_peak_demand(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Return each gateway's peak simultaneous quarter-hour demand per month and tariff period.

    Most units are polled once per quarter-hour, so map-side aggregation would hold nearly a whole
    file split in memory. Repartitioning by gateway and day first bounds the input to each task.
    """
    bucket = clock.floor_time("ts_utc", clock.QUARTER_HOUR).alias("bucket")
    polls = readings.filter(
        is_successful_poll() & has_address() & col("power_kw").isNotNull()
    )
    polls = polls.select(*ADDRESS_KEY, bucket, "power_kw")
    quarter_hour_demand = (
        lookup(
            polls,
            get_current_meters(meters, "multiplier"),
            ADDRESS_KEY,
            spread_by=["bucket"],
        )
        .withColumn("day", clock.utc_day("bucket"))
        .repartition(compute_partition_count(readings), "gateway_id", "day")
        .groupBy(*ADDRESS_KEY, "day", "bucket", "multiplier")
        .agg(F.max("power_kw").alias("power_kw"))
        .groupBy("gateway_id", "day", "bucket")
        .agg(
            F.sum(greatest("power_kw", lit(0)) * multiplier()).alias("peak_kw"),
            count_if(is_charging()).alias("charging_units"),
        )
    )
    demand_record = struct(
        "peak_kw", col("bucket").alias("peak_bucket"), "charging_units"
    )
    return (
        tariff.with_tariff(quarter_hour_demand, "bucket")
        .groupBy("gateway_id", "billing_month", "tariff_period")
        .agg(min_by(demand_record, struct(-col("peak_kw"), "bucket")).alias("peak"))
        .select("gateway_id", *clock.year_and_month(), "tariff_period", "peak.*")
    )


def compute_prorated_energy(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Return billed and time-prorated energy per meter, month and tariff period.

    Counter steps are split at UTC hour boundaries, the only points where the period can change.
    A meter's steps do not overlap, so this adds at most one row per meter and hour.
    """

    def to_epoch_hour(ts_column: str) -> Column:
        return floor(clock.epoch_seconds(ts_column) / clock.HOUR)

    hourly_segments = (
        compute_billable_steps(readings, meters, only_rises=True)
        .filter(col("delta_kwh") != 0)
        .transform(spread_for_expansion)
        .withColumn(
            "hour_no",
            explode(sequence(to_epoch_hour("previous_ts"), to_epoch_hour("ts_utc"))),
        )
        .withColumn("hour_start", clock.from_epoch_seconds(col("hour_no") * clock.HOUR))
        .withColumn("hour_end", col("hour_start") + clock.interval_seconds(clock.HOUR))
    )
    overlap_seconds = clock.elapsed_seconds(
        greatest("previous_ts", "hour_start"), least("ts_utc", "hour_end")
    )
    step_seconds = clock.elapsed_seconds("previous_ts", "ts_utc")
    fraction = coalesce(
        try_divide(overlap_seconds.cast("double"), step_seconds.cast("double")),
        lit(1.0),
    )
    is_last_segment = col("ts_utc") < col("hour_end")
    return (
        tariff.with_tariff(hourly_segments, "hour_start")
        .groupBy(*METER_MONTH_KEY, "tariff_period")
        .agg(
            coalesce_zero(F.sum(when(is_last_segment, col("delta_kwh")))).alias(
                "billed_kwh"
            ),
            F.sum(col("delta_kwh") * fraction).alias("prorated_kwh"),
        )
        .select(
            "meter_id",
            *clock.year_and_month(),
            "tariff_period",
            "billed_kwh",
            "prorated_kwh",
        )
    )
