"""Approximate aggregates using mergeable sketches, whose size is independent of the group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from meterlake.functions import clock
from meterlake.functions.amounts import coalesce_zero
from meterlake.plans.dimensions import has_address, is_charging, is_successful_poll
from meterlake.tables import ADDRESS_KEY

QUANTILES = {"volt_p05": 0.05, "volt_p50": 0.5, "volt_p95": 0.95}
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000
# 2**14 HyperLogLog buckets give distinct counts a standard error of 0.8 percent.
SKETCH_BITS = 14


def estimate_voltage_quantiles(readings: DataFrame) -> DataFrame:
    """Return the exact min/max voltage and approximate quantiles per gateway and local month."""
    quantiles = percentile_approx("volt_v", list(QUANTILES.values()), QUANTILE_ACCURACY)
    aggregates = {
        "samples": count("*"),
        "volt_min": F.min("volt_v"),
        "volt_max": F.max("volt_v"),
        **{name: quantiles[i] for i, name in enumerate(QUANTILES)},
    }
    return (
        readings.filter(
            is_successful_poll()
            & col("gateway_id").isNotNull()
            & col("volt_v").isNotNull()
        )
        .groupBy("gateway_id", clock.local_month("ts_utc").alias("billing_month"))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .select("gateway_id", *clock.year_and_month(), *aggregates)
    )


def estimate_active_chargers(readings: DataFrame) -> DataFrame:
    """Estimate the number of distinct charging addresses per local day, per month and overall."""
    daily_sketches = (
        readings.filter(has_address() & is_charging())
        .groupBy(clock.local_date("ts_utc").alias("day"))
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg(xxhash64(*ADDRESS_KEY), SKETCH_BITS).alias("sketch"),
        )
    )
    aggregates = (
        coalesce_zero(F.sum("readings")).alias("charging_readings"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("chargers"),
    )
    period_sketches = daily_sketches.selectExpr(
        "stack(2, 'day', string(day), 'month', left(string(day), 7)) AS (grain, span)",
        "*",
    )
    overall = daily_sketches.agg(
        lit("all").alias("grain"), lit("all").alias("span"), *aggregates
    )
    return (
        period_sketches.groupBy("grain", "span").agg(*aggregates).unionByName(overall)
    )
