"""Anomaly scores for readings that suggest faults, miswiring or tampering.

Each meter's baseline is computed from its own history using quantiles, which are robust to
outliers. Every check normalizes its deviation by its tolerance, so scores are comparable across
checks and a score of 1 or more indicates an anomaly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from meterlake.functions import clock
from meterlake.operators.joins import lookup
from meterlake.operators.series import add_previous_reading
from meterlake.plans.dimensions import CHARGING_KW, is_successful_poll
from meterlake.tables import READING_ORDER

# Tolerance around the median voltage in interquartile ranges, and its minimum in volts.
VOLTAGE_RANGES, VOLTAGE_FLOOR_V = 4, 5.0
# Fraction by which power may exceed the meter's baseline charging power.
EXCESS_POWER_RATIO = 0.5
# Minimum baseline power (a household socket), also used for meters that have never charged.
MIN_CHARGER_KW = 2.3
# Relative tolerance between reported power and voltage * current * power factor.
POWER_MISMATCH_RATIO = 0.25
# Fraction of the energy implied by the power that the counter may miss while charging.
UNMETERED_ENERGY_RATIO = 0.9
# Tolerance for counter decreases, in kWh.
COUNTER_DROP_THRESHOLD_KWH = 0.02

_SIGNAL_COLUMNS = ("volt_v", "current_a", "power_kw", "pf", "kwh_import")


def _select_signals(readings: DataFrame) -> DataFrame:
    valid_readings = readings.filter(is_successful_poll() & col("meter_id").isNotNull())
    return valid_readings.select(
        "meter_id", *READING_ORDER, *(col(c).cast("double") for c in _SIGNAL_COLUMNS)
    )


def compute_meter_baselines(readings: DataFrame) -> DataFrame:
    """Return each meter's median voltage, voltage interquartile range and typical charging power."""
    quartiles = percentile_approx("volt_v", [0.25, 0.5, 0.75], 1000)
    charging_power = when(F.abs("power_kw") > CHARGING_KW, F.abs("power_kw"))
    baseline_kw = greatest(
        percentile_approx(charging_power, 0.9, 1000), lit(MIN_CHARGER_KW)
    )
    return (
        _select_signals(readings)
        .groupBy("meter_id")
        .agg(
            quartiles[1].alias("usual_v"),
            (quartiles[2] - quartiles[0]).alias("range_v"),
            baseline_kw.alias("usual_kw"),
        )
    )


def _build_score_columns() -> dict[str, Column]:
    power = col("power_kw")
    baseline_kw = col("usual_kw")
    hours = col("hours")
    delta_kwh = col("kwh_import") - col("previous.kwh_import")
    implied_kw = F.abs(col("volt_v") * col("current_a") * col("pf")) / 1000
    sustained_kw = least(
        *(coalesce(kw, lit(0.0)) for kw in (power, "previous.power_kw"))
    )
    # Charging may have paused in a longer interval, and the counter may not advance in a very short one.
    is_continuous_charge = (
        (sustained_kw > CHARGING_KW) & (hours <= 0.5) & (sustained_kw * hours >= 0.1)
    )
    return {
        "voltage_deviation": F.abs(col("volt_v") - col("usual_v"))
        / greatest(VOLTAGE_RANGES * col("range_v"), lit(VOLTAGE_FLOOR_V)),
        "excess_power": (power - baseline_kw) / (EXCESS_POWER_RATIO * baseline_kw),
        "reversed_power": -power / CHARGING_KW,
        "power_mismatch": F.abs(F.abs(power) - implied_kw)
        / greatest(POWER_MISMATCH_RATIO * implied_kw, lit(CHARGING_KW)),
        "counter_fall": -delta_kwh / COUNTER_DROP_THRESHOLD_KWH,
        "counter_jump": (delta_kwh - baseline_kw * hours)
        / (EXCESS_POWER_RATIO * baseline_kw * (hours + 0.25)),
        "counter_stalled": when(
            is_continuous_charge & (delta_kwh >= 0),
            1 - delta_kwh / (sustained_kw * hours),
        )
        / UNMETERED_ENERGY_RATIO,
    }


def score_anomalies(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Score each successful reading of a known meter.

    ``score`` is the maximum across all checks. If it is at least 1, ``finding`` names that check.
    """
    baselines = compute_meter_baselines(readings).join(
        meters.select("meter_id", "slot_code"), "meter_id"
    )
    with_previous = add_previous_reading(
        _select_signals(readings), ["meter_id"], ["power_kw", "kwh_import"]
    )
    hours = (
        clock.elapsed_seconds("previous.ts_utc", "ts_utc").cast("double") / clock.HOUR
    )
    score_columns = _build_score_columns()
    findings = (when(col(name) == col("score"), name) for name in score_columns)
    return (
        lookup(with_previous, baselines, ["meter_id"], "inner")
        .withColumn("hours", hours)
        .withColumns(score_columns)
        .withColumn("score", greatest(*score_columns, lit(0.0)))
        .select(
            "reading_id",
            "meter_id",
            "slot_code",
            "ts_utc",
            F.round("score", 3).alias("score"),
            when(col("score") >= 1, coalesce(*findings)).alias("finding"),
        )
    )
