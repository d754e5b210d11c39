"""Group meter readings into charging sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from meterlake.functions import clock
from meterlake.functions.amounts import metered_energy, coalesce_zero
from meterlake.operators.joins import lookup
from meterlake.operators.series import find_consecutive_runs
from meterlake.operators.slices import SLICE_COLUMN, sliced_by_time
from meterlake.plans.billing.deltas import METER_KEY, compute_counter_steps
from meterlake.plans.dimensions import is_charging
from meterlake.tables import READING_ORDER

# Charging readings further apart than this belong to different sessions.
MAX_SESSION_GAP_SECONDS = 90 * clock.MINUTE


def sessionize_readings(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Group each meter's consecutive charging readings into sessions with peak power and billed energy."""
    linked_readings = readings.filter(col("meter_id").isNotNull())
    linked_readings = sliced_by_time(
        linked_readings.select(*METER_KEY, *READING_ORDER, "power_kw", "kwh_import"),
        METER_KEY,
    )
    power_readings = (
        compute_counter_steps(linked_readings, "power_kw", SLICE_COLUMN)
        .unionByName(
            linked_readings.filter(col("kwh_import").isNull()), allowMissingColumns=True
        )
        .filter(col("power_kw").isNotNull())
        .withColumns({"readings": lit(1), "rise": when(col("step") >= 0, col("step"))})
    )
    aggregates = {"readings": F.sum, "power_kw": F.max, "rise": F.sum}
    sessions = find_consecutive_runs(
        power_readings, METER_KEY, is_charging(), aggregates, MAX_SESSION_GAP_SECONDS
    )
    multipliers = meters.select(*METER_KEY, "multiplier")
    with_multipliers = lookup(
        sessions, multipliers, METER_KEY, "inner", spread_by=["first_reading_id"]
    )
    return with_multipliers.select(
        "first_reading_id",
        "meter_id",
        col("first_ts").alias("start_ts"),
        col("last_ts").alias("end_ts"),
        "readings",
        col("power_kw").alias("peak_kw"),
        metered_energy(coalesce_zero("rise")).alias("energy_kwh"),
    )
