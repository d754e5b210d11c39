"""Total fleet power per quarter-hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from meterlake.functions import clock
from meterlake.operators.joins import lookup
from meterlake.plans.dimensions import is_charging, get_mapped_addresses
from meterlake.tables import ADDRESS_KEY


def aggregate_power_by_charger(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Sum power and count readings for mapped addresses per ``bucket``.

    Only charging readings keep their address, which the distinct count needs. The rest are
    pre-aggregated into one row per bucket before the shuffle.
    """
    power_readings = readings.filter(col("power_kw").isNotNull())
    return (
        lookup(power_readings, get_mapped_addresses(meters), ADDRESS_KEY, "left_semi")
        .groupBy(
            clock.floor_time("ts_utc", clock.QUARTER_HOUR).alias("bucket"),
            *(when(is_charging(), col(name)).alias(name) for name in ADDRESS_KEY),
        )
        .agg(F.sum("power_kw").alias("power_kw"), count("*").alias("readings"))
    )


def fleet_power(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Return the unweighted power sum and exact count of charging addresses per quarter-hour."""
    return (
        aggregate_power_by_charger(readings, meters)
        .groupBy("bucket")
        .agg(
            F.sum("power_kw").alias("power_kw"),
            F.sum("readings").alias("readings"),
            count("unit_id").alias("active_meters"),
        )
    )
