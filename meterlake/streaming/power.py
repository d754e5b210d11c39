"""Streaming aggregation of fleet power into 15-minute buckets.

Late readings are always counted, so buckets are never finalized. A state store would grow without
bound, so the buckets are stored in tables instead, and each micro-batch reads and overwrites
only the affected daily partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit

from meterlake.functions import clock
from meterlake.plans.dashboards.power import aggregate_power_by_charger
from meterlake.session import checkpoint_reliably, run_concurrently
from meterlake.sources.store import Store
from meterlake.streaming.day_tables import (
    append_and_compact,
    migrate_to_daily_partitions,
)
from meterlake.streaming.runner import StreamJob
from meterlake.tables import ADDRESS_KEY, METERS, READINGS, Table

POWER_BUCKETS = Table(
    "live_fleet_power",
    "bucket timestamp_ntz, power_kw decimal(28,3), readings bigint, active_meters bigint",
    time_column="bucket",
)
COUNTED_CHARGERS = Table(
    "live_counted_chargers",
    "bucket timestamp_ntz, gateway_id bigint, unit_id int",
    time_column="bucket",
)

_CHARGER_KEY = ["bucket", *ADDRESS_KEY]
_METRIC_COLUMNS = ["power_kw", "readings", "active_meters"]


def _update_power_buckets(store: Store, readings: DataFrame) -> None:
    batch_power = checkpoint_reliably(
        aggregate_power_by_charger(readings, store.read(METERS))
    )
    days = batch_power.agg(collect_set(clock.utc_day("bucket"))).first()[0]
    if not days:
        return
    migrate_to_daily_partitions(store, POWER_BUCKETS, COUNTED_CHARGERS)
    counted_chargers = store.read(COUNTED_CHARGERS, days)
    active_chargers = batch_power.dropna(subset=ADDRESS_KEY).select(*_CHARGER_KEY)
    new_chargers = active_chargers.join(counted_chargers, _CHARGER_KEY, "left_anti")
    increments = batch_power.withColumn("active_meters", lit(0)).unionByName(
        new_chargers.withColumn("active_meters", lit(1)), allowMissingColumns=True
    )
    buckets = (
        store.read(POWER_BUCKETS, days)
        .unionByName(increments.drop(*ADDRESS_KEY))
        .groupBy("bucket")
        .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
    )
    run_concurrently(
        store.spark,
        lambda: store.replace(POWER_BUCKETS, buckets, days),
        lambda: append_and_compact(store, COUNTED_CHARGERS, new_chargers),
    )


FLEET_POWER = StreamJob("fleet_power", READINGS, _update_power_buckets)
