"""Derive each meter's address history from its readings, and backfill missing addresses.

A *stay* is a maximal run of a meter's successful readings at one address, regardless of time gaps.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lead, struct, when

from meterlake.operators.slices import SLICE_COLUMN, sliced_by_time
from meterlake.plans.dimensions import has_address, is_successful_poll
from meterlake.session import checkpoint_reliably
from meterlake.sources.store import Store
from meterlake.tables import ADDRESS_KEY, METERS, READING_ORDER, READINGS


def _merge_adjacent_stays(
    partial_stays: DataFrame, partition_key: Sequence[str]
) -> DataFrame:
    """Merge consecutive partial stays with the same address within each window partition."""
    window = Window.partitionBy(*partition_key).orderBy(*READING_ORDER)
    address = struct(*ADDRESS_KEY)
    return (
        partial_stays.withColumn(
            "moved", ~lag(address).over(window).eqNullSafe(address)
        )
        .withColumn("stay_no", count_if("moved").over(window))
        .groupBy(*partition_key, "stay_no", *ADDRESS_KEY)
        .agg(
            F.min("ts_utc").alias("ts_utc"),
            F.max(when(col("moved"), col("reading_id"))).alias("reading_id"),
            F.max("last_ts").alias("last_ts"),
            F.sum("readings").alias("readings"),
        )
    )


def compute_stays(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Return each known meter's stays; ``finding`` compares the latest with the configured address.

    Stays are pre-aggregated within short time slices, so a meter's task only merges partial stays.
    """
    valid_readings = readings.filter(
        is_successful_poll() & has_address() & col("meter_id").isNotNull()
    )
    initial_exprs = "ts_utc AS last_ts", "1 AS readings"
    initial_stays = valid_readings.selectExpr(
        "meter_id", *ADDRESS_KEY, *READING_ORDER, *initial_exprs
    )
    partial_stays = _merge_adjacent_stays(
        sliced_by_time(initial_stays, ["meter_id"]), ["meter_id", SLICE_COLUMN]
    )

    next_start = lead("ts_utc").over(Window.partitionBy("meter_id").orderBy("stay_no"))
    configured_address = when(has_address(), struct(*ADDRESS_KEY)).alias("given")
    finding = (
        when(col("valid_to").isNotNull(), "past")
        .when(col("given").isNull(), "completed")
        .when(col("given") == struct(*ADDRESS_KEY), "as_configured")
        .otherwise("elsewhere")
    )
    return (
        _merge_adjacent_stays(partial_stays, ["meter_id"])
        .withColumn("valid_to", next_start)
        .join(meters.select("meter_id", configured_address), "meter_id")
        .select(
            "meter_id",
            "stay_no",
            *ADDRESS_KEY,
            col("ts_utc").alias("first_ts"),
            "last_ts",
            "valid_to",
            "readings",
            finding.alias("finding"),
        )
    )


def fill_missing_addresses(store: Store) -> DataFrame:
    """Backfill missing addresses from each meter's latest stay, and return all stays."""
    readings, meters = store.read_all(READINGS, METERS)
    stays = checkpoint_reliably(compute_stays(readings, meters))
    last_address = struct(*ADDRESS_KEY).alias("last")
    backfills = stays.filter(col("finding") == "completed").select(
        "meter_id", last_address
    )
    if not backfills.isEmpty():
        filled_columns = {name: coalesce(f"last.{name}", name) for name in ADDRESS_KEY}
        store.replace(
            METERS,
            meters.join(backfills, "meter_id", "left").withColumns(filled_columns),
        )
    return stays
