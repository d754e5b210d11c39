"""The hourly dashboard, built directly from day files and match-key mappings without a store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from meterlake.functions import clock
from meterlake.functions.amounts import coalesce_zero
from meterlake.operators.joins import salted_join
from meterlake.operators.ordering import get_first_per_key
from meterlake.plans.dashboards.hourly import aggregate_hourly_counters
from meterlake.plans.dimensions import MIN_CONSUMPTION_KWH, is_successful_poll
from meterlake.session import checkpoint_reliably
from meterlake.sources.daily_csv import parse_daily_rows
from meterlake.sources.mappings import get_latest_by_address, match_key
from meterlake.tables import ENDPOINT_KEY

_UNIT_KEY = [*ENDPOINT_KEY, "unit_id"]


def compute_stacked_hours(csv_lines: DataFrame, mapping_lines: DataFrame) -> DataFrame:
    """Compute energy per hour and slot, hourly totals and peak power, excluding idle units."""
    valid_rows = parse_daily_rows(csv_lines).filter(col("reject_reason").isNull())
    return compute_stacked_hours_from_rows(valid_rows, ["line_id"], mapping_lines)


def compute_stacked_hours_from_rows(
    valid_rows: DataFrame, order_by: Sequence[str], mapping_lines: DataFrame
) -> DataFrame:
    """Compute the same result as `compute_stacked_hours` from parsed rows.

    Successful polls are deduplicated by unit and timestamp, keeping the first by ``order_by``.
    """
    successful_polls = valid_rows.filter(is_successful_poll()).select(
        *_UNIT_KEY, "ts_utc", *order_by, "power_kw", "kwh_import"
    )
    polls = checkpoint_reliably(
        get_first_per_key(successful_polls, [*_UNIT_KEY, "ts_utc"], order_by)
    )

    hourly_counters = aggregate_hourly_counters(polls, _UNIT_KEY, ["ts_utc"]).filter(
        col("rise").isNotNull()
    )
    consuming_units = (
        hourly_counters.groupBy(*_UNIT_KEY)
        .agg(F.sum("rise").alias("consumed"))
        .filter(col("consumed") >= MIN_CONSUMPTION_KWH)
        .join(
            get_latest_by_address(mapping_lines, "match_key", "slot_code"),
            _UNIT_KEY,
            "left",
        )
        .select(*_UNIT_KEY, coalesce("slot_code", match_key()).alias("slot"))
    )
    peak_power = (
        polls.groupBy(
            *_UNIT_KEY, clock.floor_time("ts_utc", clock.QUARTER_HOUR).alias("bucket")
        )
        .agg(F.sum("power_kw").alias("power_kw"))
        .join(consuming_units, _UNIT_KEY, "left_semi")
        .groupBy("bucket")
        .agg(F.sum("power_kw").alias("power_kw"))
        .agg(coalesce_zero(F.max("power_kw")))
    )
    bars = (
        hourly_counters.join(consuming_units, _UNIT_KEY)
        .groupBy("hour_utc", "slot")
        .agg(F.sum("rise").alias("kwh"))
    )
    hourly_totals = bars.groupBy("hour_utc").agg(F.sum("kwh").alias("hour_total_kwh"))
    bars_with_totals = salted_join(
        bars, hourly_totals, ["hour_utc"], "left", spread_by=["slot"]
    )
    return bars_with_totals.withColumn("capacity_kw", peak_power.scalar())
