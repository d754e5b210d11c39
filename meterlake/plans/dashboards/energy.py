"""Energy per time bucket and labelled series.

A series consists of the readings that share a ``meter_id`` and an address. Unlike in billing, a
null counter is not skipped: neither that reading nor the next one has a delta.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    format_string,
    posexplode,
    sort_array,
    struct,
    when,
)

from meterlake.functions import clock
from meterlake.functions.amounts import metered_energy, coalesce_zero
from meterlake.operators.joins import lookup
from meterlake.operators.ordering import add_global_row_number, add_row_number_per_key
from meterlake.operators.series import add_previous_reading
from meterlake.operators.sizing import spread_for_expansion
from meterlake.plans.dimensions import ACTIVE_STATUS, get_current_meters, slot_label
from meterlake.session import checkpoint_reliably
from meterlake.tables import ADDRESS_KEY, READING_ORDER

# Bucket size per granularity. Any other value falls back to one hour.
GRANULARITIES = {"15min": clock.QUARTER_HOUR, "day": clock.DAY}

_SERIES_KEY = ["series_meter", *ADDRESS_KEY]


def _assign_series_labels(
    readings: DataFrame, meters: DataFrame, only_active: bool
) -> DataFrame:
    """Label the visible series, numbering duplicate labels as 'X', 'X (2)', 'X (3)' and so on."""
    is_visible = col("status").isNull() | (col("status") == ACTIVE_STATUS)
    if only_active:
        is_visible &= ~col("is_active").eqNullSafe(0)
    current_meters = get_current_meters(
        meters, "slot_code", "status", "is_active", "multiplier"
    )
    series = (
        readings.groupBy(*_SERIES_KEY)
        .agg(F.min(struct(*READING_ORDER)).alias("first_reading"))
        .join(current_meters, ADDRESS_KEY, "left")
        .filter(is_visible)
        .withColumn("label", slot_label())
    )
    series = add_row_number_per_key(
        series, ["label"], [*ADDRESS_KEY, "first_reading"], "copy_no"
    )
    suffix = when(col("copy_no") > 1, format_string("(%d)", "copy_no"))
    return series.select(
        struct(*_SERIES_KEY).alias("series"),
        concat_ws(" ", "label", suffix).alias("label"),
        "multiplier",
    )


def compute_energy_by_bucket(
    readings: DataFrame,
    meters: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    granularity: str = "15min",
    only_active: bool = True,
) -> DataFrame:
    """Sum ``kwh`` per UTC ``bucket`` and ``label`` from ``start`` to ``end``, both inclusive."""
    if start is not None:
        readings = readings.filter(col("ts_utc") >= clock.timestamp_literal(start))
    if end is not None:
        readings = readings.filter(col("ts_utc") <= clock.timestamp_literal(end))
    series_meter = coalesce_zero("meter_id").alias("series_meter")
    readings = readings.select(series_meter, *ADDRESS_KEY, *READING_ORDER, "kwh_import")
    delta = col("kwh_import") - col("previous.kwh_import")
    # Wrap the join key in a struct so that series with null ids still match.
    deltas = add_previous_reading(readings, _SERIES_KEY, ["kwh_import"]).select(
        "reading_id",
        struct(*_SERIES_KEY).alias("series"),
        clock.floor_time("ts_utc", GRANULARITIES.get(granularity, clock.HOUR)).alias(
            "bucket"
        ),
        delta.alias("step"),
    )
    labels = _assign_series_labels(readings, meters, only_active)
    return (
        lookup(deltas.filter(col("step") >= 0), labels, ["series"], "inner")
        .groupBy("bucket", "label")
        .agg(F.round(F.sum(metered_energy("step")), 3).alias("kwh"))
    )


def build_dense_matrix(energy: DataFrame) -> DataFrame:
    """Expand `compute_energy_by_bucket` output to every combination of its buckets and labels.

    Each cell gets a row and column number. Missing values are filled with 0.
    """
    cells = checkpoint_reliably(energy)
    buckets = cells.select("bucket").distinct().agg(sort_array(collect_list("bucket")))
    return (
        add_global_row_number(cells.select("label").distinct(), ["label"], "column_no")
        .transform(spread_for_expansion)
        .select("*", posexplode(buckets.scalar()).alias("position", "bucket"))
        .join(cells, ["bucket", "label"], "left")
        .select(
            "bucket",
            "label",
            (col("position") + 1).cast("bigint").alias("row_no"),
            "column_no",
            coalesce_zero("kwh").alias("kwh"),
        )
    )


def pivot_by_label(energy: DataFrame, labels: list[str]) -> DataFrame:
    """Pivot `compute_energy_by_bucket` output to one column per given label for charting."""
    return energy.groupBy("bucket").pivot("label", labels).sum("kwh").fillna(0)
