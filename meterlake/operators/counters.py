"""Aggregate the deltas of a cumulative counter with a single shuffle of the readings.

A *step* is the ``kwh_import`` delta from the previous reading in the series. A non-negative step
is energy attributed to the later reading; a negative one is counted in ``falls``. A null counter
produces no step on either side, so filter out nulls first to compute deltas across them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lag, lit, struct, when

from meterlake.functions.amounts import coalesce_zero
from meterlake.operators.series import (
    mask_first_timestamp_duplicates,
    build_slice_boundary_columns,
)
from meterlake.operators.slices import SLICE_COLUMN, sliced_by_time
from meterlake.tables import READING_ORDER

EDGE_TYPE = (
    "struct<ts_utc: timestamp_ntz, reading_id: bigint, kwh_import: decimal(14,2)>"
)
SUMMARY_SCHEMA = f"""opens boolean, doubtful_ts timestamp_ntz, edge {EDGE_TYPE},
    counters bigint, steps bigint, falls bigint, rise decimal(25,2), last_step_ts timestamp_ntz"""

_EDGE_FIELDS = [*READING_ORDER, "kwh_import"]
_SUMMED = ("steps", "falls", "rise")
_LATEST = "last_step_ts"


def _build_step_aggregates(step: Column, ts: Column) -> dict[str, Column]:
    return {
        "steps": count_if(step >= 0),
        "falls": count_if(step < 0),
        "rise": F.sum(greatest(step, lit(0))),
        "last_step_ts": F.max(when(step >= 0, ts)),
    }


def summarize_slices(
    readings: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    day: str | None = None,
    first_instant_once: bool = False,
) -> DataFrame:
    """Reduce each time slice of a series to its boundary readings and the totals between them.

    A day's summaries depend only on that day's readings, so they can be stored and overwritten
    per day. `merge_slice_summaries` combines them into the final totals.
    """
    window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*READING_ORDER)
    step = col("kwh_import") - lag("kwh_import").over(window)
    steps_df = sliced_by_time(readings, keys, day).withColumns(
        {"_step": step, **build_slice_boundary_columns(window, first_instant_once)}
    )
    is_boundary = col("opens") | col("closes") | (col("doubtful_ts") < col("ts_utc"))
    edge_fields = [when(is_boundary, col(name)).alias(name) for name in _EDGE_FIELDS]
    aggregates = _build_step_aggregates(col("_step"), col("ts_utc"))
    return (
        steps_df.groupBy(*keys, SLICE_COLUMN, *by, "opens", "doubtful_ts", *edge_fields)
        .agg(
            count("*").alias("counters"),
            *(expr.alias(n) for n, expr in aggregates.items()),
        )
        .withColumn("edge", when(col("ts_utc").isNotNull(), struct(*_EDGE_FIELDS)))
        .drop(SLICE_COLUMN, *_EDGE_FIELDS)
    )


def merge_slice_summaries(
    summaries: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    first_instant_once: bool = False,
) -> DataFrame:
    """Merge summaries, adding the steps between slices; see `aggregate_steps` for the columns."""
    edge = col("edge")
    window = Window.partitionBy(*keys).orderBy(*(edge[name] for name in READING_ORDER))
    previous_edge = lag(edge).over(window)
    is_invalidated = lit(False)
    if first_instant_once:
        series_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        first_reading = F.min(edge).over(series_window)
        previous_edge = mask_first_timestamp_duplicates(
            previous_edge, edge["ts_utc"], first_reading
        )
        is_invalidated = col("doubtful_ts").eqNullSafe(first_reading["ts_utc"])
    step = when(
        col("opens") | is_invalidated, edge["kwh_import"] - previous_edge["kwh_import"]
    )
    cross_slice = _build_step_aggregates(col("_step"), edge["ts_utc"])
    within_slice = {name: when(~col("_is_void"), col(name)) for name in cross_slice}
    return (
        summaries.withColumns({"_step": step, "_is_void": is_invalidated})
        .groupBy(*keys, *by)
        .agg(
            F.sum("counters").alias("counters"),
            *(
                (coalesce_zero(F.sum(within_slice[name])) + cross_slice[name]).alias(
                    name
                )
                for name in _SUMMED
            ),
            greatest(F.max(within_slice[_LATEST]), cross_slice[_LATEST]).alias(_LATEST),
            F.min(edge).alias("first"),
            F.max(edge).alias("last"),
        )
    )


def aggregate_steps(
    readings: DataFrame,
    keys: Sequence[str],
    by: Sequence[str] = (),
    day: str | None = None,
    first_instant_once: bool = False,
) -> DataFrame:
    """Aggregate the steps of each series (``keys``) by the later reading's ``by`` columns.

    Returns the counts ``counters``, ``steps`` and ``falls``, the sum ``rise``, ``last_step_ts``,
    and the structs ``first`` and ``last``. Over a full ``day`` or longer, the minimum ``first``
    and maximum ``last`` are the series' first and last readings in that period.
    """
    summaries = summarize_slices(readings, keys, by, day, first_instant_once)
    return merge_slice_summaries(summaries, keys, by, first_instant_once)
