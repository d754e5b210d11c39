"""Window operations on time series that are too large for one task.

Partitioning a window by meter alone would send a busy charger's entire history to one task.
Instead, windows run within slices, and only the boundary rows are regrouped by series to
propagate values between slices::

    slices, in parallel        a b c d | e f g | h i j k
    boundaries, in one task    a     d   e   g   h     k
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    greatest,
    lag,
    lead,
    lit,
    struct,
    when,
)

from meterlake.functions import ColumnOrName, clock
from meterlake.operators.slices import SLICE_COLUMN, sliced_by_time
from meterlake.tables import READING_ORDER


def build_slice_boundary_columns(
    slice_window: WindowSpec, first_instant_once: bool
) -> dict[str, Column]:
    """Build ``doubtful_ts`` and the ``opens``/``closes`` flags for a slice's first and last rows.

    ``doubtful_ts`` is the previous row's timestamp if it equals the slice's first timestamp. If the
    series also starts there, ``first_instant_once`` may replace or remove the row's predecessor.
    """
    previous_ts = lag("ts_utc").over(slice_window)
    first_ts = first("ts_utc").over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    null_ts = lit(None).cast("timestamp_ntz")
    return {
        "opens": previous_ts.isNull(),
        "closes": lead("ts_utc").over(slice_window).isNull(),
        "doubtful_ts": (
            when(previous_ts == first_ts, previous_ts)
            if first_instant_once
            else null_ts
        ),
    }


def mask_first_timestamp_duplicates(
    previous: Column, ts: Column, first_reading: Column
) -> Column:
    """Return a row's predecessor, ignoring duplicates at the series' first timestamp.

    Only ``first_reading`` counts at that timestamp: the other rows have no predecessor and are
    never used as one. Both structs must contain ``ts_utc``.
    """
    predecessor = when(
        previous["ts_utc"] == first_reading["ts_utc"], first_reading
    ).otherwise(previous)
    return when(ts > first_reading["ts_utc"], predecessor)


def _fix_previous_at_boundaries(
    flagged: DataFrame, keys: Sequence[str], reading: Column, first_instant_once: bool
) -> DataFrame:
    """Regroup boundary rows by series to fix ``previous``. Interior rows stay in their slice."""
    interior_slice = when(~col("opens") & ~col("closes"), col(SLICE_COLUMN))
    boundary_window = Window.partitionBy(*keys, interior_slice).orderBy(*READING_ORDER)
    previous = when(col("opens"), lag(reading).over(boundary_window)).otherwise(
        col("previous")
    )
    if not first_instant_once:
        return flagged.withColumn("previous", previous)
    with_previous = flagged.withColumns(
        {"previous": previous, "_opening": first(reading).over(boundary_window)}
    )
    # A slice's first row is a boundary row, so it can pass the series' first reading to the rest.
    first_reading = first("_opening").over(
        Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*READING_ORDER)
    )
    corrected = mask_first_timestamp_duplicates(
        col("previous"), col("ts_utc"), col("_opening")
    )
    return with_previous.withColumn("_opening", first_reading).withColumn(
        "previous", corrected
    )


def add_previous_reading(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = (),
    first_instant_once: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Add a ``previous`` struct with ``ts_utc`` and ``columns`` from the series' prior reading.

    ``first_instant_once`` applies `mask_first_timestamp_duplicates`. ``where`` filters the result;
    a selective predicate is cheaper here than downstream because it saves one of two sorts.
    """
    fields = ["ts_utc", *columns]
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*READING_ORDER)
    # Lag individual columns rather than a struct so both sides of the union reuse one shuffle.
    previous = struct(*(lag(name).over(slice_window).alias(name) for name in fields))
    flagged = sliced_by_time(rows, keys).withColumns(
        {
            "previous": previous,
            **build_slice_boundary_columns(slice_window, first_instant_once),
        }
    )
    needs_correction = col("opens") | col("doubtful_ts").isNotNull()
    is_needed = (
        needs_correction | col("closes") | (lit(False) if where is None else where)
    )
    corrected = _fix_previous_at_boundaries(
        flagged.filter(is_needed), keys, struct(*fields), first_instant_once
    )
    if where is None:
        result = flagged.filter(~needs_correction).unionByName(
            corrected.filter(needs_correction).select(*flagged.columns)
        )
    else:
        result = corrected.filter(where)
    return result.select(*rows.columns, "previous")


def with_max_so_far(
    sliced_rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_column: str,
    output_column: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``output_column``, the running maximum of ``value_column`` excluding the current row.

    The series must already be sliced. Slices are sorted in ``num_partitions`` tasks; by default
    the session determines the number.
    """
    slice_keys = [*keys, SLICE_COLUMN]
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_slices = (
        Window.partitionBy(*keys).orderBy(SLICE_COLUMN).rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy(*slice_keys).orderBy(*order_by).rowsBetween(*preceding_frame)
    )
    preceding_slice_max = (
        sliced_rows.groupBy(*slice_keys)
        .agg(F.max(value_column).alias("_carried"))
        .withColumn("_carried", F.max("_carried").over(preceding_slices))
    )
    if num_partitions:
        sliced_rows = sliced_rows.repartition(num_partitions, *slice_keys)
    return (
        sliced_rows.withColumn(output_column, F.max(value_column).over(preceding_rows))
        .join(preceding_slice_max, slice_keys)
        .withColumn(output_column, greatest(output_column, "_carried"))
        .drop(SLICE_COLUMN, "_carried")
    )


def find_consecutive_runs(
    rows: DataFrame,
    keys: Sequence[str],
    condition: Column,
    aggregations: Mapping[str, Callable[[str], Column]],
    max_gap_seconds: int | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive readings that satisfy ``condition``.

    A gap longer than ``max_gap_seconds`` ends a run. ``aggregations`` maps columns to aggregate
    functions that can be reapplied to partial results, such as sum or max. Each run also includes
    ``first_reading_id``, ``first_ts`` and ``last_ts``, plus the timestamps of the adjacent readings
    as ``before_ts`` and ``after_ts``.
    """

    def merge_runs(
        partial_runs: DataFrame, partition_keys: Sequence[str], can_merge: Column
    ) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(
            "first_ts", "first_reading_id"
        )
        previous_ts = lag("last_ts").over(window)
        next_ts = lead("first_ts").over(window)
        continues_run = can_merge & (lag("_met").over(window) == col("_met"))
        if max_gap_seconds is not None:
            continues_run &= col("first_ts") - previous_ts <= clock.interval_seconds(
                max_gap_seconds
            )
        with_run_ids = partial_runs.withColumns(
            {
                "_starts": ~coalesce(continues_run, lit(False)),
                "before_ts": coalesce("before_ts", previous_ts),
                "after_ts": coalesce("after_ts", next_ts),
            }
        ).withColumn("_run", count_if("_starts").over(window))
        has_next_reading = count("after_ts") == count("*")
        return with_run_ids.groupBy(*partition_keys, "_run", "_met").agg(
            F.max(when(col("_starts"), col("first_reading_id"))).alias(
                "first_reading_id"
            ),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max(when(col("_starts"), col("before_ts"))).alias("before_ts"),
            when(has_next_reading, F.max("after_ts")).alias("after_ts"),
            *(aggregate(name).alias(name) for name, aggregate in aggregations.items()),
        )

    null_ts = lit(None).cast("timestamp_ntz")
    single_row_runs = sliced_by_time(rows, keys).select(
        *keys,
        SLICE_COLUMN,
        *aggregations,
        condition.alias("_met"),
        col("reading_id").alias("first_reading_id"),
        col("ts_utc").alias("first_ts"),
        col("ts_utc").alias("last_ts"),
        null_ts.alias("before_ts"),
        null_ts.alias("after_ts"),
    )
    partial_runs = merge_runs(
        single_row_runs, [*keys, SLICE_COLUMN], can_merge=lit(True)
    )

    # Regroup runs that touch a slice boundary by series; complete runs stay in their slice.
    is_complete = col("before_ts").isNotNull() & col("after_ts").isNotNull()
    partial_runs = partial_runs.filter(col("_met") | ~is_complete)
    partial_runs = partial_runs.withColumn(
        SLICE_COLUMN, when(is_complete, col(SLICE_COLUMN))
    )
    runs = merge_runs(
        partial_runs, [*keys, SLICE_COLUMN], can_merge=col("before_ts").isNull()
    )
    return runs.filter("_met").drop(SLICE_COLUMN, "_run", "_met")
