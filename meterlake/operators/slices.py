"""Split series into *slices*: ranges of consecutive rows that are small enough for one task.

A slice is normally one *cell*, a coarse bucket of a series such as a day. Skewed cells are split
into smaller ranges, and *hot positions*, where very many rows share one position, are split by id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    size,
    struct,
    unix_date,
    when,
    xxhash64,
    zip_with,
)

from meterlake.functions import ColumnOrName, as_column, clock
from meterlake.operators.joins import MAX_SALTS, salted_join
from meterlake.operators.sizing import (
    get_broadcast_threshold,
    estimate_size_bytes,
    get_shuffle_partitions,
)
from meterlake.session import checkpoint_reliably

SLICE_COLUMN = "_slice"
SLICE_ROWS_SETTING = "spark.meterlake.sliceRows"
DEFAULT_SLICE_ROWS = 2_000_000

_BYTES_PER_ROW = 16
_MAX_PARTS = 1 << 20
# Enough to estimate the size of a full slice within a few percent.
_SAMPLED_ROWS_PER_SLICE = 1000
_QUANTILES = 16
_MAX_BYTES_PER_CELL = 64 + 8 * _QUANTILES


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _find_skewed_cells(
    rows: DataFrame, position: Column, row_id: Column, slice_rows: int
) -> DataFrame:
    """Return each oversized ``_cell`` with the start (``_from``) and ``_width`` of its splits.

    The width is based on the cell's densest range, so it handles both bursty and uniform data.
    ``_piles`` lists hot positions, where two quantiles coincide, to split every ``_id_width`` ids.
    Sampling is sufficient because split points do not affect results.
    """
    sample_fraction = min(_SAMPLED_ROWS_PER_SLICE / slice_rows, 1.0)
    quantiles = [i / _QUANTILES for i in range(_QUANTILES + 1)]
    starts, ends = (F.slice("marks", start_index, _QUANTILES) for start_index in (1, 2))
    range_widths = zip_with(
        starts, ends, lambda start, end: when(end > start, end - start)
    )
    hot_positions = zip_with(starts, ends, lambda start, end: when(end == start, end))
    target_width = ceil(array_min(range_widths) / col("slices") * _QUANTILES)
    min_width = (
        _integer_divide(array_max("marks") - array_min("marks"), lit(_MAX_PARTS)) + 1
    )
    return checkpoint_reliably(
        rows.select(
            "_cell", position.alias("position"), row_id.cast("double").alias("id")
        )
        .sample(sample_fraction, seed=0)
        .groupBy("_cell")
        .agg(
            (count("*") / (sample_fraction * slice_rows)).alias("slices"),
            percentile_approx("position", quantiles).alias("marks"),
            (F.max("id") - F.min("id") + 1).alias("ids"),
        )
        .filter(col("slices") > 1)
        .select(
            "_cell",
            array_min("marks").alias("_from"),
            greatest(target_width, min_width).alias("_width"),
            array_distinct(array_compact(hot_positions)).alias("_piles"),
            ceil(col("ids") / col("slices")).alias("_id_width"),
        )
    )


def assign_slices(
    rows: DataFrame,
    keys: Sequence[str],
    cell: Column,
    position: Column,
    slice_rows: int | None = None,
    tie_break: str | None = None,
) -> DataFrame:
    """Add `SLICE_COLUMN`, a slice id that is non-decreasing within each series.

    ``position`` and the coarser ``cell`` must be integers that are non-decreasing within a series.
    Rows at the same position share a slice unless the id column ``tie_break`` orders them. Finding
    cells with more than about ``slice_rows`` rows takes an extra pass, skipped for small inputs.
    """
    if slice_rows is None:
        slice_rows = int(
            rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
    sliced_by_cell = rows.withColumn(SLICE_COLUMN, cell.cast("bigint") * _MAX_PARTS)
    if estimate_size_bytes(rows) <= slice_rows * _BYTES_PER_ROW:
        return sliced_by_cell

    with_cell_key = sliced_by_cell.withColumn("_cell", xxhash64(*keys, SLICE_COLUMN))
    row_id = col(tie_break) if tie_break else lit(0)
    skewed_cells = _find_skewed_cells(with_cell_key, position, row_id, slice_rows)
    num_skewed_cells, num_hot_positions = skewed_cells.agg(
        count("*"), F.sum(size("_piles"))
    ).first()
    if not num_skewed_cells:
        return sliced_by_cell

    # Rows in non-skewed cells, or before the sampled range, get split index 0.
    split_index = greatest(
        _integer_divide(position - col("_from"), col("_width")), lit(0)
    )
    slice_id = col(SLICE_COLUMN) + least(split_index, lit(_MAX_PARTS - 1))
    if num_hot_positions:
        preceding_hot_count = size(
            F.filter("_piles", lambda hot_position: hot_position < position)
        )
        is_hot_position = array_contains("_piles", position)
        id_bucket = when(is_hot_position, _integer_divide(row_id, col("_id_width")))
        slice_id = struct(slice_id, preceding_hot_count, id_bucket)
    if num_skewed_cells * _MAX_BYTES_PER_CELL <= get_broadcast_threshold(
        rows.sparkSession
    ):
        with_splits = with_cell_key.join(broadcast(skewed_cells), "_cell", "left")
    else:
        salt_columns = [position, row_id]
        with_splits = salted_join(
            with_cell_key, skewed_cells, ["_cell"], "left", salt_columns, MAX_SALTS
        )
    return with_splits.withColumn(SLICE_COLUMN, slice_id).drop(*skewed_cells.columns)


def sliced_by_time(
    rows: DataFrame,
    keys: Sequence[str],
    day: ColumnOrName | None = None,
    tie_break: str | None = "reading_id",
) -> DataFrame:
    """Assign slices by ``ts_utc`` that never cross a ``day`` boundary (the UTC day by default).

    Already sliced input is returned unchanged, so chained operations only need to slice once.
    """
    if SLICE_COLUMN in rows.columns:
        return rows
    day = clock.utc_day() if day is None else as_column(day)
    return assign_slices(
        rows, keys, unix_date(day), clock.epoch_micros("ts_utc"), tie_break=tie_break
    )


def assign_slices_by_reading_id(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign slices by ``reading_id`` range, a few per shuffle partition. Null ids come first."""
    min_id, max_id = rows.agg(F.min("reading_id"), F.max("reading_id")).first()
    num_cells = 4 * get_shuffle_partitions(rows.sparkSession)
    cell_width = ((max_id or 0) - (min_id or 0)) // num_cells + 1
    position = coalesce(col("reading_id") - (min_id or 0), lit(0))
    return assign_slices(
        rows, keys, _integer_divide(position, lit(cell_width)), position
    )
