"""Row numbering, top-N and ordered deduplication without moving all rows to one partition."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
)

from meterlake.functions import ColumnOrName
from meterlake.operators.joins import salted_join
from meterlake.session import checkpoint_reliably

# monotonically_increasing_id stores the row position in these low bits and the partition id above.
_POSITION_BITS = 33
# Maximum id range per `add_increasing_ids` call; a bigint has room for millions of calls.
_MAX_ID_SPAN = 1 << 40


def add_global_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive bigint row numbers as ``output_col``. ``order`` must be a total order.

    The rows are range-sorted and checkpointed, which keeps their positions stable across task
    retries. Only one count per partition is collected, to compute the partition offsets.
    """
    sorted_df = checkpoint_reliably(
        df.orderBy(*order).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _POSITION_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    starts = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    offsets = expr(f"array({', '.join(f'{value}L' for value in starts)})")
    position = col(output_col).bitwiseAND((1 << _POSITION_BITS) - 1)
    return sorted_df.withColumn(output_col, offsets[partition_id] + position)


def add_increasing_ids(
    df: DataFrame, order: Sequence[str], output_col: str, start: int
) -> tuple[DataFrame, int]:
    """Add unique ids that increase with integer ``order`` columns; also return the next free id.

    Allowing gaps lets the ids be computed from those columns without a sort. Falls back to
    `add_global_row_number` if the values are too sparse.
    """
    min_values, max_values = df.agg(
        array(*map(F.min, order)), array(*map(F.max, order))
    ).first()
    offset, span = lit(0).cast("bigint"), 1
    for column, low, high in zip(order, min_values, max_values):
        width = 0 if low is None else high - low + 1
        span *= width
        if span > _MAX_ID_SPAN:
            numbered_df = add_global_row_number(df, order, output_col, start)
            return numbered_df, start + numbered_df.count()
        offset = offset * width + (col(column) - (low or 0))
    return df.withColumn(output_col, offset + start), start + span


def add_row_number_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add the equivalent of ``row_number`` per non-null key, scaling to heavily skewed keys."""
    numbered_df = add_global_row_number(df, [*keys, *order], output_col)
    key_offsets = numbered_df.groupBy(*keys).agg(F.min(output_col).alias("_start"))
    return (
        salted_join(numbered_df, key_offsets, keys, "inner", spread_by=[output_col])
        .withColumn(output_col, col(output_col) - col("_start") + 1)
        .drop("_start")
    )


def get_top_n(
    df: DataFrame, order: Sequence[Column], limit: int, output_col: str
) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1. Each task emits only its local top rows."""
    top_df = df.orderBy(*order).limit(limit)
    return top_df.withColumn(output_col, row_number().over(Window.orderBy(*order)))


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in keys))
    deduplicated_df = df.groupBy(*keys).agg(
        agg_fn(values, struct(*order)).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*")


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Partial aggregation drops duplicates before the shuffle."""
    return _deduplicate_by_key(df, keys, order, min_by)


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key, with nulls ordered first."""
    return _deduplicate_by_key(df, keys, order, max_by)
