"""Join a large, skewed fact table to a dimension that may be too large to broadcast.

Assumes the dimension has few rows per key. Supports inner, left, semi and anti joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from meterlake.functions import ColumnOrName
from meterlake.operators.sizing import (
    get_broadcast_threshold,
    estimate_size_bytes,
    measure_size_bytes,
)
from meterlake.session import checkpoint_reliably

MIN_SALTS, MAX_SALTS = 4, 64
_BYTES_PER_FILTER_WORD = 16


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to a lowercase ``name`` until it matches no existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[ColumnOrName],
    salts: int = MIN_SALTS,
) -> DataFrame:
    """Salt the facts by a hash of ``spread_by`` and join to the dimension replicated per salt.

    AQE splits any salted partition that is still skewed. This only works because the salt forces
    a shuffle on both sides: AQE skips joins that reuse an aggregate's partitioning.
    """
    salted_df = facts.withColumn("_salt", pmod(F.hash(*spread_by), lit(salts)))
    replicated_df = dimension.withColumn(
        "_salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame, num_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in the first column of ``keys_df``, and the rest.

    Broadcasts a Bloom filter of at most ``num_words`` rows, so ``df`` is not shuffled. With far
    more than 64 keys per word, the filter saturates and every row becomes a candidate.
    """

    def word_index(value: Column) -> Column:
        return pmod(shiftright(xxhash64(value), 6), lit(num_words))

    def bit_mask(value: Column) -> Column:
        bit_index = xxhash64(value).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    build_key = col(keys_df.columns[0])
    word_col = get_unique_column_name(df, "_word")
    bits_col = get_unique_column_name(df, "_bits")
    bloom_filter = keys_df.groupBy(word_index(build_key).alias(word_col)).agg(
        bit_or(bit_mask(build_key)).alias(bits_col)
    )
    joined_df = df.join(
        broadcast(bloom_filter), word_index(key) == col(word_col), "left"
    )
    might_match = coalesce(col(bits_col), lit(0)).bitwiseAND(bit_mask(key)) != 0
    return joined_df.filter(might_match).drop(word_col, bits_col), joined_df.filter(
        ~might_match
    ).drop(word_col, bits_col)


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = ("reading_id",),
    few_match: bool = False,
) -> DataFrame:
    """Use a broadcast join if the dimension fits the session's threshold, else `salted_join`.

    If the optimizer's estimate exceeds the threshold, the dimension is checkpointed and measured.
    Set ``few_match`` (inner and semi joins only) to drop most unmatched facts before the shuffle.
    """
    threshold = get_broadcast_threshold(facts.sparkSession)
    dimension_bytes = estimate_size_bytes(dimension)
    if 0 <= threshold < dimension_bytes:
        dimension = checkpoint_reliably(dimension)
        dimension_bytes = measure_size_bytes(dimension)
    if dimension_bytes <= threshold:
        return facts.join(broadcast(dimension), list(on), how)
    if few_match and threshold >= _BYTES_PER_FILTER_WORD:
        key = struct(*on)
        num_words = threshold // _BYTES_PER_FILTER_WORD
        facts, _ = split_by_bloom_filter(
            facts, key, dimension.select(key.alias("key")), num_words
        )
    # The replicated dimension should not be larger than the fact table.
    salts = min(
        max(estimate_size_bytes(facts) // max(dimension_bytes, 1), MIN_SALTS), MAX_SALTS
    )
    return salted_join(facts, dimension, on, how, spread_by, salts)
