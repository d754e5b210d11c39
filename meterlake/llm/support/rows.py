"""Helpers for joining results onto DataFrames of any schema while shuffling little text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, transform, xxhash64

from meterlake.operators.joins import split_by_bloom_filter, get_unique_column_name
from meterlake.operators.sizing import get_broadcast_threshold, estimate_size_bytes

_BLOOM_FILTER_WORDS = (
    1 << 18
)  # maximum rows in a broadcast Bloom filter, one 64-bit word each


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def document_key() -> Column:
    """Build the ``doc`` key, which distinguishes documents even with null or duplicate ids.

    Rows share a key only if both id and text hash match. Keys sort by id, nulls first.
    """
    return F.struct(col("doc_id"), xxhash64("text").alias("text_hash")).alias("doc")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often an array function in ``func`` references it."""
    return transform(array(value), func)[0]


def key_field_ddl(df: DataFrame) -> str:
    """Return the DDL field definition of the `document_key` column."""
    return f"doc {df.schema['doc'].dataType.simpleString()}"


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    names = df.schema[struct_col].dataType.names
    return df.withColumns({name: col(struct_col)[name] for name in names}).drop(
        struct_col
    )


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing those of the same name."""
    struct_col = get_unique_column_name(df, "_fields")
    return _flatten_struct(df.withColumn(struct_col, struct), struct_col)


def _prefilter_by_keys(
    df: DataFrame, key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply `split_by_bloom_filter` unless the materialized ``lookup_df`` can be broadcast."""
    if estimate_size_bytes(lookup_df) <= get_broadcast_threshold(df.sparkSession):
        return df, df.limit(0)
    return split_by_bloom_filter(df, key, lookup_df, _BLOOM_FILTER_WORDS)


def filter_possible_matches(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Keep rows that may match the first column of a materialized table, without a shuffle."""
    return _prefilter_by_keys(df, col(lookup_df.columns[0]), lookup_df)[0]


def inner_join_sparse(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Inner join on the first column of a materialized table, optimized for few matches."""
    return filter_possible_matches(df, lookup_df).join(lookup_df, lookup_df.columns[0])


def left_join_sparse(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join a materialized ``lookup_df`` whose first column holds each ``key`` at most once.

    Unmatched rows get nulls and usually bypass the shuffle.
    """
    key_col = get_unique_column_name(df, "_key")
    struct_col = get_unique_column_name(df, "_fields")
    lookup_key, *value_cols = lookup_df.columns
    packed_df = lookup_df.select(
        col(lookup_key).alias(key_col), F.struct(*value_cols).alias(struct_col)
    )
    candidates_df, unmatched_df = _prefilter_by_keys(df, key, lookup_df)
    joined_df = candidates_df.join(packed_df, key == col(key_col), "left").drop(key_col)
    return _flatten_struct(
        joined_df.unionByName(unmatched_df, allowMissingColumns=True), struct_col
    )


def filter_by_verdicts(df: DataFrame, key: Column, verdicts_df: DataFrame) -> DataFrame:
    """Deduplicate keys marked ``keep_one`` in a materialized table, and drop its other keys.

    Rows whose key is not in ``verdicts_df`` are kept, and the columns are unchanged.
    """
    key_col = get_unique_column_name(df, "_key")
    keep_one_col = get_unique_column_name(df, "_keep_one")
    verdicts_df = verdicts_df.toDF(key_col, keep_one_col)
    candidates_df, bypassed_df = _prefilter_by_keys(df, key, verdicts_df)
    unmatched_df = bypassed_df.unionByName(
        candidates_df.join(verdicts_df, key == col(key_col), "left_anti")
    )
    duplicate_keys_df = verdicts_df.filter(keep_one_col)
    if duplicate_keys_df.isEmpty():
        return unmatched_df
    deduplicated_df = candidates_df.join(
        duplicate_keys_df, key == col(key_col)
    ).dropDuplicates([key_col])
    return unmatched_df.unionByName(deduplicated_df.drop(key_col, keep_one_col))
