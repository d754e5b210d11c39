"""Find buckets shared by multiple nodes when the vast majority of buckets are singletons."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    posexplode_outer,
    sort_array,
    xxhash64,
)

from meterlake.llm.support.scratch import ScratchDir
from meterlake.llm.support.settings import session_settings
from meterlake.operators.sizing import get_shuffle_partitions

_LIST_KEYS = 1 << 16
_SAMPLE_STEP = 1024
_HOT_KEY_SAMPLE_THRESHOLD = 4
_SORT_FALLBACK_THRESHOLD_KEY = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)


def find_shared_buckets(
    signatures: DataFrame, bands: int, scratch: ScratchDir
) -> DataFrame:
    """Return each duplicated ``bucket`` in a materialized table of ``node`` and ``bands``.

    Per-row shuffle overhead far exceeds the size of a key, so keys are shuffled in lists and sorted
    to make duplicates adjacent. A hot key would make its list too large, so hot keys are confirmed
    as shared from a sample of nodes and excluded from the lists. Sampling does not affect results.
    """
    spark = signatures.sparkSession
    bucket = explode("bands").alias("bucket")
    sample = signatures.filter(xxhash64("node") % _SAMPLE_STEP == 0).select(bucket)
    hot_keys = (
        sample.groupBy("bucket")
        .count()
        .filter(col("count") >= _HOT_KEY_SAMPLE_THRESHOLD)
    )
    hot_keys = scratch.table(hot_keys.select("bucket"))

    num_lists = max(
        signatures.count() * bands // _LIST_KEYS, get_shuffle_partitions(spark)
    )
    duplicate_keys = (
        signatures.select(bucket)
        .join(hot_keys, "bucket", "left_anti")
        .groupBy(pmod("bucket", lit(num_lists)))
        .agg(sort_array(collect_list("bucket")).alias("keys"))
        .select("keys", posexplode_outer("keys").alias("place", "bucket"))
        .filter("bucket = get(keys, place + 1) AND NOT bucket <=> get(keys, place - 1)")
    )
    # The sort-based fallback is unnecessary: a task holds only its own keys, for any list count.
    with session_settings(spark, {_SORT_FALLBACK_THRESHOLD_KEY: str(num_lists + 1)}):
        return scratch.table(duplicate_keys.select("bucket")).union(hot_keys)
