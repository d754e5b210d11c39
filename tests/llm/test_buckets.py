from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error, size, when

from meterlake.llm.support import buckets
from meterlake.llm.support.scratch import ScratchDir
from tests.llm.corpora import assert_same_rows


def assert_finds_shared_buckets(spark, rows):
    counts = Counter(bucket for _, bands in rows for bucket in bands)
    with ScratchDir(spark, "buckets") as scratch:
        signatures = scratch.table(
            spark.createDataFrame(rows, "node long, bands array<long>")
        )
        actual = buckets.find_shared_buckets(signatures, 2, scratch)
        assert_same_rows(
            actual, [(bucket,) for bucket, count in counts.items() if count > 1]
        )


@pytest.mark.parametrize("sample_step", [1, 8, 2**40])
def test_returns_each_shared_bucket_once_for_any_sample_step(
    shuffling_spark, monkeypatch, sample_step
):
    monkeypatch.setattr(buckets, "_SAMPLE_STEP", sample_step)
    monkeypatch.setattr(buckets, "_LIST_KEYS", 8)
    rows = [(node, [node * 2 // 3, -1 - node.bit_length()]) for node in range(1000)]
    rows += [(node, [-(2**63), 2**63 - 1]) for node in (1000, 1001)]
    assert_finds_shared_buckets(shuffling_spark, rows)


def test_skewed_bucket_does_not_create_oversized_array(spark, monkeypatch):
    sort_array = F.sort_array

    def bounded_sort_array(keys):
        return when(size(keys) < 1000, sort_array(keys)).otherwise(
            raise_error("long list")
        )

    monkeypatch.setattr(buckets, "_LIST_KEYS", 500)
    monkeypatch.setattr(F, "sort_array", bounded_sort_array)
    assert_finds_shared_buckets(spark, [(node, [node, -1]) for node in range(20_000)])
