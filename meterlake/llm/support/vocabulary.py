"""Count words or pre-tokens across a corpus and select the most frequent for broadcasting."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log2, octet_length

from meterlake.llm.support.texts import Units, blocks

MAX_BROADCAST_UNITS = 1 << 18
COUNTING_BLOCK_BYTES = 12 << 20  # larger blocks mean fewer partial counts to shuffle
LOOKUP_BLOCK_BYTES = 6 << 20
_MAX_BROADCAST_UNIT_BYTES = 64


def unit_counts(texts: DataFrame, split_fn: Callable[[pa.Array], Units]) -> DataFrame:
    """Return each distinct ``unit`` in the ``text`` column with its occurrence count ``n``."""

    def count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, COUNTING_BLOCK_BYTES):
            units = split_fn(block["text"])
            counts = np.bincount(units.codes.values, minlength=len(units.distinct))
            yield pa.record_batch({"unit": units.distinct, "n": counts})

    partial_counts = texts.select("text").mapInArrow(count_units, "unit string, n long")
    return partial_counts.groupBy("unit").agg(F.sum("n").alias("n"))


def select_frequent_units(vocabulary: DataFrame, max_units: int) -> pa.Table:
    """Collect up to ``max_units`` of the most frequent units from a materialized vocabulary.

    Units over 64 bytes are skipped. A histogram of the counts sets the cutoff to avoid a full sort.
    """
    eligible_df = vocabulary.filter(octet_length("unit") <= _MAX_BROADCAST_UNIT_BYTES)
    bucket = floor(log2("n") * 16)
    histogram = sorted(eligible_df.groupBy(bucket).count().collect(), reverse=True)
    num_buckets = np.searchsorted(
        np.cumsum([count for _, count in histogram]), max_units, "right"
    )
    frequent_df = (
        eligible_df.filter(bucket >= histogram[num_buckets - 1][0])
        if num_buckets
        else eligible_df.limit(0)
    )
    return (
        frequent_df.toArrow()
        .sort_by([("n", "descending"), ("unit", "ascending")])
        .combine_chunks()
    )
