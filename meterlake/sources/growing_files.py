"""Incremental reads of daily files that collectors are still appending to."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros, when

from meterlake.functions.amounts import coalesce_zero
from meterlake.operators.joins import lookup
from meterlake.session import checkpoint_reliably
from meterlake.sources.daily_csv import FILE_KEY
from meterlake.sources.store import Store
from meterlake.sources.text_files import (
    CSV_GLOB,
    build_lines_and_files,
    read_lines_with_metadata,
    list_files,
    listing_in_few_tasks,
)
from meterlake.tables import CSV_LINES, Table

FILE_OFFSETS = Table(
    "followed_files",
    "collector string, file_name string, size bigint, ended_lines bigint, waiting boolean",
)

_BYTES_PER_TASK = 32 << 20


@dataclass(frozen=True)
class IncrementalBatch:
    """New ``lines``, and a ``files`` summary with ``lines_taken`` and ``waiting`` per file."""

    lines: DataFrame
    files: DataFrame


def consume_new_lines(
    store: Store, directory: str, file_glob: str = CSV_GLOB
) -> IncrementalBatch:
    """Return complete lines not yet consumed. Process them in the same transaction.

    The store tracks a line offset per file, and a partially written last line is deferred.
    Files older than every changed file are not opened. A truncated file is reread from the start.
    """
    offsets = store.read(FILE_OFFSETS)
    listing = checkpoint_reliably(list_files(store.spark, directory, file_glob))
    changed = listing.join(offsets, [*FILE_KEY, "size"], "left_anti")
    cutoff_micros = changed.agg(unix_micros(F.min("modified"))).first()[0]
    if cutoff_micros is None:
        unchanged = listing.join(offsets, FILE_KEY).select(
            *FILE_KEY, lit(0).alias("lines_taken"), "waiting"
        )
        return IncrementalBatch(CSV_LINES.empty(store.spark), unchanged)

    with listing_in_few_tasks(store.spark):
        raw_lines = read_lines_with_metadata(
            store.spark.read.option("pathGlobFilter", file_glob), directory
        )
    cutoff_ts = timestamp_micros(lit(cutoff_micros))
    recent_lines = raw_lines.filter(col("file_modification_time") >= cutoff_ts)
    # Spark packs only a few dozen files per partition, however small, and later steps inherit that.
    total_bytes = (
        listing.filter(col("modified") >= cutoff_ts).agg(F.sum("size")).first()[0]
    )
    num_partitions = max(
        total_bytes // _BYTES_PER_TASK + 1, store.spark.sparkContext.defaultParallelism
    )
    lines, files = build_lines_and_files(
        recent_lines.coalesce(num_partitions), directory, "daily"
    )
    previous_offsets = offsets.select(
        *FILE_KEY, struct("size", "ended_lines").alias("before")
    )
    start_offset = coalesce_zero(
        when(col("size") >= col("before.size"), col("before.ended_lines"))
    )
    files = checkpoint_reliably(
        files.join(previous_offsets, FILE_KEY, "left").withColumn("taken", start_offset)
    )
    store.upsert(FILE_OFFSETS, files, FILE_KEY)

    is_new = col("line_no").between(col("taken") + 1, col("ended_lines"))
    new_lines = lookup(lines, files, FILE_KEY, "inner", spread_by=["line_id"]).filter(
        is_new
    )
    counts = files.select(
        *FILE_KEY, (col("ended_lines") - col("taken")).alias("lines_taken")
    )
    report = listing.join(store.read(FILE_OFFSETS), FILE_KEY).join(
        counts, FILE_KEY, "left"
    )
    return IncrementalBatch(
        new_lines.select(lines.columns),
        report.select(
            *FILE_KEY, coalesce_zero("lines_taken").alias("lines_taken"), "waiting"
        ),
    )
