"""Run a streaming job on a landing directory, or replay a stored table through it."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from meterlake.session import new_scratch_path, run_concurrently
from meterlake.sources.folders import Folders
from meterlake.sources.growing_files import consume_new_lines
from meterlake.sources.store import Store, WriteConflict
from meterlake.sources.text_files import build_lines_and_files, read_lines_with_metadata
from meterlake.tables import READINGS, Table

logger = logging.getLogger(__name__)

TRIGGER_INTERVAL = "15 minutes"
# Maximum attempts per micro-batch when concurrent jobs cause write conflicts.
MAX_ATTEMPTS = 10
MAX_BATCH_BYTES = 64 << 30


@dataclass(frozen=True)
class StreamJob:
    """Defines how to process each micro-batch of new ``source`` rows.

    ``aggregate`` is an optional stateful transformation on the stream; if set, ``apply`` receives
    only the updated rows. ``from_lines`` enables plain text input by converting numbered lines to
    source rows; set ``files_grow`` to also read lines appended to those files. If ``ingests`` is
    true, ``apply`` returns the readings that it inserted.
    """

    name: str
    source: Table
    apply: Callable[[Store, DataFrame], DataFrame | None]
    aggregate: Callable[[DataFrame], DataFrame] | None = None
    from_lines: Callable[[Store, DataFrame], DataFrame] | None = None
    files_grow: bool = False
    ingests: bool = False

    def feeding(self, *downstream_jobs: Self) -> Self:
        """Return a copy that passes inserted readings to downstream jobs in the same commit."""
        if not self.ingests or any(
            job.source != READINGS or job.aggregate for job in downstream_jobs
        ):
            raise ValueError(
                "only an ingestion job can feed others, and only jobs on readings"
            )

        def apply_all(store: Store, batch: DataFrame) -> DataFrame:
            inserted = READINGS.conformed(self.apply(store, batch))
            for job in downstream_jobs:
                job.apply(store, inserted)
            return inserted

        return replace(self, apply=apply_all)


def _committed(store: Store, operation: Callable[[], object]) -> None:
    """Run ``operation`` in a transaction, retrying on the latest state after a write conflict."""
    for attempts_left in reversed(range(MAX_ATTEMPTS)):
        store.refresh()
        try:
            with store.transaction():
                operation()
            return
        except WriteConflict as conflict:
            if not attempts_left:
                raise
            logger.info("%s; applying the batch again", conflict)


def start(
    job: StreamJob,
    store: Store,
    landing_dir: str,
    drain: bool = False,
    text: bool = False,
    batch_bytes: int | None = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Start a streaming query over the Parquet or ``text`` files under ``landing_dir``.

    The query runs every `TRIGGER_INTERVAL`. With ``drain``, it processes available data and stops.

    The batch ID is committed atomically with the batch's writes, so a batch that Spark redelivers
    after a restart is skipped. Each batch refreshes the store to pick up meters and prices
    committed by other jobs, so give every stream its own `Store` instance.

    A backlog is processed oldest first, in batches of whole files totaling at most ``batch_bytes``,
    to limit the work lost on interruption. A file above the limit gets its own batch.
    """
    if text and not job.from_lines:
        raise ValueError(f"the job {job.name} reads only Parquet files")
    last_batch_key = f"last_batch_of_{job.name}"
    trigger = {"availableNow": True} if drain else {"processingTime": TRIGGER_INTERVAL}
    reader = store.spark.readStream

    def process_new_lines() -> None:
        job.apply(
            store, job.from_lines(store, consume_new_lines(store, landing_dir).lines)
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.mark(last_batch_key, -1):
            logger.info("batch %d of %s was applied before", batch_id, job.name)
            # Stateful operators commit their state only when their output is consumed.
            batch.write.format("noop").mode("append").save()
            return
        if text:
            batch = job.from_lines(
                store, build_lines_and_files(batch, landing_dir, "daily")[0]
            )
        job.apply(store, batch)
        store.set_mark(last_batch_key, batch_id)

    if text and job.files_grow:
        # Spark's file source reads each file only once. Use a rate source purely as a timer; the
        # store tracks the read offset of each file.
        rate_stream = reader.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        writer = rate_stream.writeStream.foreachBatch(
            lambda *_: _committed(store, process_new_lines)
        )
        checkpoint_dir = new_scratch_path(store.spark, "clock")
    else:
        if batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        if text:
            source_stream = read_lines_with_metadata(reader, landing_dir)
        else:
            source_stream = reader.schema(job.source.schema).parquet(
                str(landing_dir), recursiveFileLookup=True
            )
        writer = (
            job.aggregate(source_stream) if job.aggregate else source_stream
        ).writeStream.foreachBatch(
            lambda *batch_args: _committed(store, lambda: process_batch(*batch_args))
        )
        checkpoint_dir = f"{store.root}/_streams/{job.name}"
    return (
        writer.outputMode("update")
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint_dir)
    )


def replay(job: StreamJob, store: Store, df: DataFrame, num_batches: int = 3) -> None:
    """Replay historical rows through a job, using the first column as the arrival order.

    The rows are split into roughly equal chunks that are moved to a landing directory one at a
    time, and the stream resumes from its checkpoint for each. Each chunk is processed as a single
    micro-batch because its files are unordered.
    """
    order_col = col(df.columns[0])
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        df.agg(percentile_approx(order_col, percentiles, 100)).first()[0] or []
    )
    chunks, remaining = [], df
    for upper_bound in upper_bounds[:-1]:
        chunks.append(remaining.filter(order_col <= upper_bound))
        remaining = df.filter(order_col > upper_bound)
    chunks = [chunk for chunk in (*chunks, remaining) if not chunk.isEmpty()]
    if not chunks:
        return

    scratch_dir = new_scratch_path(store.spark, "replay")
    folders = Folders(store.spark)
    # Write each range separately; a single partitioned write would sort every file split.
    writes = (
        partial(chunk.write.parquet, f"{scratch_dir}/waiting/{i}")
        for i, chunk in enumerate(chunks)
    )
    run_concurrently(store.spark, *writes)
    for i in range(len(chunks)):
        folders.move(f"{scratch_dir}/waiting/{i}", f"{scratch_dir}/landing/{i}")
        start(
            job, store, f"{scratch_dir}/landing", drain=True, batch_bytes=None
        ).awaitTermination()
