"""CSV ingestion: day-file imports, historical backfills and nightly reconciliation."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    current_timestamp,
    lit,
    when,
)

from meterlake.functions import clock
from meterlake.operators.joins import lookup
from meterlake.plans.dimensions import get_gateway_ids_by_endpoint
from meterlake.plans.ingest.loader import LoadResult, load_readings
from meterlake.session import checkpoint_reliably
from meterlake.sources.bootstrap_csv import parse_bootstrap_rows
from meterlake.sources.daily_csv import FILE_KEY, parse_daily_rows
from meterlake.sources.growing_files import consume_new_lines
from meterlake.sources.store import Store
from meterlake.sources.text_files import CSV_GLOB, read_day_files, read_lines
from meterlake.tables import ENDPOINT_KEY, GATEWAYS, Table

RECONCILED_DAYS = Table(
    "reconciled_days",
    """reconciled_at timestamp, collector string, utc_day date, file_rows bigint,
    already_stored bigint, repaired bigint, repeated bigint, first_repaired timestamp_ntz,
    last_repaired timestamp_ntz""",
)


def _add_lineage_columns(rows: DataFrame, route: str) -> DataFrame:
    source = concat_ws("/", *FILE_KEY)
    with_lineage = rows.withColumns({"route": lit(route), "source": source})
    return with_lineage.withColumnRenamed("line_no", "position")


def _prepare_day_rows(lines: DataFrame) -> DataFrame:
    """Parse day-file rows for loading. Serials are dropped as meters are resolved by address."""
    return _add_lineage_columns(
        parse_daily_rows(lines).drop("device_uid", "ok_text", "layout"), "daily_csv"
    )


def import_day_files(store: Store, lines: DataFrame) -> LoadResult:
    """Insert day-file rows, linking each to the lowest meter ID at its address."""
    return load_readings(store, _prepare_day_rows(lines), ["line_id"])


def import_history_files(store: Store, lines: DataFrame) -> LoadResult:
    """Backfill from history files for known gateways only, linking rows to the newest meter."""
    known_gateways = get_gateway_ids_by_endpoint(store.read(GATEWAYS))
    gateway_reject_reason = when(col("gateway_id").isNull(), "unknown_gateway")
    rows = (
        lookup(
            parse_bootstrap_rows(lines),
            known_gateways,
            ENDPOINT_KEY,
            spread_by=["line_id"],
        )
        .withColumn("reject_reason", coalesce("reject_reason", gateway_reject_reason))
        .drop("gateway_id")
        .transform(_add_lineage_columns, "bootstrap")
    )
    return load_readings(
        store, rows, ["line_id"], precedence=["file_name"], pick_meter=F.max
    )


def import_day_folder(store: Store, input_dir: str) -> DataFrame:
    """Import the day files under ``input_dir`` and return per-file counts."""
    return import_day_files(store, read_day_files(store.spark, input_dir)).counts(
        *FILE_KEY
    )


def import_day_folder_incrementally(
    store: Store, input_dir: str, file_glob: str = CSV_GLOB
) -> DataFrame:
    """Import lines appended to the day files since the last call and return per-file metrics.

    Readings and file offsets are committed atomically, so each line is processed exactly once.
    """
    with store.transaction():
        batch = consume_new_lines(store, input_dir, file_glob)
        load_result = import_day_files(store, batch.lines)
    count_columns = ["inserted", "duplicates", "rejected"]
    counter_sums = load_result.inserted.groupBy(*FILE_KEY).agg(
        F.sum("kwh_import").alias("counter_sum")
    )
    return (
        batch.files.join(load_result.counts(*FILE_KEY), FILE_KEY, "left")
        .join(counter_sums, FILE_KEY, "left")
        .fillna(0, count_columns)
        .select(
            *FILE_KEY,
            col("lines_taken").cast("bigint"),
            *count_columns,
            "counter_sum",
            "waiting"
        )
    )


def import_history_folder(store: Store, input_dir: str) -> DataFrame:
    """Import the history files under ``input_dir``, if it exists, and return per-file counts."""
    lines = read_lines(store.spark, input_dir, "bootstrap", missing_ok=True)
    return import_history_files(store, lines).counts(*FILE_KEY)


def _summarize_load_by_day(load_result: LoadResult) -> DataFrame:
    poll_key = ["ts_utc", *ENDPOINT_KEY, "unit_id"]
    row_counts = (
        load_result.seen.filter(col("reject_reason").isNull())
        .groupBy(*poll_key, "collector")
        .count()
    )
    repaired_polls = load_result.inserted.select(
        *poll_key, col("collector").alias("repaired_by")
    )
    was_stored = col("repaired_by").isNull()
    repaired_ts = when(col("repaired_by") == col("collector"), col("ts_utc"))
    stored_count = F.sum(when(was_stored, col("count")).otherwise(0))
    return (
        row_counts.join(repaired_polls, poll_key, "left")
        .groupBy("collector", clock.utc_day().alias("utc_day"))
        .agg(
            F.sum("count").alias("file_rows"),
            stored_count.alias("already_stored"),
            count(repaired_ts).alias("repaired"),
            (F.sum("count") - stored_count - count(repaired_ts)).alias("repeated"),
            F.min(repaired_ts).alias("first_repaired"),
            F.max(repaired_ts).alias("last_repaired"),
        )
    )


def reconcile(
    store: Store, lines: DataFrame, days: Collection[date] | None = None
) -> DataFrame:
    """Replay full day files to recover readings lost in transit, and record a summary per day.

    ``days`` filters on each reading's UTC date, regardless of its source file. Defaults to all.
    """
    rows = _prepare_day_rows(lines)
    if days is not None:
        rows = rows.filter(clock.utc_day().isin(list(days)))
    with store.transaction():
        load_result = load_readings(store, rows, ["line_id"])
        summary = checkpoint_reliably(_summarize_load_by_day(load_result))
        store.append(
            RECONCILED_DAYS, summary.withColumn("reconciled_at", current_timestamp())
        )
    return summary
