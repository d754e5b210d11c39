"""Queries that ingest raw tables into a branch of the store, leaving ``data_dir`` unmodified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterlake.functions.amounts import format_report
from meterlake.plans.ingest import (
    all_routes,
    collector,
    files,
    gateways,
    posted,
    registers,
)
from meterlake.session import new_scratch_path
from meterlake.sources.posts import BULK_DAY, RUN
from meterlake.sources.store import Store
from meterlake.tables import (
    ADDRESS_KEY,
    COLLECTORS,
    CSV_LINES,
    INGEST_POSTS,
    MEASURES,
    PROBE_LOG_LINES,
    REGISTER_READS,
)

_POLL_KEY = ["ts_utc", "host", "port", "unit_id"]
_VALUE_COLUMNS = ["meter_id", *MEASURES, "ok"]


def _ingest_endpoint(store: Store, endpoint: str) -> posted.PostLoadResult:
    return posted.ingest_posts(
        store, store.read(INGEST_POSTS).filter(col("endpoint") == endpoint)
    )


def import_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the day files and return the inserted readings."""
    store = Store.open(spark, data_dir).branch()
    inserted = files.import_day_files(store, store.read(CSV_LINES)).inserted
    return format_report(
        inserted, *_POLL_KEY, "line_id", "new_gateway", *_VALUE_COLUMNS, "error"
    )


def import_bootstrap_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the history files and return the inserted readings."""
    store = Store.open(spark, data_dir).branch()
    inserted = files.import_history_files(store, store.read(CSV_LINES)).inserted
    return format_report(inserted, "ts_utc", *ADDRESS_KEY, "line_id", *_VALUE_COLUMNS)


def ingest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the run posts, log the runs and return the inserted readings."""
    inserted = _ingest_endpoint(
        Store.open(spark, data_dir).branch(), RUN
    ).readings.inserted
    return format_report(
        inserted,
        "post_id",
        "item_no",
        *_POLL_KEY,
        "new_gateway",
        *_VALUE_COLUMNS,
        "error"
    )


def ingest_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the run posts and return each post's counts and whether it was logged."""
    return _ingest_endpoint(
        Store.open(spark, data_dir).branch(), RUN
    ).receipts.selectExpr(
        "post_id",
        "run_start_utc",
        "run_end_utc",
        "exit_code",
        "collector",
        "csv_file",
        "log_file",
        "rows_seen AS readings_count",
        "failure_count",
        "inserted AS inserted_count",
        "duplicates AS duplicate_count",
        "rejected AS rejected_count",
        "logged",
    )


def ingest_bulk_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the nightly full-day bulk posts and return per-post load counts."""
    return _ingest_endpoint(
        Store.open(spark, data_dir).branch(), BULK_DAY
    ).receipts.selectExpr(
        "post_id",
        "collector",
        "csv_file",
        "rows_seen",
        "inserted",
        "duplicates AS ignored_duplicates",
        "rejected AS skipped",
        "inserted_ok",
        "linked AS inserted_linked",
    )


def daily_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the run posts, replay the day files and return the daily reconciliation summary."""
    store = Store.open(spark, data_dir).branch()
    _ingest_endpoint(store, RUN)
    return files.reconcile(store, store.read(CSV_LINES))


def ingest_register_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and ingest the register polls and return the inserted readings."""
    store = Store.open(spark, data_dir).branch()
    inserted = registers.ingest_polls(store, store.read(REGISTER_READS)).inserted
    return format_report(inserted, *_POLL_KEY, "new_gateway", *_VALUE_COLUMNS)


def ingest_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all five ingestion routes into the readings table and return counts by origin."""
    store = Store.open(spark, data_dir).branch()
    raw_tables = store.read_all(INGEST_POSTS, CSV_LINES, REGISTER_READS)
    return format_report(all_routes.ingest_all_routes(store, *raw_tables))


def discover_gateways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a gateway for every new (host, port) pair in the incoming readings."""
    store = Store.open(spark, data_dir).branch()
    return gateways.discover(store, *store.read_all(INGEST_POSTS, CSV_LINES))


def collector_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each collector run's post from its log and day files, and return per-run counts."""
    tables = Store.open(spark, data_dir).read_all(
        PROBE_LOG_LINES, CSV_LINES, COLLECTORS
    )
    return collector.write_run_posts(
        *tables, new_scratch_path(spark, "run-posts")
    ).counts


def collector_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each collector run's post and return the log excerpt included in it."""
    tables = Store.open(spark, data_dir).read_all(
        PROBE_LOG_LINES, CSV_LINES, COLLECTORS
    )
    return collector.write_run_posts(*tables, new_scratch_path(spark, "run-posts")).logs


def probe_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the register polls as day files and return their lines."""
    reads = Store.open(spark, data_dir).read(REGISTER_READS)
    return registers.export_polls(reads, new_scratch_path(spark, "day-files"))
