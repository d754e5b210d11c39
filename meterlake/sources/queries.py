"""Reports that show how the source readers parse the raw inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterlake.functions.amounts import format_report
from meterlake.sources import (
    bootstrap_csv,
    daily_csv,
    mappings,
    poll_plan,
    posts,
    probe_log,
    register_reads,
)
from meterlake.sources.store import Store
from meterlake.tables import (
    COLLECTORS,
    CSV_LINES,
    INGEST_POSTS,
    MAPPING_LINES,
    MEASURES,
    PROBE_LOG_LINES,
    REGISTER_READS,
)

_READING_COLUMNS = [
    "ts_utc",
    "gateway",
    "unit_id",
    "device_uid",
    *MEASURES,
    "ok",
    "error",
    "reject_reason",
]


def scan_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every data line of the daily CSV files, including its layout and reject reason."""
    rows = daily_csv.parse_daily_rows(Store.open(spark, data_dir).read(CSV_LINES))
    return format_report(rows, "line_id", "collector", "layout", *_READING_COLUMNS)


def scan_bootstrap_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every bootstrap CSV data line using its file's header, including its reject reason."""
    rows = bootstrap_csv.parse_bootstrap_rows(
        Store.open(spark, data_dir).read(CSV_LINES)
    )
    poll_key = ["ts_utc", "host", "port", "unit_id"]
    return format_report(
        rows, "line_id", "file_name", *poll_key, *MEASURES, "ok", "reject_reason"
    )


def csv_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each daily file for schema drift, rejected rows and duplicate keys before import."""
    return daily_csv.profile_files(Store.open(spark, data_dir).read(CSV_LINES))


def scan_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all mapping files into a common schema and flag the usable rows."""
    return format_report(
        mappings.parse_mapping_rows(Store.open(spark, data_dir).read(MAPPING_LINES))
    )


def parse_probe_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the collectors' log lines into typed events."""
    return probe_log.parse_log_events(
        Store.open(spark, data_dir).read(PROBE_LOG_LINES)
    ).drop("file_name")


def explode_run_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode run posts into typed readings with their reject reasons."""
    run_posts = (
        Store.open(spark, data_dir)
        .read(INGEST_POSTS)
        .filter(col("endpoint") == posts.RUN)
    )
    return format_report(
        posts.parse_run_rows(posts.parse_post_documents(run_posts)),
        "post_id",
        "item_no",
        *_READING_COLUMNS
    )


def explode_bulk_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode bulk-day posts into typed rows with their reject reasons."""
    ingest_posts = Store.open(spark, data_dir).read(INGEST_POSTS)
    rows = posts.parse_bulk_rows(
        posts.parse_post_documents(
            ingest_posts.filter(col("endpoint") == posts.BULK_DAY)
        )
    )
    return format_report(rows.drop("host", "port"))


def expand_poll_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every address that a collector is configured to poll."""
    return poll_plan.get_planned_addresses(Store.open(spark, data_dir).read(COLLECTORS))


def decode_registers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode register reads into engineering values, excluding serial number reads."""
    reads = register_reads.decode_reads(
        Store.open(spark, data_dir).read(REGISTER_READS)
    )
    measures = reads.filter(col("field_name") != register_reads.SERIAL_FIELD)
    return measures.select("read_id", "field_name", "word_type", "decoded_value")
