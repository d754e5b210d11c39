"""Replay history through each streaming job in a store branch, leaving the source unchanged."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.amounts import format_report
from meterlake.plans.ingest.posted import POST_RECEIPTS
from meterlake.sources.store import Store
from meterlake.streaming import arrivals, collectors, ingest, power, running_bills
from meterlake.streaming.runner import StreamJob, replay


def _run_to_completion(spark: SparkSession, data_dir: str, job: StreamJob) -> Store:
    store = Store.open(spark, data_dir).branch()
    replay(job, store, store.read(job.source))
    return store


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest the daily CSV files and return the inserted readings."""
    inserted = _run_to_completion(spark, data_dir, ingest.DAY_FILE_INGEST).read(
        ingest.INSERTED_LINES
    )
    return format_report(inserted.drop("reading_id"))


def stream_run_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest run and bulk posts and return the row counts for each parseable post."""
    receipts = _run_to_completion(spark, data_dir, ingest.POST_INGEST).read(
        POST_RECEIPTS
    )
    return receipts.filter("readable").select(
        "post_id",
        "endpoint",
        "rows_seen",
        "inserted",
        "duplicates",
        "rejected",
        "linked",
    )


def stream_fleet_power_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute fleet power and the number of charging meters per 15-minute bucket."""
    return format_report(
        _run_to_completion(spark, data_dir, power.FLEET_POWER).read(power.POWER_BUCKETS)
    )


def stream_counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute daily energy per address from counter readings."""
    return format_report(
        _run_to_completion(spark, data_dir, arrivals.LIVE_ENERGY).read(
            arrivals.DAILY_ENERGY
        )
    )


def stream_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record late readings in a separate table and return the days that need recomputing."""
    late_readings = _run_to_completion(spark, data_dir, arrivals.LATE_ARRIVALS).read(
        arrivals.LATE_READINGS
    )
    return arrivals.find_days_to_recompute(late_readings)


def stream_collector_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the gateway status for every site."""
    store = Store.open(spark, data_dir).branch()
    job = collectors.COLLECTOR_STATUS
    collectors.refresh_status(store)
    replay(job, store, store.read(job.source))
    return store.read(collectors.GATEWAY_STATES)


def stream_month_to_date_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute month-to-date energy and cost for each active meter."""
    store = _run_to_completion(spark, data_dir, running_bills.MONTH_TO_DATE)
    return format_report(running_bills.get_current_bills(store))
