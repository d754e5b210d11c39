"""Jobs that update a store, export from it or read files, each returning a report.

``folder`` and ``mappings`` are directories of text files. ``raw`` is a directory of raw Parquet
tables, such as ``ingest_posts.parquet``. ``into`` is the output path of an export.
"""

import json
import re
from collections.abc import Mapping
from datetime import date, datetime, time
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterlake import catalog, tables
from meterlake.functions.clock import first_of_month
from meterlake.plans.billing import (
    corrections,
    documents,
    invoices,
    month_end,
    records,
    slots,
)
from meterlake.plans.billing.counter_ends import read_billing_readings
from meterlake.plans.configuration import listings, requests, stays, templates, topology
from meterlake.plans.dashboards import browse
from meterlake.plans.dashboards.from_files import (
    compute_stacked_hours,
    compute_stacked_hours_from_rows,
)
from meterlake.plans.dimensions import active_meters
from meterlake.plans.ingest import all_routes, collector, files, posted, registers
from meterlake.plans.insights import forecast, phases, profiles
from meterlake.plans.maintenance import day_cache, readings, upgrade
from meterlake.plans.operations.logs import get_log_tails_by_name
from meterlake.plans.quality import panel
from meterlake.sources.daily_csv import FILE_KEY, profile_files
from meterlake.sources.probe_log import parse_log_events
from meterlake.sources.store import Store
from meterlake.sources.text_files import CSV_OPTIONS, read_day_files, read_lines
from meterlake.streaming import runner


def _get_by_name[T](name: str, registry: Mapping[str, T]) -> T:
    if name not in registry:
        raise ValueError(f"{name} is none of {', '.join(registry)}")
    return registry[name]


def _parse_amounts(assignments: list[str]) -> dict[str, Decimal]:
    """Parse prices and fees from assignments such as ``p1_price=0.21``."""
    amounts = {}
    for text in assignments:
        name, _, value = text.partition("=")
        if name not in tables.PRICES | tables.FEES or not re.fullmatch(
            r"-?\d+(\.\d+)?", value
        ):
            raise ValueError(
                f"expected a price or fee such as p1_price=0.21, got {text}"
            )
        amounts[name] = Decimal(value)
    return amounts


def init(spark: SparkSession, root: str, seed: str | None = None) -> None:
    """Create a store, either empty or backed by a read-only seed directory of Parquet tables."""
    Store.create(spark, root, seed)


def show(store: Store, table: str) -> DataFrame:
    """Read one of the store's tables, such as invoices or rejected_rows."""
    return store.read(_get_by_name(table, catalog.TABLES))


def show_gateway(store: Store, gateway_id: int) -> DataFrame:
    """List a gateway's meters by unit id."""
    config_dfs = store.read_all(tables.GATEWAYS, tables.METERS)
    filtered_dfs = (df.filter(col("gateway_id") == gateway_id) for df in config_dfs)
    return listings.list_meters_by_address(*filtered_dfs)


def show_prices(store: Store, year: int, month: int) -> DataFrame:
    """Show a month's saved prices and fees, or zeros if it has none."""
    return invoices.get_month_pricing(
        store.read(tables.INVOICE_PRICING), first_of_month(year, month)
    )


def show_invoice(
    store: Store, meter_id: int, year: int, month: int, overrides: str = "{}"
) -> DataFrame:
    """Show a full invoice; a JSON object of prices and fees overrides the saved ones."""
    return records.get_invoice_record(store, meter_id, year, month, overrides)


def show_log(
    store: Store, collector_name: str, name: str, lines: int = 400
) -> DataFrame:
    """Show the tail of a log from its file, falling back to its latest run."""
    log_dfs = store.read_all(tables.PROBE_LOG_LINES, tables.EXEC_LOGS)
    collector_log_dfs = (
        df.filter(col("collector") == collector_name) for df in log_dfs
    )
    return get_log_tails_by_name(*collector_log_dfs, name, lines).orderBy("tail_no")


def show_bar(
    store: Store, slot: str, hour: datetime, after: str | None = None
) -> DataFrame:
    """Page through a chart bar's readings; --after takes time,gateway_id,unit_id,reading_id."""
    return browse.read_bar_page(store, slot, hour, browse.parse_cursor(after))


def show_page(store: Store, after: str | None = None) -> DataFrame:
    """Page through the valid readings; --after takes time,gateway_id,unit_id,reading_id."""
    return browse.read_page(store, browse.parse_cursor(after))


def import_days(store: Store, folder: str) -> DataFrame:
    """Import the daily files in a directory."""
    return files.import_day_folder(store, folder)


def follow_days(store: Store, folder: str) -> DataFrame:
    """Incrementally import the lines appended to a directory's daily files since the last run."""
    return files.import_day_folder_incrementally(store, folder)


def import_history(store: Store, folder: str) -> DataFrame:
    """Backfill from the history files in a directory, if it exists."""
    return files.import_history_folder(store, folder)


def profile_days(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the daily files in a directory without importing them."""
    return profile_files(read_day_files(spark, folder))


def reconcile(store: Store, folder: str, days: list[date] | None = None) -> DataFrame:
    """Replay daily files to recover missing readings for the given UTC days (default: all)."""
    return files.reconcile(store, read_day_files(store.spark, folder), days)


def ingest_posts(store: Store, raw: Store) -> DataFrame:
    """Ingest the run and bulk posts that have not been acknowledged yet."""
    return posted.ingest_posts(store, raw.read(tables.INGEST_POSTS)).receipts


def ingest_registers(store: Store, raw: Store) -> DataFrame:
    """Decode register reads into readings."""
    return registers.ingest_polls(store, raw.read(tables.REGISTER_READS)).counts()


def ingest_all(store: Store, raw: Store) -> DataFrame:
    """Run all five ingestion routes in order of precedence."""
    input_dfs = raw.read_all(
        tables.INGEST_POSTS, tables.CSV_LINES, tables.REGISTER_READS
    )
    return all_routes.ingest_all_routes(store, *input_dfs)


def export_polls(raw: Store, into: str) -> DataFrame:
    """Append register polls to daily files."""
    return registers.export_polls(raw.read(tables.REGISTER_READS), into)


def parse_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the collector log files in a directory."""
    return parse_log_events(read_lines(spark, folder))


def build_posts(store: Store, logs: str, folder: str, into: str) -> DataFrame:
    """Write the post for each collector run from its log files and daily files."""
    log_lines = read_lines(store.spark, logs)
    csv_lines = read_day_files(store.spark, folder)
    collectors = store.read(tables.COLLECTORS)
    return collector.write_run_posts(log_lines, csv_lines, collectors, into).counts


def import_collectors(store: Store, file: str) -> DataFrame:
    """Import collectors from a CSV file with a header, and register the gateways they poll."""
    schema = tables.COLLECTORS.schema
    reader = store.spark.read.options(
        **CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
    )
    return topology.register_collectors(store, reader.csv(file, schema))


def reseed(store: Store, mappings: str, clear_readings: bool = False) -> DataFrame:
    """Replace the meters with a unit grid for the stored gateways, overlaid with topology files."""
    lines = read_lines(store.spark, mappings)
    return topology.reseed(store, lines, store.read(tables.GATEWAYS), clear_readings)


def import_templates(store: Store, mappings: str) -> DataFrame:
    """Merge configuration templates into the meters table."""
    return templates.import_templates(store, read_lines(store.spark, mappings))


def export_mapping(store: Store, into: str) -> DataFrame:
    """Export the meters as match-key mapping files, with one directory per collector."""
    config_dfs = store.read_all(tables.GATEWAYS, tables.METERS, tables.COLLECTORS)
    return listings.export_match_keys(*config_dfs, into)


def complete_addresses(store: Store) -> DataFrame:
    """Assign meters registered by serial number the address at which they last responded."""
    return stays.fill_missing_addresses(store)


def edit_meters(store: Store, raw: Store) -> DataFrame:
    """Apply the operators' meter edits."""
    return requests.edit_meters(store, raw.read(tables.ADMIN_REQUESTS))


def save_prices(store: Store, raw: Store) -> DataFrame:
    """Save the operators' price lists."""
    return requests.save_prices(store, raw.read(tables.ADMIN_REQUESTS))


def set_meter(store: Store, meter_id: int, changes: str) -> DataFrame:
    """Update one meter with the fields given in a JSON object."""
    request = requests.create_request(store.spark, "edit_meter", changes, meter_id)
    meters = requests.edit_meters(store, request)
    if rejection_reason := requests.get_rejection_reason(store, request):
        raise ValueError(f"the edit was refused: {rejection_reason}")
    return meters.filter(col("meter_id") == meter_id)


def set_prices(store: Store, year: int, month: int, prices: list[str]) -> DataFrame:
    """Save a month's prices and fees, such as p1_price=0.21; omitted values are set to 0."""
    body = json.dumps(_parse_amounts(prices), default=float)
    request = requests.create_request(
        store.spark, "save_pricing", body, year=year, month=month
    )
    monthly_pricing = requests.save_prices(store, request)
    if rejection_reason := requests.get_rejection_reason(store, request):
        raise ValueError(f"the prices were refused: {rejection_reason}")
    return monthly_pricing


def validate(store: Store, start: datetime, end: datetime) -> DataFrame:
    """Run the pre-billing data quality checks and store their findings."""
    return panel.validate(store, start, end)


def bill(store: Store, year: int | None = None, month: int | None = None) -> DataFrame:
    """Write the invoices for the given month (default: all months)."""
    return invoices.bill(store, year, month)


def rebill(store: Store, folder: str) -> DataFrame:
    """Backfill from history files and correct the affected invoices."""
    return corrections.backfill_and_rebill(
        store, read_lines(store.spark, folder, "bootstrap")
    )


def print_invoices(
    store: Store,
    into: str,
    year: int,
    month: int,
    meter_ids: list[int] | None = None,
    prices: list[str] | None = None,
) -> DataFrame:
    """Write a month's HTML invoices; prices such as p1_price=0.21 override the saved ones."""
    first_day = first_of_month(year, month)
    overrides = _parse_amounts(prices or [])
    pricing = invoices.get_month_pricing(
        store.read(tables.INVOICE_PRICING), first_day, overrides
    )
    polls, meters = read_billing_readings(store, first_day), store.read(tables.METERS)
    if meter_ids:
        polls, meters = (
            df.filter(col("meter_id").isin(meter_ids)) for df in (polls, meters)
        )
        billable_ids = {
            row.meter_id for row in active_meters(meters).select("meter_id").collect()
        }
        if invalid_ids := sorted(set(meter_ids) - billable_ids):
            raise ValueError(f"unknown or inactive meters: {invalid_ids}")
    return documents.print_invoices(polls, meters, pricing, into, first_day).drop(
        "html"
    )


def export_invoices(
    store: Store, into: str, year: int | None = None, month: int | None = None
) -> DataFrame:
    """Export each invoice as a JSON document, grouped by month."""
    return records.export_invoice_records(store, into, year, month)


def close_month(
    store: Store,
    mappings: str,
    folder: str,
    into: str,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Import daily files, bill and validate every slot, and export the invoices as CSV."""
    lines = read_lines(store.spark, mappings), read_day_files(store.spark, folder)
    return month_end.close_month(store, *lines, into, year, month)


def export_consumption(
    store: Store,
    mappings: str,
    into: str,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Export each address's monthly consumption as CSV."""
    return slots.export_consumption(
        store, read_lines(store.spark, mappings), into, year, month
    )


def export_slot_invoices(
    store: Store,
    mappings: str,
    into: str,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Export each parking slot's monthly invoice as CSV."""
    return slots.export_slot_invoices(
        store, read_lines(store.spark, mappings), into, year, month
    )


def chart_files(spark: SparkSession, folder: str, mappings: str) -> DataFrame:
    """Build the stacked hourly dashboard directly from daily files and mapping files."""
    return compute_stacked_hours(
        read_day_files(spark, folder), read_lines(spark, mappings)
    )


def load_period(
    store: Store, folder: str, first_day: date, last_day: date
) -> DataFrame:
    """Cache the daily files for a date range, skipping days that are already loaded."""
    return day_cache.load_folder(store, folder, first_day, last_day)


def refresh_cache(
    store: Store, folder: str, first_day: date = date.min, last_day: date = date.max
) -> DataFrame:
    """Cache a directory's daily files, reloading the days whose files have changed."""
    return day_cache.refresh(store, folder, first_day, last_day)


def clear_cache(store: Store) -> None:
    """Clear the daily file cache."""
    day_cache.clear(store)


def chart_period(
    store: Store, folder: str, mappings: str, first_day: date, last_day: date
) -> DataFrame:
    """Build the stacked hourly dashboard for a date range, loading only uncached days."""
    day_cache.load_folder(store, folder, first_day, last_day)
    df = day_cache.cached_rows(store, first_day, last_day)
    return compute_stacked_hours_from_rows(
        df, [*FILE_KEY, "line_no"], read_lines(store.spark, mappings)
    )


def forecast_load(store: Store, first_day: date, days: int = 7) -> DataFrame:
    """Fit and save the load model on hourly data before a date, then forecast from that date."""
    forecast.backtest(
        store, store.read(tables.READINGS), datetime.combine(first_day, time.min)
    )
    return forecast.outlook(store.read(forecast.LOAD_MODEL), first_day, days)


def cluster_meters(store: Store) -> DataFrame:
    """Cluster the meters by their charging hours, and save each cluster's mean profile."""
    return profiles.cluster_meters(store, store.read(tables.READINGS))


def check_phases(store: Store) -> DataFrame:
    """Predict which meters share a phase, and save the accuracy on the labelled pairs."""
    return phases.evaluate_phase_model(
        store, *store.read_all(tables.READINGS, tables.METERS)
    )


def relink(store: Store) -> DataFrame:
    """Link readings to meters that were mapped after the readings were ingested."""
    return readings.relink(store)


def publish(store: Store, days: list[date] | None = None) -> DataFrame:
    """Rewrite the readings for the given UTC days (default: all) as one partition per day."""
    return readings.publish_by_day(store, days)


def compact(store: Store) -> None:
    """Compact small files in all tables, and print the directories that are no longer used."""
    for table in catalog.TABLES.values():
        store.compact(table)
    for folder in store.unused_folders():
        print(folder)


def upgrade_readings(store: Store, folders: list[str]) -> DataFrame:
    """Migrate Parquet directories of readings with legacy schemas into the store."""
    return readings.build_manifest(upgrade.upgrade_readings(store, folders))


def stream(
    store: Store,
    job: str,
    landing: str,
    drain: bool = False,
    text: bool = False,
    feed: list[str] | None = None,
) -> None:
    """Run a streaming job on a Parquet or text directory, every 15 minutes or until drained."""
    stream_job = _get_by_name(job, catalog.STREAM_JOBS)
    if feed:
        stream_job = stream_job.feeding(
            *(_get_by_name(name, catalog.STREAM_JOBS) for name in feed)
        )
    runner.start(stream_job, store, landing, drain, text).awaitTermination()
