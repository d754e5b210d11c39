"""Dashboard queries over a directory of tables. Time ranges are in UTC."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.amounts import format_report
from meterlake.plans.dashboards import browse, energy, from_files, hourly, power
from meterlake.sources.store import Store
from meterlake.tables import CSV_LINES, GATEWAYS, MAPPING_LINES, METERS, READINGS

ENERGY_START = datetime(2025, 9, 1)
ENERGY_END = datetime(2026, 4, 7)
DASHBOARD_START = datetime(2026, 2, 23)
DASHBOARD_END = datetime(2026, 4, 8)


def energy_query(
    spark: SparkSession,
    data_dir: str,
    start: datetime = ENERGY_START,
    end: datetime = ENERGY_END,
    granularity: str = "15min",
    only_active: bool = True,
) -> DataFrame:
    """Return energy per time bucket and labelled series."""
    store = Store.open(spark, data_dir)
    tables = store.read_between(READINGS, start, end), store.read(METERS)
    return format_report(
        energy.compute_energy_by_bucket(*tables, start, end, granularity, only_active)
    )


def energy_matrix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history as a dense day-by-series energy matrix, including inactive meters."""
    tables = Store.open(spark, data_dir).read_all(READINGS, METERS)
    daily_energy = energy.compute_energy_by_bucket(
        *tables, granularity="day", only_active=False
    )
    return format_report(energy.build_dense_matrix(daily_energy))


def dashboard_hourly(
    spark: SparkSession,
    data_dir: str,
    start: datetime = DASHBOARD_START,
    end: datetime = DASHBOARD_END,
) -> DataFrame:
    """Return energy per slot for every hour in a time range, with slots ranked by consumption."""
    store = Store.open(spark, data_dir)
    readings = store.read_between(READINGS, start, end)
    return format_report(
        hourly.build_hourly_chart(readings, store.read(METERS), start, end)
    )


def dashboard_kpis(
    spark: SparkSession,
    data_dir: str,
    start: datetime = DASHBOARD_START,
    end: datetime = DASHBOARD_END,
) -> DataFrame:
    """Return the dashboard KPIs for a time range."""
    store = Store.open(spark, data_dir)
    tables = store.read_between(READINGS, start, end), *store.read_all(METERS, GATEWAYS)
    return format_report(hourly.compute_headline_metrics(*tables, start, end))


def hourly_counter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last counter values per mapped address and hour."""
    return format_report(
        hourly.compute_counter_bounds(
            *Store.open(spark, data_dir).read_all(READINGS, METERS)
        )
    )


def slot_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all slots by their dashboard energy over the full history."""
    return format_report(
        hourly.rank_slots(*Store.open(spark, data_dir).read_all(READINGS, METERS))
    )


def drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings in each slot's peak consumption hour."""
    tables = Store.open(spark, data_dir).read_all(READINGS, METERS)
    return format_report(
        hourly.get_readings_for_bars(*tables, hourly.get_highest_bars(*tables))
    )


def browse_chart_bars(
    spark: SparkSession, data_dir: str, page_size: int = 1000
) -> DataFrame:
    """Paginate the readings for each bar of the hourly chart."""
    tables = Store.open(spark, data_dir).read_all(READINGS, METERS)
    return format_report(browse.paginate_bar_readings(*tables, page_size))


def fleet_power_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total power and the number of charging meters per quarter-hour."""
    return format_report(
        power.fleet_power(*Store.open(spark, data_dir).read_all(READINGS, METERS))
    )


def file_dashboard_stacked_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly energy stacked by parking slot, using only day files and mappings."""
    tables = Store.open(spark, data_dir).read_all(CSV_LINES, MAPPING_LINES)
    return format_report(from_files.compute_stacked_hours(*tables))


def readings_latest(spark: SparkSession, data_dir: str, limit: int = 200) -> DataFrame:
    """Return the latest readings with their meter details."""
    store = Store.open(spark, data_dir)
    readings = browse.read_latest_days(store, limit)
    return format_report(
        browse.get_latest_readings(readings, store.read(METERS), limit)
    )


def readings_pages(
    spark: SparkSession, data_dir: str, page_size: int = 1000
) -> DataFrame:
    """Paginate all successful readings in a deterministic order."""
    return format_report(
        browse.paginate_readings(Store.open(spark, data_dir).read(READINGS), page_size)
    )
