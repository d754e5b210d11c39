"""Data quality checks on a directory of tables. All periods are in UTC."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.amounts import format_report
from meterlake.plans.quality import counters, gaps, mapping, panel
from meterlake.sources.poll_plan import DEFAULT_INTERVAL_SEC
from meterlake.sources.store import Store
from meterlake.tables import COLLECTORS, GATEWAYS, METERS, READINGS, REGISTER_READS

PERIOD_START = datetime(2026, 2, 23)
PERIOD_END = datetime(2026, 4, 7, 12)


def missing_intervals(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
    step_seconds: int = DEFAULT_INTERVAL_SEC,
) -> DataFrame:
    """Return the intervals without a successful reading for each mapped address."""
    store = Store.open(spark, data_dir)
    readings = store.read_between(READINGS, start, end)
    return gaps.find_polling_gaps(
        readings, store.read(METERS), start, end, step_seconds
    )


def silent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses in the poll plan that have never produced a successful reading."""
    return gaps.find_unresponsive_addresses(
        *Store.open(spark, data_dir).read_all(COLLECTORS, GATEWAYS, READINGS)
    )


def counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every counter decrease, with the values before and after."""
    return format_report(counters.resets(Store.open(spark, data_dir).read(READINGS)))


def inconsistent_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address and month whose counter span differs from the sum of its deltas."""
    return format_report(
        counters.inconsistent_months(Store.open(spark, data_dir).read(READINGS))
    )


def unmapped_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices that consume energy but are not mapped to a meter."""
    tables = Store.open(spark, data_dir).read_all(READINGS, METERS)
    return format_report(mapping.find_unmapped_consumers(*tables))


def unmapped_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmapped addresses that report a counter, ranked by descending reading count."""
    tables = Store.open(spark, data_dir).read_all(READINGS, METERS, GATEWAYS)
    return mapping.rank_unmapped_reporters(*tables)


def mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return meters that share an address, a serial or a slot code."""
    return mapping.find_mapping_conflicts(Store.open(spark, data_dir).read(METERS))


def decode_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode device serials and check that each was read at its configured address."""
    tables = Store.open(spark, data_dir).read_all(REGISTER_READS, METERS, GATEWAYS)
    return mapping.check_serials(*tables)


def validation_panel(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Run the four pre-billing checks in a branch and count their findings per address."""
    return panel.validate(Store.open(spark, data_dir).branch(), start, end)


def import_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the gateways, readings and successful readings in the store."""
    return panel.get_store_counts(
        *Store.open(spark, data_dir).read_all(GATEWAYS, READINGS)
    )
