"""Maintenance jobs that run on a branch of the store, leaving the data directory unchanged."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterlake.functions.amounts import format_report
from meterlake.plans.maintenance import day_cache, readings
from meterlake.sources.store import Store
from meterlake.tables import CSV_LINES

LOAD_PERIODS = (
    (date(2026, 4, 6), date(2026, 4, 7)),
    (date(2026, 4, 5), date(2026, 4, 9)),
)


def publish_readings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings partitioned by UTC day and return the manifest of the output."""
    return format_report(readings.publish_by_day(Store.open(spark, data_dir).branch()))


def relink_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link stored readings to meters that were mapped after the readings were ingested."""
    return readings.relink(Store.open(spark, data_dir).branch())


def incremental_day_load(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[tuple[date, date]] = LOAD_PERIODS,
) -> DataFrame:
    """Load each period's daily files into the cache in order and return the combined reports."""
    store = Store.open(spark, data_dir).branch()
    csv_lines = store.read(CSV_LINES)
    reports = [
        day_cache.load_period(store, csv_lines, *period).select(
            lit(load_no).alias("load_no"), "*"
        )
        for load_no, period in enumerate(periods, start=1)
    ]
    return reduce(DataFrame.unionByName, reports)
