"""Jobs that rewrite daily partitions of the readings table."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if

from meterlake.functions import clock
from meterlake.operators.joins import lookup
from meterlake.plans.dimensions import is_successful_poll, get_meter_ids_by_address
from meterlake.session import checkpoint_reliably
from meterlake.sources.store import Store, collect_partitions
from meterlake.tables import ADDRESS_KEY, METERS, READINGS


def build_manifest(readings: DataFrame) -> DataFrame:
    """Compute control totals per UTC day for validating a copy of the readings."""
    return readings.groupBy(clock.utc_day().alias("utc_day")).agg(
        count("*").alias("readings"),
        count_if(is_successful_poll()).alias("readings_ok"),
        count_distinct("gateway_id").alias("gateways"),
        F.min("ts_utc").alias("first_ts"),
        F.max("ts_utc").alias("last_ts"),
        F.max("reading_id").alias("last_reading_id"),
        F.sum("kwh_import").alias("counter_sum"),
    )


def publish_by_day(store: Store, days: Collection[date] | None = None) -> DataFrame:
    """Rewrite the given UTC days (default: all) as one partition each and return their manifest.

    This migrates seed data to the store's layout and compacts the small files left by frequent
    ingestion. The manifest is built by reading the written data back.
    """
    store.replace(READINGS, store.read(READINGS, days), days)
    return build_manifest(store.read(READINGS, days))


def find_new_meter_links(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Find readings with a null or orphaned meter ID whose address now maps to a meter."""
    unlinked = lookup(readings, meters.select("meter_id"), ["meter_id"], "left_anti")
    meters_by_address = get_meter_ids_by_address(meters).withColumnRenamed(
        "meter_id", "new_meter_id"
    )
    return lookup(unlinked, meters_by_address, ADDRESS_KEY, "inner").select(
        "reading_id",
        "ts_utc",
        *ADDRESS_KEY,
        col("meter_id").alias("old_meter_id"),
        "new_meter_id",
    )


def relink(store: Store) -> DataFrame:
    """Apply and return the links from `find_new_meter_links`, rewriting only the affected days."""
    links = checkpoint_reliably(find_new_meter_links(*store.read_all(READINGS, METERS)))
    if affected_days := collect_partitions(READINGS, links):
        relinked = (
            store.read(READINGS, affected_days)
            .join(links.select("reading_id", "new_meter_id"), "reading_id", "left")
            .withColumn("meter_id", coalesce("new_meter_id", "meter_id"))
        )
        store.replace(READINGS, relinked, affected_days)
    return links
