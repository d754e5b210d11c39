"""Configuration jobs. Changes are written to a store branch, leaving the source tables unchanged."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.amounts import format_report
from meterlake.plans.configuration import listings, requests, stays, templates, topology
from meterlake.session import new_scratch_path
from meterlake.sources.store import Store
from meterlake.tables import ADMIN_REQUESTS, COLLECTORS, GATEWAYS, MAPPING_LINES, METERS


def seed_topology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reseed the meters as a full grid per gateway, overlaid with the topology files."""
    store = Store.open(spark, data_dir).branch()
    grid = topology.reseed(store, *store.read_all(MAPPING_LINES, GATEWAYS))
    return format_report(grid.drop("meter_id"))


def import_meter_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the configuration templates into the meters and return the upserted meters."""
    store = Store.open(spark, data_dir).branch()
    return format_report(templates.import_templates(store, store.read(MAPPING_LINES)))


def apply_meter_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the log of partial meter edits and return every meter."""
    store = Store.open(spark, data_dir).branch()
    edited = requests.edit_meters(store, store.read(ADMIN_REQUESTS))
    return format_report(edited.drop("device_id", "device_uid"))


def upsert_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the requested price lists and return the pricing for all months."""
    store = Store.open(spark, data_dir).branch()
    return format_report(
        requests.save_prices(store, store.read(ADMIN_REQUESTS)).drop("pricing_id")
    )


def config_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meter count per gateway, with overall totals."""
    return listings.summarize_gateways(
        *Store.open(spark, data_dir).read_all(GATEWAYS, METERS)
    )


def meter_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every meter's settings, numbered by gateway and unit."""
    tables = Store.open(spark, data_dir).read_all(GATEWAYS, METERS)
    return format_report(listings.list_meters_by_address(*tables))


def export_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored meters as match-key mapping files, and return their rows."""
    tables = Store.open(spark, data_dir).read_all(GATEWAYS, METERS, COLLECTORS)
    return listings.export_match_keys(*tables, new_scratch_path(spark, "match-keys"))


def meter_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's address history and backfill missing addresses from the latest stay."""
    return stays.fill_missing_addresses(Store.open(spark, data_dir).branch())
