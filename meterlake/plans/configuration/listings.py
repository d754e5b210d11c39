"""Summaries, listings and mapping exports of the current configuration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, lit, translate

from meterlake.functions.amounts import coalesce_zero
from meterlake.functions.text import format_gateway_address
from meterlake.operators.ordering import add_global_row_number
from meterlake.plans.dimensions import (
    get_current_meters,
    row_count_subquery,
    display_serial,
)
from meterlake.sources.mappings import match_key
from meterlake.sources.poll_plan import get_planned_gateways
from meterlake.sources.text_files import export_csv
from meterlake.tables import ENDPOINT_KEY

UNASSIGNED = "unassigned"


def summarize_gateways(gateways: DataFrame, meters: DataFrame) -> DataFrame:
    """Return each gateway with its meter count and the total row counts of both tables."""
    counts = meters.groupBy("gateway_id").agg(count("*").alias("meters"))
    return gateways.join(counts, "gateway_id", "left").withColumns(
        {
            "meters": coalesce_zero("meters"),
            "total_gateways": row_count_subquery(gateways),
            "total_meters": row_count_subquery(meters),
        }
    )


def list_meters_by_address(gateways: DataFrame, meters: DataFrame) -> DataFrame:
    """Return all meters with a ``list_no`` row number ordered by gateway and unit, nulls last."""
    order = [asc_nulls_last("gateway_id"), asc_nulls_last("unit_id"), "meter_id"]
    return add_global_row_number(
        meters.join(gateways, "gateway_id", "left"), order, "list_no"
    ).select(
        "meter_id",
        "list_no",
        "gateway_id",
        format_gateway_address().alias("gateway"),
        "unit_id",
        display_serial().alias("serial"),
        "slot_code",
        "description",
        "phase",
        "status",
        "multiplier",
        "owner_name",
        "parking_slot",
        (col("is_active") != 0).alias("is_active"),
    )


def export_match_keys(
    gateways: DataFrame, meters: DataFrame, collectors: DataFrame, folder: str
) -> DataFrame:
    """Export the latest meter per address to a new folder, in slot billing's mapping format.

    Fees and excess costs are split per site, so the output is partitioned by collector. A gateway
    with multiple collectors is assigned to the first by name, and one with none to `UNASSIGNED`.
    """
    detail_columns = ["slot_code", "description", "status"]
    sites = (
        get_planned_gateways(collectors)
        .groupBy(*ENDPOINT_KEY)
        .agg(F.min("collector").alias("site"))
    )
    collector = coalesce("site", lit(UNASSIGNED)).alias("collector")
    mappings = (
        get_current_meters(
            meters.withColumn("id", col("meter_id")), "id", *detail_columns
        )
        .join(gateways.join(sites, ENDPOINT_KEY, "left"), "gateway_id")
        .select("id", match_key().alias("match_key"), *detail_columns, collector)
    )
    # Replace line breaks, since mapping files hold one record per line.
    lines = mappings.withColumns(
        {name: translate(name, "\r\n", "  ") for name in detail_columns}
    )
    export_csv(lines.hint("rebalance", "collector"), folder, by_collector=True)
    return mappings
