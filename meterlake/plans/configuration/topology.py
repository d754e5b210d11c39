"""Register each site's gateways, and reseed the meters as a full grid of gateways and units."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, sequence

from meterlake.operators.ordering import add_global_row_number
from meterlake.plans.dimensions import ACTIVE_STATUS
from meterlake.plans.identifiers import reserve_ids, get_next_id
from meterlake.plans.ingest.gateways import register_gateways
from meterlake.sources.mappings import get_latest_by_address
from meterlake.sources.poll_plan import UNITS_PER_GATEWAY, get_planned_gateways
from meterlake.sources.store import Store
from meterlake.tables import (
    ADDRESS_KEY,
    COLLECTORS,
    ENDPOINT_KEY,
    GATEWAYS,
    METERS,
    MULTIPLIER_TYPE,
    READINGS,
)

UNUSED_STATUS = "Desactivado"

_DETAIL_COLUMNS = ["slot_code", "description", "phase"]
_UNSEEDED_COLUMNS = ["device_id", "device_uid", "owner_name", "parking_slot"]


def register_collectors(store: Store, collectors: DataFrame) -> DataFrame:
    """Upsert collectors, register the gateways that they poll, and return those gateways."""
    invalid_names = (
        collectors.groupBy("collector").count().filter("count > 1 OR collector IS NULL")
    )
    if example := invalid_names.first():
        raise ValueError(
            f"every collector needs a name of its own, unlike {example.collector!r}"
        )
    planned_gateways = get_planned_gateways(collectors)
    with store.transaction():
        store.upsert(COLLECTORS, collectors, ["collector"])
        register_gateways(
            store,
            planned_gateways,
            ["collector", *ENDPOINT_KEY],
            get_next_id(store, "gateway_id"),
        )
    return planned_gateways.join(store.read(GATEWAYS), ENDPOINT_KEY)


def build_meter_grid(gateways: DataFrame, mapping_lines: DataFrame) -> DataFrame:
    """Build one row per gateway and unit, with `UNUSED_STATUS` unless a topology line maps it."""
    units = explode(sequence(lit(1), lit(UNITS_PER_GATEWAY))).alias("unit_id")
    mapped_units = (
        get_latest_by_address(mapping_lines, "topology", *_DETAIL_COLUMNS, "status")
        .join(gateways.select("gateway_id", *ENDPOINT_KEY), ENDPOINT_KEY)
        .fillna({"status": ACTIVE_STATUS})
    )
    return (
        gateways.select("gateway_id", units)
        .join(mapped_units, ADDRESS_KEY, "full")
        .select(
            *ADDRESS_KEY,
            *_DETAIL_COLUMNS,
            coalesce("status", lit(UNUSED_STATUS)).alias("status"),
            lit(1).cast(MULTIPLIER_TYPE).alias("multiplier"),
            lit(1).alias("is_active"),
            col("status").isNotNull().alias("mapped"),
        )
    )


def reseed(
    store: Store,
    mapping_lines: DataFrame,
    gateways: DataFrame,
    clear_readings: bool = False,
) -> DataFrame:
    """Replace all meters with the output of `build_meter_grid` for the given gateways.

    Meter ids are never reused, so any retained readings must be relinked afterwards.
    """
    with store.transaction():
        first_id = get_next_id(store, "meter_id")
        reserve_ids(store, "meter_id", first_id - 1)
        grid = add_global_row_number(
            build_meter_grid(gateways, mapping_lines), ADDRESS_KEY, "meter_id", first_id
        )
        store.replace(
            METERS, grid.withColumns(dict.fromkeys(_UNSEEDED_COLUMNS, lit(None)))
        )
        if clear_readings:
            store.replace(READINGS, READINGS.empty(store.spark))
    return grid
