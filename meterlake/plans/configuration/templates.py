"""Merge configuration templates into the meters, matching by serial if given, otherwise by address."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from meterlake.operators.joins import lookup
from meterlake.operators.ordering import get_last_per_key, add_global_row_number
from meterlake.plans import dimensions
from meterlake.plans.identifiers import get_next_id
from meterlake.plans.ingest.gateways import register_gateways
from meterlake.session import checkpoint_reliably
from meterlake.sources.daily_csv import FILE_KEY
from meterlake.sources.mappings import has_address, parse_mapping_rows
from meterlake.sources.store import Store
from meterlake.tables import (
    ADDRESS_KEY,
    ENDPOINT_KEY,
    GATEWAYS,
    MAPPING_LINES,
    METERS,
    Table,
)

REJECTED_TEMPLATE_LINES = Table("unusable_template_lines", MAPPING_LINES.schema)

# Fields that a template can set, with their defaults for new meters.
NEW_METER_DEFAULTS = {
    "slot_code": None,
    "description": None,
    "phase": None,
    "status": dimensions.ACTIVE_STATUS,
    "multiplier": 1,
    "owner_name": None,
    "parking_slot": None,
    "is_active": 1,
}

_UNIT_KEY = [*ENDPOINT_KEY, "unit_id"]


def _get_latest_line_per_meter(
    lines: DataFrame, meters: DataFrame, gateways: DataFrame
) -> DataFrame:
    """Return the latest line for each existing meter (``stored_meter_id``) and each new meter."""
    match_by_address = col("device_uid").isNull()
    keyed_lines = lines.withColumn("place", when(match_by_address, struct(*_UNIT_KEY)))
    ids_by_serial = dimensions.get_meter_ids_by_serial(meters).withColumnRenamed(
        "meter_id", "holder_id"
    )
    target_id = when(match_by_address, col("meter_id")).otherwise(col("holder_id"))
    resolved_lines = (
        get_last_per_key(keyed_lines, ["device_uid", "place"], ["line_id"])
        .join(dimensions.get_gateway_ids_by_endpoint(gateways), ENDPOINT_KEY, "left")
        .join(dimensions.get_meter_ids_by_address(meters), ADDRESS_KEY, "left")
        .transform(lookup, ids_by_serial, ["device_uid"], spread_by=["line_id"])
        .select(
            "line_id",
            target_id.alias("stored_meter_id"),
            "device_uid",
            *_UNIT_KEY,
            *NEW_METER_DEFAULTS,
        )
        .withColumn("new_line", when(col("stored_meter_id").isNull(), col("line_id")))
    )
    return get_last_per_key(
        resolved_lines, ["stored_meter_id", "new_line"], ["line_id"]
    )


def merge_template_lines(
    lines: DataFrame, meters: DataFrame, gateways: DataFrame
) -> DataFrame:
    """Merge each meter's latest line with its stored values or defaults, ignoring blank fields."""
    stored_meters = meters.join(gateways.drop("label"), "gateway_id", "left").select(
        col("meter_id").alias("stored_meter_id"),
        struct(*_UNIT_KEY, *NEW_METER_DEFAULTS).alias("stored"),
    )
    is_new = col("stored_meter_id").isNull()
    stored_values = col("stored")
    return (
        _get_latest_line_per_meter(lines, meters, gateways)
        .join(stored_meters, "stored_meter_id", "left")
        .select(
            "line_id",
            "stored_meter_id",
            "device_uid",
            *(
                when(has_address(), col(n)).otherwise(stored_values[n]).alias(n)
                for n in _UNIT_KEY
            ),
            *(
                coalesce(
                    name, when(is_new, default).otherwise(stored_values[name])
                ).alias(name)
                for name, default in NEW_METER_DEFAULTS.items()
            ),
        )
    )


def _to_meter_rows(store: Store, merged: DataFrame) -> DataFrame:
    is_new = col("stored_meter_id").isNull()
    inserts = add_global_row_number(
        merged.filter(is_new), ["line_id"], "meter_id", get_next_id(store, "meter_id")
    )
    updates = merged.filter(~is_new).withColumn("meter_id", col("stored_meter_id"))
    stored_ids = store.read(METERS).selectExpr(
        "meter_id",
        "device_id",
        "device_uid AS stored_uid",
        "gateway_id AS stored_gateway_id",
    )
    return (
        updates.unionByName(inserts)
        .join(
            dimensions.get_gateway_ids_by_endpoint(store.read(GATEWAYS)),
            ENDPOINT_KEY,
            "left",
        )
        .join(stored_ids, "meter_id", "left")
        .withColumn("device_uid", coalesce("device_uid", "stored_uid"))
        .withColumn("gateway_id", coalesce("gateway_id", "stored_gateway_id"))
    )


def import_templates(store: Store, mapping_lines: DataFrame) -> DataFrame:
    """Upsert meters from `merge_template_lines`, register new gateways and quarantine invalid lines."""
    lines = checkpoint_reliably(
        parse_mapping_rows(mapping_lines).filter(col("layout") == "template")
    )
    merged = checkpoint_reliably(
        merge_template_lines(lines.filter("valid"), *store.read_all(METERS, GATEWAYS))
    )
    invalid_lines = mapping_lines.join(
        lines.filter("NOT valid"), "line_id", "left_semi"
    )
    with store.transaction():
        first_id = get_next_id(store, "gateway_id")
        register_gateways(
            store, merged.dropna(subset=ENDPOINT_KEY), ["line_id"], first_id
        )
        store.upsert(METERS, _to_meter_rows(store, merged), ["meter_id"])
        store.append_missing(
            REJECTED_TEMPLATE_LINES, invalid_lines, [*FILE_KEY, "line_text"]
        )
    return merged
