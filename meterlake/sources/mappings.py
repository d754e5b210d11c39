"""Parsing of the three mapping file layouts, which map addresses or serials to parking slots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    size,
    transform,
    when,
)

from meterlake.functions import text
from meterlake.operators.ordering import get_last_per_key
from meterlake.operators.parsing import with_parsed
from meterlake.sources.poll_plan import DEFAULT_PORT
from meterlake.tables import ENDPOINT_KEY, MULTIPLIER_TYPE

# The fields of each layout, in file order. A line's layout is inferred from its field count.
_TOPOLOGY_COLUMNS = (
    "host",
    "port",
    "unit_id",
    "slot_code",
    "description",
    "phase",
    "status",
)
_TEMPLATE_COLUMNS = (
    *_TOPOLOGY_COLUMNS,
    "multiplier",
    "owner_name",
    "parking_slot",
    "is_active",
    "device_uid",
)
_MATCH_KEY_COLUMNS = ("id", "match_key", "slot_code", "description", "status")
LAYOUTS = {
    "topology": _TOPOLOGY_COLUMNS,
    "template": _TEMPLATE_COLUMNS,
    "match_key": _MATCH_KEY_COLUMNS,
}

# Accepted values of is_active.
ACTIVE_VALUES = ("1", "true", "yes")
INACTIVE_VALUES = ("0", "false", "no", "inactive")

_MATCH_KEY_PATTERN = r"^([^:|]*):([^:|]*)\|([^:|]*)\z"


def _map_fields_by_layout(fields: Column) -> dict[str, Column]:
    """Return a line's ``layout`` and its fields as the map ``named`` (null for unknown layouts)."""
    matches = {layout: size(fields) == len(names) for layout, names in LAYOUTS.items()}
    names = coalesce(
        *(when(matches[layout], lit(list(LAYOUTS[layout]))) for layout in matches)
    )
    return {
        "layout": coalesce(
            *(when(matches[layout], layout) for layout in matches), lit("unknown")
        ),
        "named": map_from_arrays(names, transform(fields, text.non_empty)),
    }


def _parse_fields(named: Column) -> dict[str, Column]:
    def get_address_field(name: str, group: int) -> Column:
        match_key_part = text.non_blank(
            regexp_extract(named["match_key"], _MATCH_KEY_PATTERN, group)
        )
        return coalesce(named[name], match_key_part)

    default_port = when(col("layout") == "topology", str(DEFAULT_PORT))
    active_text = lower(named["is_active"])
    return {name: named[name] for name in _TEMPLATE_COLUMNS} | {
        "host": get_address_field("host", 1),
        "port": text.whole_number(coalesce(get_address_field("port", 2), default_port)),
        "unit_id": text.whole_number(get_address_field("unit_id", 3)),
        "multiplier": text.number(named["multiplier"], MULTIPLIER_TYPE),
        "is_active": when(active_text.isin(*ACTIVE_VALUES), 1).when(
            active_text.isin(*INACTIVE_VALUES), 0
        ),
    }


def parse_mapping_rows(lines: DataFrame) -> DataFrame:
    """Parse data lines of all layouts into one schema; ``valid`` rows have a serial or address."""
    is_valid = col("device_uid").isNotNull() | has_address()
    return (
        lines.filter((col("line_no") != 1) & text.has_content("line_text"))
        .transform(with_parsed, text.csv_fields("line_text"), _map_fields_by_layout)
        .transform(with_parsed, "named", _parse_fields)
        .select(
            "line_id",
            "collector",
            "layout",
            *_TEMPLATE_COLUMNS,
            is_valid.alias("valid")
        )
    )


def has_address() -> Column:
    """Return whether a mapping row has a non-null host, port and unit."""
    return (
        col("host").isNotNull() & col("port").isNotNull() & col("unit_id").isNotNull()
    )


def match_key() -> Column:
    """Build the ``host:port|unit`` key from the ``host``, ``port`` and ``unit_id`` columns."""
    return concat(
        text.format_gateway_address(), lit("|"), col("unit_id").cast("string")
    )


def get_latest_by_address(lines: DataFrame, layout: str, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest valid line in ``layout`` for each host, port and unit."""
    mappings = parse_mapping_rows(lines).filter(
        (col("layout") == layout) & has_address()
    )
    keys = [*ENDPOINT_KEY, "unit_id"]
    return get_last_per_key(
        mappings.select(*keys, "line_id", *columns), keys, ["line_id"]
    ).drop("line_id")
