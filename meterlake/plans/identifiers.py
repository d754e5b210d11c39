"""Allocate ids that are not in use in any table.

Readings still reference the ids of deleted gateways and meters. Reusing one would link old
readings to an unrelated device, so new ids start above those as well.
"""

from pyspark.sql import functions as F

from meterlake.sources.store import Store
from meterlake.tables import GATEWAYS, METERS, READINGS, Table

_MAX_IDS_STATE_KEY = "highest_ids_in_readings"
# Maps each id column of the readings table to the other tables that contain it.
_ID_COLUMNS = {
    "reading_id": (),
    "gateway_id": (GATEWAYS, METERS),
    "meter_id": (METERS,),
}


def _get_max_ids_in_readings(store: Store) -> dict[str, int]:
    """Return the id high-water marks, scanning the readings only if the store has none cached."""
    if store.mark(_MAX_IDS_STATE_KEY) is None:
        max_ids = store.read(READINGS).agg(*map(F.max, _ID_COLUMNS)).first()
        store.set_mark(
            _MAX_IDS_STATE_KEY,
            {name: value or 0 for name, value in zip(_ID_COLUMNS, max_ids)},
        )
    return store.mark(_MAX_IDS_STATE_KEY)


def get_max_id(store: Store, column: str, *tables: Table) -> int:
    """Return the maximum value of ``column`` across the tables, or 0 if there is none."""
    ids = store.read(tables[0]).select(column)
    for table in tables[1:]:
        ids = ids.union(store.read(table).select(column))
    return ids.agg(F.max(column)).first()[0] or 0


def get_next_id(store: Store, column: str) -> int:
    """Return the next ``reading_id``, ``gateway_id`` or ``meter_id`` above all ids in use."""
    tables = _ID_COLUMNS[column]
    max_dimension_id = get_max_id(store, column, *tables) if tables else 0
    return max(_get_max_ids_in_readings(store)[column], max_dimension_id) + 1


def reserve_ids(store: Store, column: str, max_id: int) -> None:
    """Advance the high-water mark of ``column`` in the readings to at least ``max_id``."""
    current_max_ids = _get_max_ids_in_readings(store)
    store.set_mark(
        _MAX_IDS_STATE_KEY,
        {**current_max_ids, column: max(current_max_ids[column], max_id)},
    )


def invalidate_max_ids(store: Store) -> None:
    """Clear the high-water marks to force a rescan after importing rows with their own ids."""
    store.set_mark(_MAX_IDS_STATE_KEY, None)
