"""Helpers for live tables partitioned by day, so a batch rewrites only the affected days."""

from pyspark.sql import DataFrame

from meterlake.sources.store import Store
from meterlake.tables import Table

# Compact a daily partition into one folder once it has more than this many.
MAX_FOLDERS_PER_DAY = 8


def migrate_to_daily_partitions(store: Store, *tables: Table) -> None:
    """Rewrite any of the tables still partitioned by month. This is a one-time migration."""
    for table in tables:
        if any(
            f.rpartition("/")[2].startswith("month=") for f in store.live_folders(table)
        ):
            store.replace(table, store.read(table))


def append_and_compact(store: Store, table: Table, df: DataFrame) -> None:
    """Append rows, then compact the partitions that exceed ``MAX_FOLDERS_PER_DAY``."""
    store.append(table, df)
    store.compact(table, MAX_FOLDERS_PER_DAY)
