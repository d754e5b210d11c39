"""Parquet tables with atomic multi-table commits.

Every write goes to a new folder. A small versioned JSON manifest, written last, lists the folders
that make up each table. A job that fails before committing leaves every table unchanged and can
safely be rerun. Nothing is ever overwritten or deleted.
"""

import hashlib
import json
import logging
import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from datetime import date, datetime
from functools import reduce
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from meterlake.functions import clock
from meterlake.session import checkpoint_reliably, new_scratch_path
from meterlake.sources.folders import Folders
from meterlake.tables import SHARED_TABLES, Table

logger = logging.getLogger(__name__)


class WriteConflict(RuntimeError):
    """A concurrent job changed the same table first. Nothing was committed, so retry the job."""


def partition_expr(table: Table) -> Column:
    """Return the partition value for a row of ``table``: its date or the first day of its month."""
    day = col(table.time_column).cast("date")
    return day if table.grain == "day" else trunc(day, "month")


def collect_partitions(table: Table, df: DataFrame) -> list[date]:
    """Collect the partitions of ``table`` present in ``df``. The date range bounds their count."""
    return sorted(
        row[0] for row in df.select(partition_expr(table)).distinct().collect()
    )


def _parse_partition_folder(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])


class Store:
    """A transactional table store at ``root``. Concurrent jobs must write to different tables.

    A table is initialized from ``<seed>/<name>.parquet`` if it exists, and is otherwise empty. The
    seed is read-only and defaults to ``root``, so a plain folder of tables is also a valid store.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None) -> None:
        self.spark = spark
        self._folders = Folders(spark)
        self.root = self._folders.absolute(root)
        self._in_transaction = False
        seed = self._folders.absolute(seed or root)
        self._adopt({"version": 0, "seed": seed, "tables": {}, "marks": {}})
        self.refresh()

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Self:
        """Open a store, raising if it is missing so a mistyped path is not read as empty tables."""
        store = cls(spark, root)
        if not store._state["version"] and not store._has_seed():
            raise FileNotFoundError(f"no tables at {root}")
        return store

    @classmethod
    def create(cls, spark: SparkSession, root: str, seed: str | None = None) -> Self:
        """Create a store and persist its seed path, so it can be opened with ``root`` alone."""
        store = cls(spark, root, seed)
        if store._state["version"]:
            raise FileExistsError(f"there is a store at {root} already")
        if seed and not store._has_seed():
            raise FileNotFoundError(f"no tables at {seed}")
        store._commit()
        return store

    def branch(self) -> Self:
        """Create a shallow clone of this store in the shared scratch folder. No data is copied."""
        clone = type(self)(self.spark, new_scratch_path(self.spark, "store"))
        clone._adopt({**self._state, "version": 0})
        return clone

    def refresh(self) -> None:
        """Load the latest committed state, including changes made by other jobs."""
        self._adopt(self._latest_state())

    def read(
        self, table: Table, partitions: Collection[date] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        folders = self.live_folders(table)
        if partitions is None:
            return self._scan(table, folders)
        if not (requested := set(partitions)):
            return table.empty(self.spark)
        selected_folders = [
            folder for folder in folders if _parse_partition_folder(folder) in requested
        ]
        min_time_filter = col(table.time_column) >= clock.timestamp_literal(
            min(requested)
        )
        return self._scan(
            table,
            selected_folders,
            from_seed=min_time_filter & _partition_filter(table, requested),
        )

    def read_between(self, table: Table, start: datetime, end: datetime) -> DataFrame:
        """Read rows from ``start`` to ``end`` inclusive, pruning partitions outside the range."""
        first_partition = (
            start.date() if table.grain == "day" else start.date().replace(day=1)
        )
        folders = self.live_folders(table)
        selected_folders = [
            f
            for f in folders
            if first_partition <= _parse_partition_folder(f) <= end.date()
        ]
        in_range = col(table.time_column).between(
            clock.timestamp_literal(start), clock.timestamp_literal(end)
        )
        return self._scan(table, selected_folders).filter(in_range)

    def read_all(self, *tables: Table) -> list[DataFrame]:
        """Read each of the given tables in full."""
        return [self.read(table) for table in tables]

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table."""
        entry = self._entry(table)
        self._update(
            table, {**entry, "folders": entry["folders"] + self._write(table, df)}
        )

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[date] | None = None
    ) -> None:
        """Replace the whole table or only the given partitions, which must cover all of ``df``."""
        new_folders = self._write(table, df)
        if partitions is None:
            self._update(table, {"seed": None, "hidden": [], "folders": new_folders})
            return
        partitions, entry = set(partitions), self._entry(table)
        if not partitions.issuperset(map(_parse_partition_folder, new_folders)):
            raise ValueError(
                f"rows lie outside the partitions of {table.name} being replaced"
            )
        retained_folders = [
            f for f in entry["folders"] if _parse_partition_folder(f) not in partitions
        ]
        hidden_partitions = (
            sorted({*entry["hidden"], *map(str, partitions)}) if entry["seed"] else []
        )
        self._update(
            table,
            {
                "seed": entry["seed"],
                "hidden": hidden_partitions,
                "folders": retained_folders + new_folders,
            },
        )

    def append_missing(self, table: Table, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose keys are not already in the table."""
        self.append(
            table, df.join(self.read(table).select(*keys), list(keys), "left_anti")
        )

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        keys: Sequence[str],
        partitions: Collection[date] | None = None,
    ) -> None:
        """Insert or replace rows by ``keys``, rewriting only ``partitions`` if specified."""
        df = checkpoint_reliably(table.conformed(df))
        unchanged_rows = self.read(table, partitions).join(
            df.select(*keys), list(keys), "left_anti"
        )
        self.replace(table, unchanged_rows.unionByName(df), partitions)

    def live_folders(self, table: Table) -> list[str]:
        """Return the data folders in the table's current snapshot, excluding the seed."""
        return list(self._entry(table)["folders"])

    def written_partitions(
        self, table: Table, besides: Collection[str] = ()
    ) -> list[date]:
        """Return the partitions that jobs have written to, ignoring the folders in ``besides``."""
        folders = set(self.live_folders(table)).difference(besides)
        return sorted(set(map(_parse_partition_folder, folders)))

    def month_versions(self, table: Table) -> dict[str, str]:
        """Return a change-detection hash for each written month and for the ``seed``."""
        entry = self._entry(table)
        parts_by_month = defaultdict(list)
        for part in entry["hidden"] + entry["folders"]:
            parts_by_month[str(_parse_partition_folder(part).replace(day=1))].append(
                part
            )
        parts_by_month["seed"].append(entry["seed"])
        return {
            key: hashlib.sha256(repr(parts).encode()).hexdigest()
            for key, parts in parts_by_month.items()
        }

    def compact(self, table: Table, max_folders: int = 1) -> None:
        """Rewrite each partition, or an unpartitioned table, with over ``max_folders`` folders."""
        folders = self.live_folders(table)
        if table.time_column is None:
            if len(folders) > max_folders:
                self.replace(table, self.read(table))
            return
        folder_counts = Counter(map(_parse_partition_folder, folders))
        if fragmented := [
            partition for partition, n in folder_counts.items() if n > max_folders
        ]:
            self.replace(table, self.read(table, fragmented), fragmented)

    def unused_folders(self) -> list[str]:
        """Return data folders that no table references. Delete them only while no job is running."""
        tables = self._state["tables"]
        referenced = {
            folder for entry in tables.values() for folder in entry["folders"]
        }
        referenced |= {folder.rpartition("/")[0] for folder in referenced}
        table_dirs = (f"{self.root}/{table}" for table in tables)
        data_folders = (
            f"{table_dir}/{name}"
            for table_dir in table_dirs
            for name in self._folders.names(table_dir)
        )
        return [folder for folder in data_folders if folder not in referenced]

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a mark: a small JSON metadata value, such as a stream's last batch."""
        return self._state["marks"].get(name, default)

    def set_mark(self, name: str, value: Any) -> None:
        """Set a mark. Inside a transaction, it is committed atomically with the tables."""
        with self.transaction():
            self._state["marks"][name] = value

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the block atomically. A nested transaction joins the outer one."""
        if self._in_transaction:
            yield
            return
        self._in_transaction = True
        try:
            yield
            if self._state != self._committed:
                self._commit()
        except BaseException:
            self._adopt(self._committed)
            raise
        finally:
            self._in_transaction = False

    def _commit(self) -> None:
        """Commit pending changes on top of the latest version, or raise if they conflict."""
        merged_state = self._latest_state()
        changed_names = []
        for section in ("tables", "marks"):
            for name, value in self._state[section].items():
                base_value = self._committed[section].get(name)
                if value == base_value:
                    continue
                if merged_state[section].get(name) != base_value:
                    raise WriteConflict(f"another job changed {name} in {self.root}")
                merged_state[section][name] = value
                changed_names.append(name)
        merged_state["version"] += 1
        try:
            self._folders.publish_text(
                self._commit_file(merged_state["version"]), json.dumps(merged_state)
            )
        except FileExistsError:
            self._commit()
        else:
            self._adopt(merged_state)
            logger.info(
                "version %d of %s changed %s",
                merged_state["version"],
                self.root,
                changed_names,
            )

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}.json"

    def _latest_state(self) -> dict[str, Any]:
        # Versions are contiguous, so exponential search finds the latest without listing them all.
        version, stride = self._committed["version"], 1
        while stride:
            if self._folders.exists(self._commit_file(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version == self._committed["version"]:
            return deepcopy(self._committed)
        return json.loads(self._folders.read_text(self._commit_file(version)))

    def _adopt(self, state: dict[str, Any]) -> None:
        self._committed, self._state = deepcopy(state), deepcopy(state)

    def _has_seed(self) -> bool:
        return any(self._entry(table)["seed"] for table in SHARED_TABLES)

    def _entry(self, table: Table) -> dict[str, Any]:
        """Return a table's manifest entry: ``folders``, ``seed`` and ``hidden`` seed partitions."""
        if table.name in self._state["tables"]:
            return self._state["tables"][table.name]
        seed = f"{self._state['seed']}/{table.name}.parquet"
        return {
            "seed": seed if self._folders.exists(seed) else None,
            "hidden": [],
            "folders": [],
        }

    def _scan(
        self, table: Table, folders: list[str], from_seed: Column | None = None
    ) -> DataFrame:
        """Union the given folders with the seed rows whose partitions have not been replaced."""
        entry = self._entry(table)
        reader = self.spark.read.schema(table.schema)
        dfs = [reader.parquet(*folders)] if folders else []
        if entry["seed"]:
            seed = reader.parquet(entry["seed"])
            if entry["hidden"]:
                seed = seed.filter(~_partition_filter(table, entry["hidden"]))
            dfs.append(seed if from_seed is None else seed.filter(from_seed))
        return reduce(DataFrame.unionByName, dfs) if dfs else table.empty(self.spark)

    def _update(self, table: Table, entry: dict[str, Any]) -> None:
        with self.transaction():
            self._state["tables"][table.name] = entry

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        folder = f"{self.root}/{table.name}/{uuid.uuid4().hex}"
        df = table.conformed(df)
        if table.time_column is None:
            df.write.parquet(folder)
            return [folder]
        # Rebalance to write one file per small partition and split large partitions across tasks.
        (
            df.withColumn(table.grain, partition_expr(table))
            .hint("rebalance", table.grain)
            .sortWithinPartitions(table.grain, table.time_column)
            .write.partitionBy(table.grain)
            .parquet(folder)
        )
        return [
            f"{folder}/{name}" for name in self._folders.names(folder) if "=" in name
        ]


def _partition_filter(table: Table, partitions: Collection[date | str]) -> Column:
    return partition_expr(table).isin(
        [date.fromisoformat(str(day)) for day in partitions]
    )
