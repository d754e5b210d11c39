"""Insert-or-ignore loader for the readings table, shared by all ingestion routes.

Readings are keyed by timestamp, gateway and unit. Stored readings are immutable, and incoming
rows are deduplicated by keeping the first arrival per key, so loads are idempotent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    struct,
    to_json,
    when,
)

from meterlake.functions import ColumnOrName, clock
from meterlake.operators.joins import lookup
from meterlake.operators.ordering import get_first_per_key, add_increasing_ids
from meterlake.operators.sizing import get_broadcast_threshold
from meterlake.plans import dimensions
from meterlake.plans.identifiers import reserve_ids, get_next_id
from meterlake.plans.ingest.gateways import register_gateways
from meterlake.session import checkpoint_reliably, run_concurrently
from meterlake.sources.store import Store
from meterlake.tables import (
    ADDRESS_KEY,
    ENDPOINT_KEY,
    GATEWAYS,
    METERS,
    READINGS,
    Table,
)

REJECTED_ROWS = Table(
    "rejected_rows",
    "route string, source string, position bigint, reject_reason string, content string",
)
READING_KEY = ["ts_utc", *ADDRESS_KEY]

_LINEAGE_COLUMNS = ["route", "source", "position"]
_METADATA_COLUMNS = [*_LINEAGE_COLUMNS, "reject_reason"]
_BYTES_PER_GATEWAY_DAY = 24


@dataclass(frozen=True)
class LoadResult:
    """A load's input rows, and its inserted rows with their IDs and ``new_gateway`` flag."""

    seen: DataFrame
    inserted: DataFrame

    def counts(self, *keys: ColumnOrName) -> DataFrame:
        """Break down input row counts per key into ``inserted``, ``duplicates`` and ``rejected``."""
        is_inserted = col("reading_id").isNotNull()
        is_accepted = ~is_inserted & col("reject_reason").isNull()
        return (
            self.seen.unionByName(self.inserted, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(
                count_if(is_inserted).alias("inserted"),
                (count_if(is_accepted) - count_if(is_inserted)).alias("duplicates"),
                count("reject_reason").alias("rejected"),
                count_if(is_inserted & dimensions.is_successful_poll()).alias(
                    "inserted_ok"
                ),
                count("meter_id").alias("linked"),
            )
        )


def _resolve_meter_id(
    rows: DataFrame, meters: DataFrame, pick: Callable[[str], Column]
) -> DataFrame:
    """Look up ``meter_id`` by ``device_uid`` if set (with no fallback), otherwise by address."""
    joined = lookup(
        rows, dimensions.get_meter_ids_by_address(meters, pick), ADDRESS_KEY
    )
    if "device_uid" not in rows.columns:
        return joined
    meters_by_serial = dimensions.get_meter_ids_by_serial(meters).withColumnRenamed(
        "meter_id", "holder_id"
    )
    meter_id = when(col("device_uid").isNull(), col("meter_id")).otherwise(
        col("holder_id")
    )
    joined = lookup(joined, meters_by_serial, ["device_uid"])
    return joined.withColumn("meter_id", meter_id).drop("holder_id")


def _read_overlapping_readings(
    store: Store, rows: DataFrame, gateways: DataFrame
) -> DataFrame:
    """Read the stored readings that ``rows`` could duplicate, to avoid a full-table shuffle."""
    gateway_days = checkpoint_reliably(
        rows.groupBy(*ENDPOINT_KEY, clock.utc_day().alias("day"))
        .agg(F.min("ts_utc").alias("first_ts"), F.max("ts_utc").alias("last_ts"))
        .join(gateways, ENDPOINT_KEY)
        .select("gateway_id", "day", "first_ts", "last_ts")
    )
    stats = gateway_days.agg(
        count("*"), collect_set("day"), F.min("first_ts"), F.max("last_ts")
    )
    gateway_day_count, days, first_ts, last_ts = stats.first()
    stored = store.read(READINGS, days).withColumn("day", clock.utc_day())
    if not days:
        return stored
    stored = stored.filter(
        col("ts_utc").between(
            clock.timestamp_literal(first_ts), clock.timestamp_literal(last_ts)
        )
    )
    if gateway_day_count * _BYTES_PER_GATEWAY_DAY > get_broadcast_threshold(
        store.spark
    ):
        return stored
    return stored.join(broadcast(gateway_days), ["gateway_id", "day"], "left_semi")


def _deduplicate_new_readings(
    accepted: DataFrame, stored: DataFrame, precedence: Sequence[str]
) -> DataFrame:
    """Keep the first row per key that is not already stored, and all rows with a null unit."""
    null_unit_key = when(col("unit_id").isNull(), col("reading_id"))
    # Stored rows get a null reading_id in the union. Nulls sort first, so they take precedence.
    candidates = accepted.unionByName(
        stored.select(*READING_KEY), allowMissingColumns=True
    )
    deduplicated = get_first_per_key(
        candidates.withColumn("own_group", null_unit_key),
        keys=[*READING_KEY, "own_group"],
        order=[*precedence, "reading_id"],
    )
    return deduplicated.filter(col("reading_id").isNotNull()).drop("own_group")


def _quarantine_rejected_rows(store: Store, input_rows: DataFrame) -> None:
    rejected = input_rows.filter(col("reject_reason").isNotNull())
    if not rejected.isEmpty():
        content = to_json(struct(*rejected.drop(*_METADATA_COLUMNS).columns))
        store.append_missing(
            REJECTED_ROWS, rejected.withColumn("content", content), _LINEAGE_COLUMNS
        )


def load_readings(
    store: Store,
    incoming: DataFrame,
    arrival_order: Sequence[str],
    precedence: Sequence[str] = (),
    pick_meter: Callable[[str], Column] = F.min,
) -> LoadResult:
    """Register gateways, insert new readings and quarantine rejected rows in one transaction.

    ``incoming`` must have the reading columns, the gateway's ``host`` and ``port``, a
    ``reject_reason``, and the lineage columns ``route``, ``source`` and ``position``.
    Reading IDs increase with the integer ``arrival_order`` columns. Deduplication keeps the
    first row per key, ordered by ``precedence`` and then by arrival.
    """
    with store.transaction():
        input_rows, (first_reading_id, first_gateway_id) = run_concurrently(
            store.spark,
            lambda: checkpoint_reliably(incoming),
            lambda: (
                get_next_id(store, "reading_id"),
                get_next_id(store, "gateway_id"),
            ),
        )
        valid_rows = input_rows.filter(col("reject_reason").isNull()).drop(
            *_METADATA_COLUMNS, "line_text"
        )
        known_gateways = store.read(GATEWAYS)
        stored, (accepted, next_reading_id), *_ = run_concurrently(
            store.spark,
            lambda: _read_overlapping_readings(store, valid_rows, known_gateways),
            lambda: add_increasing_ids(
                valid_rows, arrival_order, "reading_id", first_reading_id
            ),
            lambda: register_gateways(
                store, valid_rows, arrival_order, first_gateway_id
            ),
            lambda: _quarantine_rejected_rows(store, input_rows),
        )
        inserted = checkpoint_reliably(
            lookup(
                accepted,
                dimensions.get_gateway_ids_by_endpoint(store.read(GATEWAYS)),
                ENDPOINT_KEY,
            )
            .transform(_deduplicate_new_readings, stored, precedence)
            .transform(_resolve_meter_id, store.read(METERS), pick_meter)
            .withColumn("new_gateway", col("gateway_id") >= first_gateway_id)
        )
        store.append(READINGS, inserted)
        reserve_ids(store, "reading_id", next_reading_id - 1)
    return LoadResult(input_rows, inserted)
