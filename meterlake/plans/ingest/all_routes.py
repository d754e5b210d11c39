"""Run all five ingestion routes in one job and track the origin of every stored reading."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    lit,
    struct,
    when,
)

from meterlake.functions import clock
from meterlake.functions.text import format_gateway_address
from meterlake.operators.joins import lookup
from meterlake.plans.dimensions import is_successful_poll
from meterlake.plans.identifiers import get_next_id
from meterlake.plans.ingest.files import import_day_files, import_history_files
from meterlake.plans.ingest.posted import ingest_posts
from meterlake.plans.ingest.registers import ingest_polls
from meterlake.sources.posts import BULK_DAY, RUN
from meterlake.sources.store import Store
from meterlake.tables import GATEWAYS, READINGS, Table

READING_ORIGINS = Table(
    "reading_origins", "utc_day date, origin string, first_id bigint, last_id bigint"
)

# Legacy state key holding the id ranges of stores that predate READING_ORIGINS. Read-only.
_ORIGINS_STATE_KEY = "reading_ids_by_route"
_MAX_FOLDERS = 8


def _record_origin(store: Store, origin: str, first_id: int, days: list[date]) -> None:
    """Record the id range a route just used, with one row per day partition it wrote to."""
    id_range = {
        "origin": origin,
        "first_id": first_id,
        "last_id": get_next_id(store, "reading_id") - 1,
    }
    origin_rows = store.spark.range(0, 1, numPartitions=1).select(
        explode(lit(days)).alias("utc_day"),
        *(lit(value).alias(name) for name, value in id_range.items()),
    )
    store.append(READING_ORIGINS, origin_rows)
    store.compact(READING_ORIGINS, _MAX_FOLDERS)


def _read_readings_with_origin(store: Store) -> DataFrame:
    """Return the readings with ``utc_day`` and ``origin``, joining only same-day id ranges."""
    reading_id = col("reading_id")
    ranges = collect_list(struct("origin", "first_id", "last_id")).alias("ranges")
    ranges_by_day = store.read(READING_ORIGINS).groupBy("utc_day").agg(ranges)
    matching_ranges = F.filter(
        "ranges",
        lambda id_range: reading_id.between(id_range.first_id, id_range.last_id),
    )
    legacy_origins = (
        when(reading_id.between(first_id, last_id), origin)
        for origin, first_id, last_id in store.mark(_ORIGINS_STATE_KEY, [])
    )
    readings = store.read(READINGS).withColumn("utc_day", clock.utc_day())
    origin = coalesce(get(matching_ranges, 0).origin, *legacy_origins, lit("stored"))
    return lookup(readings, ranges_by_day, ["utc_day"]).withColumn("origin", origin)


def ingest_all_routes(
    store: Store, posts: DataFrame, csv_lines: DataFrame, register_reads: DataFrame
) -> DataFrame:
    """Run the routes in order of precedence and return the result of `count_readings_by_origin`.

    Each route commits in its own transaction, so an interrupted job loses at most one route's work.
    """
    routes = (
        ("run", ingest_posts, posts.filter(col("endpoint") == RUN)),
        ("bulk_day", ingest_posts, posts.filter(col("endpoint") == BULK_DAY)),
        ("daily_csv", import_day_files, csv_lines),
        ("bootstrap", import_history_files, csv_lines),
        ("registers", ingest_polls, register_reads),
    )
    for origin, ingest, df in routes:
        with store.transaction():
            first_id, existing_folders = get_next_id(
                store, "reading_id"
            ), store.live_folders(READINGS)
            ingest(store, df)
            if days := store.written_partitions(READINGS, besides=existing_folders):
                _record_origin(store, origin, first_id, days)
    return count_readings_by_origin(store)


def count_readings_by_origin(store: Store) -> DataFrame:
    """Count readings per origin, gateway and UTC day. Unrecorded origins default to 'stored'."""
    metrics = {
        "readings": count("*"),
        "readings_ok": count_if(is_successful_poll()),
        "linked": count("meter_id"),
        "counter_sum": F.sum("kwh_import"),
    }
    return (
        _read_readings_with_origin(store)
        .groupBy("origin", "gateway_id", "utc_day")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(store.read(GATEWAYS), "gateway_id", "left")
        .groupBy(
            "origin",
            coalesce(format_gateway_address(), lit("unknown")).alias("gateway"),
            "utc_day",
        )
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
