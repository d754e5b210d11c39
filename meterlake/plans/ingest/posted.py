"""Ingest collector posts: load readings, update the execution log and write a receipt per post."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_json, transform, when

from meterlake.functions.text import whole_number
from meterlake.operators.ordering import add_increasing_ids
from meterlake.plans.identifiers import get_max_id
from meterlake.plans.ingest.loader import LoadResult, load_readings
from meterlake.session import checkpoint_reliably, run_concurrently
from meterlake.sources.posts import (
    RUN,
    parse_bulk_rows,
    parse_post_documents,
    parse_run_rows,
)
from meterlake.sources.store import Store
from meterlake.tables import EXEC_LOGS, Table

POST_RECEIPTS = Table(
    "post_receipts",
    """post_id bigint, endpoint string, readable boolean, unreadable_body string,
    run_start_utc timestamp_ntz, run_end_utc timestamp_ntz, exit_code int, collector string,
    csv_file string, log_file string, rows_seen bigint, failure_count bigint, inserted bigint,
    duplicates bigint, rejected bigint, inserted_ok bigint, linked bigint, logged boolean""",
)

_NEXT_RUN_ID_STATE_KEY = "next_run_id"


@dataclass(frozen=True)
class PostLoadResult:
    """The load result for the posts' readings, and the receipts of the parseable posts."""

    readings: LoadResult
    receipts: DataFrame


def _extract_readings(documents: DataFrame) -> DataFrame:
    run_rows = parse_run_rows(documents).withColumn("route", lit("run"))
    bulk_rows = parse_bulk_rows(documents).withColumn("route", lit("bulk_day"))
    return run_rows.unionByName(bulk_rows, allowMissingColumns=True).withColumns(
        {"source": col("post_id").cast("string"), "position": col("item_no")}
    )


def _filter_new_rows(rows: DataFrame, records: DataFrame, key: str) -> DataFrame:
    """Anti-join ``rows`` to ``records`` on ``key``. Keys increase, so old files are pruned."""
    recent_records = records.filter(col(key) >= rows.agg(F.min(key)).scalar())
    return rows.join(recent_records.select(key).distinct(), key, "left_anti")


def _select_posts_to_log(store: Store, documents: DataFrame) -> DataFrame:
    """Select the first post per unlogged run start time, and all run posts with no start time."""
    null_start_key = when(col("run_start_utc").isNull(), col("post_id"))
    return (
        documents.filter(col("readable") & (col("endpoint") == RUN))
        .groupBy("run_start_utc", null_start_key)
        .agg(F.min("post_id").alias("post_id"))
        .transform(_filter_new_rows, store.read(EXEC_LOGS), "run_start_utc")
        .select("post_id", lit(True).alias("logged"))
    )


def _log_runs(store: Store, runs: DataFrame) -> None:
    def parse_unit(failure: Column) -> Column:
        return failure.withField("unit", whole_number(failure["unit"]))

    failures_json = to_json(
        transform("gateway_failures", parse_unit), {"ignoreNullFields": "false"}
    )
    rows = runs.withColumns(
        {
            "gateway_failures_json": coalesce(failures_json, lit("[]")),
            "readings_count": col("rows_seen"),
            "inserted_count": col("inserted"),
            "duplicate_count": col("duplicates"),
        }
    )
    first_id = (
        store.mark(_NEXT_RUN_ID_STATE_KEY) or get_max_id(store, "run_id", EXEC_LOGS) + 1
    )
    rows, next_id = add_increasing_ids(rows, ["post_id"], "run_id", first_id)
    if next_id > first_id:
        store.append(EXEC_LOGS, rows)
        store.set_mark(_NEXT_RUN_ID_STATE_KEY, next_id)


def ingest_posts(store: Store, posts: DataFrame) -> PostLoadResult:
    """Ingest the run and bulk posts that have no receipt yet, in ``post_id`` order.

    Readings with a null unit cannot be deduplicated by key, so receipts prevent a restart from
    inserting them twice. The full body of a malformed post is stored in its receipt.
    """
    unprocessed_posts = _filter_new_rows(posts, store.read(POST_RECEIPTS), "post_id")
    documents = checkpoint_reliably(parse_post_documents(unprocessed_posts))
    with store.transaction():
        load_result = load_readings(
            store, _extract_readings(documents), ["post_id", "item_no"]
        )
        counts = load_result.counts("post_id")
        receipts = checkpoint_reliably(
            documents.drop("readings", "rows")
            .join(counts, "post_id", "left")
            .join(_select_posts_to_log(store, documents), "post_id", "left")
            .fillna(dict.fromkeys(counts.columns, 0) | {"logged": False})
        )
        run_concurrently(
            store.spark,
            lambda: store.append(POST_RECEIPTS, receipts),
            lambda: _log_runs(store, receipts.filter("logged")),
        )
    return PostLoadResult(
        load_result, receipts.filter("readable").drop("log_text", "gateway_failures")
    )
