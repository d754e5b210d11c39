"""Discover and register new gateways referenced by incoming data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from meterlake.functions.amounts import coalesce_zero
from meterlake.functions.text import format_gateway_address
from meterlake.operators.ordering import add_global_row_number
from meterlake.plans.identifiers import get_max_id
from meterlake.session import checkpoint_reliably
from meterlake.sources import posts
from meterlake.sources.daily_csv import parse_daily_rows
from meterlake.sources.store import Store
from meterlake.tables import ENDPOINT_KEY, GATEWAYS


def register_gateways(
    store: Store, rows: DataFrame, order_by: Sequence[str], first_id: int
) -> None:
    """Register the new (host, port) pairs in ``rows``, assigning IDs in first-seen order."""
    new_endpoints = checkpoint_reliably(
        rows.groupBy(*ENDPOINT_KEY)
        .agg(F.min(struct(*order_by)).alias("first_mention"))
        .join(store.read(GATEWAYS), ENDPOINT_KEY, "left_anti")
    )
    if not new_endpoints.isEmpty():
        new_gateways = add_global_row_number(
            new_endpoints, ["first_mention"], "gateway_id", first_id
        )
        store.append(
            GATEWAYS, new_gateways.withColumn("label", format_gateway_address())
        )


def discover(store: Store, ingest_posts: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Register gateways found in run posts and day files, and count references to every gateway.

    Rows with an invalid unit still count if they come from a run post, but not from a day file.
    """
    reject_reason = col("reject_reason")
    run_rows = posts.parse_run_rows(
        posts.parse_post_documents(ingest_posts.filter(col("endpoint") == posts.RUN))
    )
    post_rows = run_rows.filter(reject_reason.isNull() | (reject_reason == "bad_unit"))
    file_rows = parse_daily_rows(csv_lines).filter(reject_reason.isNull())
    # Post rows have a null line_id and nulls sort first, so they precede file rows.
    endpoint_stats = checkpoint_reliably(
        post_rows.unionByName(file_rows, allowMissingColumns=True)
        .groupBy(*ENDPOINT_KEY)
        .agg(
            F.min(struct("line_id", "post_id", "item_no")).alias("first_seen"),
            count("*").alias("mentions"),
        )
    )
    first_id = get_max_id(store, "gateway_id", GATEWAYS) + 1
    register_gateways(store, endpoint_stats, ["first_seen"], first_id)
    return (
        store.read(GATEWAYS)
        .join(endpoint_stats, ENDPOINT_KEY, "left")
        .select(
            *ENDPOINT_KEY,
            "gateway_id",
            "label",
            (col("gateway_id") >= first_id).alias("is_new"),
            coalesce_zero("mentions").alias("mentions"),
        )
    )
