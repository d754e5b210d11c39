"""Live gateway status from the stream of collector runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterlake.functions.amounts import coalesce_zero
from meterlake.functions.text import format_gateway_address
from meterlake.operators.ordering import get_last_per_key
from meterlake.plans.operations.runs import exited_well, count_failures_by_gateway
from meterlake.sources.poll_plan import get_planned_gateways
from meterlake.sources.store import Store
from meterlake.streaming.runner import StreamJob
from meterlake.tables import COLLECTORS, EXEC_LOGS, Table

LATEST_RUNS = Table(
    "live_latest_runs",
    """collector string, run_start_utc timestamp_ntz, exit_code int, inserted_count int,
    gateway_failures_json string""",
)
GATEWAY_STATES = Table(
    "live_gateway_status",
    """collector string, gateway string, ok boolean, failed_units bigint,
    last_run_start_utc timestamp_ntz, last_inserted int""",
)


def _aggregate_latest_runs(runs: DataFrame) -> DataFrame:
    """Return each collector's latest run. State is one row per key, so no watermark is needed."""
    valid_runs = runs.filter(
        col("collector").isNotNull() & col("run_start_utc").isNotNull()
    )
    order_columns = ["run_start_utc", "run_id"]
    outcome_columns = ["exit_code", "inserted_count", "gateway_failures_json"]
    return get_last_per_key(
        valid_runs.select("collector", *order_columns, *outcome_columns),
        ["collector"],
        order_columns,
    )


def refresh_status(store: Store) -> None:
    """Rebuild each planned gateway's status from its collector's latest run, defaulting to ok."""
    runs = store.read(LATEST_RUNS)
    states = (
        get_planned_gateways(store.read(COLLECTORS))
        .withColumn("gateway", format_gateway_address())
        .join(runs, "collector", "left")
        .join(
            count_failures_by_gateway(runs, "collector"),
            ["collector", "gateway"],
            "left",
        )
        .withColumn("failed_units", coalesce_zero("failed_units"))
        .withColumn("ok", exited_well() & (col("failed_units") == 0))
        .withColumnRenamed("run_start_utc", "last_run_start_utc")
        .withColumnRenamed("inserted_count", "last_inserted")
    )
    store.replace(GATEWAY_STATES, states)


def _record_runs(store: Store, updated: DataFrame) -> None:
    store.upsert(LATEST_RUNS, updated, ["collector"])
    refresh_status(store)


COLLECTOR_STATUS = StreamJob(
    "collector_status", EXEC_LOGS, _record_runs, aggregate=_aggregate_latest_runs
)
