"""Reconstruct each collector run's post from the probe logs and day files."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    lit,
    lower,
    sort_array,
    struct,
    to_json,
    when,
)

from meterlake.functions import clock
from meterlake.functions.text import format_dated_name, format_gateway_address
from meterlake.operators.joins import lookup
from meterlake.operators.series import with_max_so_far
from meterlake.operators.slices import assign_slices
from meterlake.plans.ingest.run_logs import RUN_KEY, extract_run_logs
from meterlake.session import checkpoint_reliably, run_concurrently
from meterlake.sources.daily_csv import FILE_NAME, parse_daily_rows
from meterlake.sources.poll_plan import get_planned_gateways
from meterlake.tables import MEASURES

# Values of ok that a collector treats as a successful poll.
TRUTHY_VALUES = ("true", "1", "yes", "y")
# Placeholder values reported for each gateway when a run produces no rows.
PLACEHOLDER_UNIT_ID = 1
PLACEHOLDER_ERROR = "collector_timeout_or_error"

_COLLECTOR_SECOND_KEY = ["collector", "second"]
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


class RunPosts(NamedTuple):
    """Per-run ``counts`` and ``logs`` (see `extract_run_logs`) for the written posts."""

    counts: DataFrame
    logs: DataFrame


def _is_failure() -> Column:
    return ~col("ok") & col("gateway").isNotNull() & (col("unit_id") != 0)


def _parse_timestamped_rows(csv_lines: DataFrame) -> DataFrame:
    """Parse timestamped day-file rows, including rejected ones, and add the epoch ``second``."""
    rows = parse_daily_rows(csv_lines).filter(col("ts_utc").isNotNull())
    return rows.select(
        "collector",
        clock.epoch_seconds("ts_utc").alias("second"),
        "line_id",
        "ts_utc",
        "gateway",
        "unit_id",
        "device_uid",
        *MEASURES,
        coalesce(lower("ok_text").isin(*TRUTHY_VALUES), lit(False)).alias("ok"),
        "error",
    )


def _match_seconds_to_runs(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """As-of join each (collector, second) in ``rows`` to that collector's latest started run.

    Day files have one-second precision, so run start times are truncated to the second.
    """
    run_starts = runs.withColumn("second", clock.epoch_seconds("run_start_utc"))
    row_seconds = (
        rows.select(*_COLLECTOR_SECOND_KEY).distinct().withColumn("has_rows", lit(True))
    )
    timeline = row_seconds.unionByName(run_starts, allowMissingColumns=True)
    slices = assign_slices(
        timeline, ["collector"], floor(col("second") / clock.HOUR), col("second")
    )
    # Nulls sort first, so a run start precedes rows in the same second.
    order_by = ["second", "has_rows"]
    matched = with_max_so_far(
        slices, ["collector"], order_by, "run_start_utc", "run_start_utc"
    )
    return matched.dropna().drop("has_rows")


def _build_placeholder_rows(failed_runs: DataFrame, collectors: DataFrame) -> DataFrame:
    return failed_runs.join(get_planned_gateways(collectors), "collector").select(
        *RUN_KEY,
        col("run_start_utc").alias("ts_utc"),
        format_gateway_address().alias("gateway"),
        lit(PLACEHOLDER_UNIT_ID).alias("unit_id"),
        lit(False).alias("ok"),
        lit(PLACEHOLDER_ERROR).alias("error"),
    )


def _build_run_contents(
    runs: DataFrame, rows: DataFrame, collectors: DataFrame
) -> DataFrame:
    """Return each run's file rows, or placeholders if it has none, plus one sentinel row.

    The sentinel has a null ``ts_utc`` and ensures that empty runs still appear in aggregations.
    """
    runs_by_second = checkpoint_reliably(_match_seconds_to_runs(runs, rows))
    file_rows = lookup(
        rows, runs_by_second, _COLLECTOR_SECOND_KEY, "inner", spread_by=["line_id"]
    )
    failed_runs = runs.join(runs_by_second, RUN_KEY, "left_anti")
    return file_rows.unionByName(
        _build_placeholder_rows(failed_runs, collectors), allowMissingColumns=True
    ).unionByName(runs, allowMissingColumns=True)


def _build_run_documents(run_rows: DataFrame, logs: DataFrame) -> DataFrame:
    """Build each run's JSON ``body``: its log, plus its readings and failures in line order.

    A run is one poll cycle at one site, so document size does not grow with the fleet.
    """

    def collect_in_line_order(condition: Column, *fields: Column | str) -> Column:
        entry = struct("line_id", "gateway", struct(*fields).alias("item"))
        return sort_array(collect_list(when(condition, entry)))["item"]

    timestamp = col("ts_utc").alias("timestamp_utc")
    unit = col("unit_id").alias("unit")
    reading_fields = (
        timestamp,
        "gateway",
        unit,
        "device_uid",
        "ok",
        *MEASURES,
        "error",
    )
    document = struct(
        "run_start_utc",
        greatest("run_start_utc", F.max("ts_utc")).alias("run_end_utc"),
        (count("line_id") == 0).cast("int").alias("exit_code"),
        col("collector").alias("source"),
        format_dated_name(FILE_NAME, "run_start_utc").alias("csv_file"),
        collect_in_line_order(col("ts_utc").isNotNull(), *reading_fields).alias(
            "readings"
        ),
        collect_in_line_order(_is_failure(), "gateway", unit, "error").alias(
            "gateway_failures"
        ),
    )
    payload = struct("document.*", "log_file", "log_text")
    documents = (
        run_rows.groupBy(*RUN_KEY).agg(document.alias("document")).join(logs, RUN_KEY)
    )
    return documents.select(to_json(payload, _JSON_OPTIONS).alias("body"))


def write_run_posts(
    log_lines: DataFrame, csv_lines: DataFrame, collectors: DataFrame, output_dir: str
) -> RunPosts:
    """Write one document per run to a new directory in JSON Lines format."""
    logs, rows = run_concurrently(
        csv_lines.sparkSession,
        lambda: checkpoint_reliably(extract_run_logs(log_lines)),
        lambda: checkpoint_reliably(_parse_timestamped_rows(csv_lines)),
    )
    run_rows = _build_run_contents(logs.select(*RUN_KEY), rows, collectors)
    _build_run_documents(run_rows, logs).write.text(str(output_dir))
    counts = run_rows.groupBy(*RUN_KEY).agg(
        (count("line_id") == 0).alias("failed"),
        count("ts_utc").alias("readings_count"),
        (count("ts_utc") - count("line_id")).alias("synthetic_count"),
        count_if(_is_failure()).alias("failure_count"),
        count_distinct(when(_is_failure(), col("gateway"))).alias("failed_gateways"),
    )
    return RunPosts(counts, logs)
