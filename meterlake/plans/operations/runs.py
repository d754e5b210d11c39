"""Collector run reports derived from the execution log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    floor,
    forall,
    inline,
    lit,
    max_by,
    pmod,
    posexplode,
    struct,
    transform,
    when,
)

from meterlake.functions import clock
from meterlake.functions.amounts import coalesce_zero
from meterlake.functions.json_values import (
    parse_json_array,
    json_text,
    json_type,
    member,
)
from meterlake.functions.text import (
    format_dated_name,
    format_gateway_address,
    whole_number,
)
from meterlake.operators.joins import lookup
from meterlake.operators.ordering import get_top_n
from meterlake.sources.poll_plan import poll_interval
from meterlake.sources.probe_log import LOG_NAME, parse_log_events

_FAILURE_LIST_TYPE = "array<struct<gateway:string,unit:int,error:string>>"
_HTTP_OK = 200


def newest_first() -> list[Column]:
    """Return the sort order for runs: latest first, with null start times last."""
    return [desc_nulls_last("run_start_utc"), desc("run_id")]


def _parse_failure(entry: Column) -> Column:
    return struct(
        json_text(member(entry, "gateway")).alias("gateway"),
        whole_number(json_text(member(entry, "unit"))).alias("unit"),
        json_text(member(entry, "error")).alias("error"),
    )


def count_failures_by_gateway(runs: DataFrame, *keys: str) -> DataFrame:
    """Count the ``failed_units`` reported per ``gateway``, ignoring malformed failure lists."""
    entries = runs.select(
        *keys, explode(parse_json_array("gateway_failures_json")).alias("entry")
    )
    gateway = json_text(member("entry", "gateway")).alias("gateway")
    return entries.groupBy(*keys, gateway).agg(count("*").alias("failed_units"))


def exited_well() -> Column:
    """Return a predicate that is true when a run's exit code is 0 or null."""
    return coalesce_zero("exit_code") == 0


def get_latest_runs(exec_logs: DataFrame, limit: int = 200) -> DataFrame:
    """Return the latest runs with parsed failure lists, treating malformed lists as empty."""
    all_objects = forall("entries", lambda entry: json_type(entry).eqNullSafe("object"))
    failures = when(all_objects, transform("entries", _parse_failure))
    return (
        get_top_n(exec_logs.drop("log_text"), newest_first(), limit, "list_no")
        .withColumn("entries", parse_json_array("gateway_failures_json"))
        .select(
            "run_id",
            "list_no",
            "run_start_utc",
            "run_end_utc",
            "exit_code",
            "collector",
            "csv_file",
            "log_file",
            coalesce(failures, array().cast(_FAILURE_LIST_TYPE)).alias(
                "gateway_failures"
            ),
            "readings_count",
            "inserted_count",
            "duplicate_count",
        )
    )


def count_failures(exec_logs: DataFrame) -> DataFrame:
    """Count reported failures and affected runs per gateway and unit."""
    entry = col("entry")
    entries = posexplode(parse_json_array("gateway_failures_json")).alias(
        "position", "entry"
    )
    return (
        exec_logs.select("run_id", "run_start_utc", entries)
        .filter(json_type(member(entry, "gateway")) == "string")
        .select(
            "run_id", "run_start_utc", "position", inline(array(_parse_failure(entry)))
        )
        .filter((col("gateway") != "") & col("unit").isNotNull())
        .groupBy("gateway", col("unit").alias("unit_id"))
        .agg(
            count("*").alias("failures"),
            count_distinct("run_id").alias("runs"),
            F.min("run_start_utc").alias("first_run_start"),
            F.max("run_start_utc").alias("last_run_start"),
            max_by("error", struct("run_id", "position")).alias("last_error"),
        )
    )


def get_latest_gateway_status(gateways: DataFrame, exec_logs: DataFrame) -> DataFrame:
    """Mark each gateway OK unless the latest run across collectors failed or lists it as failed."""
    latest_run = exec_logs.orderBy(*newest_first()).limit(1)
    run_status = latest_run.select(
        struct("run_start_utc", exited_well().alias("exited_well"))
    )
    has_no_failures = col("failed_units").isNull()
    return (
        gateways.withColumns(
            {"gateway": format_gateway_address(), "run": run_status.scalar()}
        )
        .join(count_failures_by_gateway(latest_run), "gateway", "left")
        .select(
            "gateway_id",
            "label",
            "gateway",
            (~col("run.exited_well").eqNullSafe(False) & has_no_failures).alias("ok"),
            col("run.run_start_utc").alias("last_run_start_utc"),
        )
    )


def _count_failed_posts(log_lines: DataFrame) -> DataFrame:
    """Count the POST requests per log file that raised an error or returned a non-200 status."""
    line, kind = col("line_text"), col("kind")
    events = parse_log_events(
        log_lines.filter(line.contains("[ingest]") | line.contains("[collector]"))
    )
    is_rejected = (kind == "ingest") & (col("http_status") != _HTTP_OK)
    failed_posts = events.filter(is_rejected | (kind == "collector_error"))
    return failed_posts.groupBy("collector", "file_name").agg(
        count("*").alias("failed_posts")
    )


def compute_daily_health(
    exec_logs: DataFrame, collectors: DataFrame, log_lines: DataFrame
) -> DataFrame:
    """Compute runs, failures, missed slots, duration and failed posts per collector and UTC day."""
    started_runs = exec_logs.filter(
        col("collector").isNotNull() & col("run_start_utc").isNotNull()
    )
    intervals = collectors.select("collector", "interval_sec")
    second_of_day = pmod(clock.epoch_seconds("run_start_utc"), lit(clock.DAY))
    return (
        lookup(started_runs, intervals, ["collector"], spread_by=["run_id"])
        .withColumn("interval_sec", poll_interval())
        .groupBy(
            "collector", clock.utc_day("run_start_utc").alias("utc_day"), "interval_sec"
        )
        .agg(
            count("*").alias("runs"),
            count_if(~exited_well()).alias("failed_runs"),
            count_distinct(floor(second_of_day / col("interval_sec"))).alias(
                "used_slots"
            ),
            F.max(clock.elapsed_seconds("run_start_utc", "run_end_utc")).alias(
                "longest_run_sec"
            ),
            F.sum(coalesce_zero("inserted_count")).alias("inserted"),
            F.sum(coalesce_zero("duplicate_count")).alias("duplicates"),
        )
        .withColumn("file_name", format_dated_name(LOG_NAME, "utc_day"))
        .join(_count_failed_posts(log_lines), ["collector", "file_name"], "left")
        .select(
            "collector",
            "utc_day",
            "runs",
            "failed_runs",
            (ceil(clock.DAY / col("interval_sec")) - col("used_slots")).alias(
                "missed_slots"
            ),
            "longest_run_sec",
            "inserted",
            "duplicates",
            coalesce_zero("failed_posts").alias("failed_posts"),
        )
    )
