"""Poll failure analysis for gateways and meters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    struct,
    when,
)

from meterlake.functions.amounts import coalesce_zero
from meterlake.functions.text import non_blank
from meterlake.operators.joins import lookup
from meterlake.operators.series import find_consecutive_runs
from meterlake.operators.slices import SLICE_COLUMN, sliced_by_time
from meterlake.plans.dimensions import is_successful_poll, add_gateway_name
from meterlake.sources.daily_csv import parse_daily_rows
from meterlake.tables import READING_ORDER


def _aggregate_by_error(failures: DataFrame, gateway_col: str, scope: str) -> DataFrame:
    error = coalesce(non_blank("error"), lit("(none)")).alias("error")
    return failures.groupBy(gateway_col, error).agg(
        lit(scope).alias("scope"),
        count("*").alias("failures"),
        count_distinct("unit_id").alias("units"),
        F.min("ts_utc").alias("first_seen"),
        F.max("ts_utc").alias("last_seen"),
    )


def profile_errors(
    readings: DataFrame, gateways: DataFrame, csv_lines: DataFrame
) -> DataFrame:
    """Count failures by gateway and error. Unreachable gateways appear only in the daily files."""
    failed_units = readings.filter((col("ok") == 0) & col("gateway_id").isNotNull())
    unreachable = parse_daily_rows(csv_lines).filter(
        col("reject_reason") == "gateway_down"
    )
    return (
        add_gateway_name(
            _aggregate_by_error(failed_units, "gateway_id", "unit"), gateways
        )
        .drop("gateway_id")
        .unionByName(_aggregate_by_error(unreachable, "gateway", "gateway"))
        .select(
            "scope", "gateway", "error", "failures", "units", "first_seen", "last_seen"
        )
    )


def find_outages(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive polls in which all of a gateway's units failed."""
    gateway_readings = readings.filter(col("gateway_id").isNotNull())
    polls = (
        gateway_readings.select("gateway_id", *READING_ORDER, "ok")
        .transform(sliced_by_time, ["gateway_id"], tie_break=None)
        .groupBy("gateway_id", SLICE_COLUMN, "ts_utc")
        .agg(
            F.min("reading_id").alias("reading_id"),
            bool_or(is_successful_poll()).alias("answered"),
            lit(1).cast("bigint").alias("polls"),
            count("*").alias("failed_readings"),
        )
    )
    aggregations = {"polls": F.sum, "failed_readings": F.sum}
    return find_consecutive_runs(
        polls, ["gateway_id"], ~col("answered"), aggregations
    ).select(
        "gateway_id",
        col("first_ts").alias("first_down"),
        col("last_ts").alias("last_down"),
        *aggregations,
        col("before_ts").alias("last_good"),
        col("after_ts").alias("recovered_at"),
    )


def get_meter_states(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Return each meter's latest poll, latest counter and failure count since its last success."""
    meter_readings = readings.filter(col("meter_id").isNotNull())
    sort_key = struct(*READING_ORDER)
    counter_sort_key = when(col("kwh_import").isNotNull(), sort_key)
    latest = meter_readings.groupBy("meter_id").agg(
        max_by(struct("ts_utc", "ok", "error", "power_kw"), sort_key).alias("poll"),
        max_by(struct("ts_utc", "kwh_import"), counter_sort_key).alias("counter"),
    )
    last_success = (
        meter_readings.filter(is_successful_poll())
        .groupBy("meter_id")
        .agg(F.max(sort_key).alias("last_good"))
    )
    failure_counts = (
        lookup(meter_readings.filter(~is_successful_poll()), last_success, ["meter_id"])
        .filter(col("last_good").isNull() | (sort_key > col("last_good")))
        .groupBy("meter_id")
        .agg(count("*").alias("failures"))
    )
    return (
        meters.join(latest, "meter_id", "left")
        .join(failure_counts, "meter_id", "left")
        .select(
            "meter_id",
            col("poll.ts_utc").alias("last_ts"),
            col("poll.ok").alias("last_ok"),
            col("poll.error").alias("last_error"),
            col("poll.power_kw").alias("last_power_kw"),
            col("counter.ts_utc").alias("counter_ts"),
            col("counter.kwh_import").alias("counter_kwh"),
            coalesce_zero("failures").alias("failures_since_ok"),
        )
    )
