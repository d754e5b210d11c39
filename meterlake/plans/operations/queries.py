"""Operational reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.amounts import format_report
from meterlake.plans.operations import failures, logs, runs
from meterlake.sources.store import Store
from meterlake.tables import (
    COLLECTORS,
    CSV_LINES,
    EXEC_LOGS,
    GATEWAYS,
    METERS,
    PROBE_LOG_LINES,
    READINGS,
)


def gateway_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the latest collector run succeeded for each gateway."""
    return runs.get_latest_gateway_status(
        *Store.open(spark, data_dir).read_all(GATEWAYS, EXEC_LOGS)
    )


def exec_log_list(spark: SparkSession, data_dir: str, limit: int = 200) -> DataFrame:
    """Return the latest collector runs with their failure lists parsed."""
    return runs.get_latest_runs(Store.open(spark, data_dir).read(EXEC_LOGS), limit)


def run_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reported failures per gateway and unit across all logged runs."""
    return runs.count_failures(Store.open(spark, data_dir).read(EXEC_LOGS))


def collector_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs, missed slots, failed runs, duration and failed posts per collector and day."""
    tables = Store.open(spark, data_dir).read_all(
        EXEC_LOGS, COLLECTORS, PROBE_LOG_LINES
    )
    return format_report(runs.compute_daily_health(*tables))


def log_catalog(spark: SparkSession, data_dir: str, keep: int = 200) -> DataFrame:
    """List each collector's log files, followed by logs referenced only by its runs."""
    return logs.build_log_catalog(
        *Store.open(spark, data_dir).read_all(PROBE_LOG_LINES, EXEC_LOGS), keep
    )


def log_tail(spark: SparkSession, data_dir: str, lines: int = 400) -> DataFrame:
    """Return the last lines of each log."""
    return logs.get_log_tails(
        *Store.open(spark, data_dir).read_all(PROBE_LOG_LINES, EXEC_LOGS), lines
    )


def gateway_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unit-level and gateway-level failures by gateway and error message."""
    tables = Store.open(spark, data_dir).read_all(READINGS, GATEWAYS, CSV_LINES)
    return failures.profile_errors(*tables)


def gateway_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which all of a gateway's units failed, with recovery times."""
    return failures.find_outages(Store.open(spark, data_dir).read(READINGS))


def meter_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's latest poll, latest counter and failure count since its last success."""
    return format_report(
        failures.get_meter_states(
            *Store.open(spark, data_dir).read_all(READINGS, METERS)
        )
    )
