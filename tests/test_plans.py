"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from meterlake.plans.billing import queries as billing
from meterlake.plans.dashboards import queries as dashboards
from meterlake.plans.insights import queries as insights
from meterlake.plans.operations import queries as operations
from meterlake.plans.quality import queries as quality
from tests.rows import get_physical_plan


def get_executed_plan(df):
    """Run the query and return the final plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "query",
    [
        billing.billing_deltas,
        billing.invoice_daily_breakdown,
        billing.invoice_span_check,
        billing.gateway_peak_demand,
        billing.tariff_calendar,
        dashboards.fleet_power_15m,
        dashboards.drill_down,
        insights.charging_sessions,
        operations.gateway_outages,
        operations.gateway_status,
        quality.missing_intervals,
    ],
)
def test_unbounded_tables_avoid_cross_joins_broadcasts_and_python_udfs(
    spark, sample_dir, query
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not re.search(
        "Cartesian|Broadcast|Python", get_physical_plan(query(session, sample_dir))
    )


@pytest.mark.parametrize(
    "query, rereads",
    [
        (billing.billing_deltas, 1),
        (quality.counter_resets, 0),
        (quality.missing_intervals, 0),
    ],
)
def test_lag_queries_scan_and_shuffle_readings_once(spark, fleet_dir, query, rereads):
    plan = get_executed_plan(query(spark, fleet_dir))
    assert plan.count("FileScan parquet [reading_id") == 1
    assert plan.count("ReusedExchange") == rereads


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(quality.missing_intervals(session, sample_dir))
    assert "GreaterThanOrEqual(ts_utc,2026-02-23T00:00)" in plan
    assert "LessThan(ts_utc,2026-04-07T12:00)" in plan
    assert "kwh_import" not in plan


def test_log_tail_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert "400, Partial" in get_physical_plan(operations.log_tail(spark, sample_dir))
