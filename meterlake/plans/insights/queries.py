"""Insight queries over a data directory. Models and metrics are saved to a branch of the store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.amounts import format_report
from meterlake.plans.insights import (
    anomalies,
    forecast,
    identity,
    phases,
    profiles,
    sessions,
    sketches,
)
from meterlake.sources.store import Store
from meterlake.tables import METERS, READINGS

FORECAST_CUTOFF = datetime(2026, 3, 31)


def charging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's charging sessions with their length, peak power and billed energy."""
    return format_report(
        sessions.sessionize_readings(
            *Store.open(spark, data_dir).read_all(READINGS, METERS)
        )
    )


def approx_supply_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate voltage quantiles per gateway and month."""
    return format_report(
        sketches.estimate_voltage_quantiles(Store.open(spark, data_dir).read(READINGS))
    )


def approx_charging_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active chargers per day, per month and overall."""
    return sketches.estimate_active_chargers(Store.open(spark, data_dir).read(READINGS))


def meter_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group meter records that share addresses or serials, directly or transitively."""
    return identity.find_identity_groups(
        *Store.open(spark, data_dir).read_all(METERS, READINGS)
    )


def load_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group meters into four clusters by the time of day at which they charge."""
    store = Store.open(spark, data_dir).branch()
    return profiles.cluster_meters(store, store.read(READINGS))


def gateway_load_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Return actual and forecast hourly load per gateway from ``cutoff``, training on earlier data."""
    store = Store.open(spark, data_dir).branch()
    return forecast.backtest(store, store.read(READINGS), cutoff)


def same_phase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted same-phase probability for pairs of meters on the same gateway."""
    store = Store.open(spark, data_dir).branch()
    return phases.evaluate_phase_model(store, *store.read_all(READINGS, METERS))


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each successful reading against its meter's typical voltage, power and counter behaviour."""
    return anomalies.score_anomalies(
        *Store.open(spark, data_dir).read_all(READINGS, METERS)
    )
