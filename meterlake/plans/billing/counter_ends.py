"""Cache each meter's first and last counter reading per month so billing need not rescan history.

The source version of the readings is tracked per month. A backfill, relink or any other write
changes that version, and the stale month is recomputed before its next use.
"""

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, inline, struct, trunc

from meterlake.functions import clock
from meterlake.operators.counters import EDGE_TYPE
from meterlake.plans.billing.deltas import METER_KEY, select_meter_counters
from meterlake.sources.store import Store
from meterlake.tables import READING_ORDER, READINGS, Table

COUNTER_ENDS = Table(
    "counter_ends",
    f"meter_id bigint, utc_month date, billing_month date, ends array<{EDGE_TYPE}>",
    time_column="utc_month",
    grain="month",
)

_SOURCE_STATE_KEY = "counter_ends_made_from"


def _list_days_in_month(month: date) -> list[date]:
    return [
        month.replace(day=day + 1)
        for day in range(monthrange(month.year, month.month)[1])
    ]


def _refresh_counter_ends(store: Store) -> None:
    cached_versions = store.mark(_SOURCE_STATE_KEY)
    current_versions = store.month_versions(READINGS)
    if cached_versions == current_versions:
        return
    stale_months = stale_days = None
    if cached_versions and cached_versions["seed"] == current_versions["seed"]:
        stale_months = {
            date.fromisoformat(month)
            for month, _ in cached_versions.items() ^ current_versions.items()
        }
        stale_days = [
            day for month in stale_months for day in _list_days_in_month(month)
        ]
    reading = struct(*READING_ORDER, "kwh_import")
    boundary_readings = (
        select_meter_counters(store.read(READINGS, stale_days))
        .groupBy(
            *METER_KEY,
            trunc(clock.utc_day(), "month").alias("utc_month"),
            clock.local_month("ts_utc").alias("billing_month"),
        )
        .agg(array_distinct(array(F.min(reading), F.max(reading))).alias("ends"))
    )
    with store.transaction():
        store.replace(COUNTER_ENDS, boundary_readings, stale_months)
        store.set_mark(_SOURCE_STATE_KEY, current_versions)


def read_billing_readings(store: Store, month: date | None) -> DataFrame:
    """Return a local month's readings plus earlier boundary readings, or all readings if None."""
    if month is None:
        return store.read(READINGS)
    _refresh_counter_ends(store)
    prior_boundaries = store.read(COUNTER_ENDS).filter(col("billing_month") < month)
    month_readings = store.read_between(READINGS, *clock.month_range(month)).filter(
        clock.in_local_month(month)
    )
    return month_readings.unionByName(
        prior_boundaries.select(*METER_KEY, inline("ends")), allowMissingColumns=True
    )
