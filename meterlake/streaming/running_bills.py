"""Month-to-date energy and cost, corrected when a late reading splits an earlier counter interval.

The job stores a few summary rows per meter-day. Each micro-batch recomputes only the affected
meter-days, then rebills each affected meter from its earliest affected month onward.
For prior months it needs only the first and last counter readings, which are stored on the bills.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    explode,
    trunc,
)

from meterlake.functions import clock
from meterlake.functions.amounts import total
from meterlake.operators.counters import EDGE_TYPE, SUMMARY_SCHEMA
from meterlake.operators.joins import lookup
from meterlake.plans.billing import deltas
from meterlake.plans.billing.deltas import KWH_COLUMNS, METER_KEY, METER_MONTH_KEY
from meterlake.plans.billing.invoices import energy_cost, with_prices
from meterlake.session import checkpoint_reliably, run_concurrently
from meterlake.sources.store import Store
from meterlake.streaming.day_tables import (
    append_and_compact,
    migrate_to_daily_partitions,
)
from meterlake.streaming.runner import StreamJob
from meterlake.tables import INVOICE_PRICING, METERS, READINGS, Table

LIVE_COUNTERS = Table(
    "live_counters",
    """meter_id bigint, local_date date, ts_utc timestamp_ntz, reading_id bigint,
    kwh_import decimal(14,2)""",
    time_column="local_date",
)
DAY_SUMMARIES = Table(
    "live_day_summaries",
    f"meter_id bigint, local_date date, tariff_period string, {SUMMARY_SCHEMA}",
    time_column="local_date",
)
RUNNING_BILLS = Table(
    "running_bills",
    f"""meter_id bigint, billing_month date, is_due boolean, energy_kwh decimal(25,3),
    energy_cost decimal(30,2), through_ts timestamp_ntz, first {EDGE_TYPE}, last {EDGE_TYPE}""",
    time_column="billing_month",
    grain="month",
)

_METER_DAY_KEY = ["meter_id", "local_date"]


def get_current_bills(store: Store) -> DataFrame:
    """Return energy and cost to date per active meter, for months with a billable interval."""
    bills = store.read(RUNNING_BILLS).filter("is_due")
    return bills.select(
        *METER_KEY, *clock.year_and_month(), "energy_kwh", "energy_cost", "through_ts"
    )


def _summarize_days(
    store: Store, counters: DataFrame, affected_keys: DataFrame, days: Collection[date]
) -> None:
    """Append a batch's counter readings and recompute the summaries of affected meter-days."""
    migrate_to_daily_partitions(store, LIVE_COUNTERS, DAY_SUMMARIES)
    existing_counters = store.read(LIVE_COUNTERS, days)
    full_day_counters = counters.unionByName(
        lookup(existing_counters, affected_keys, _METER_DAY_KEY, "left_semi")
    )
    unchanged_summaries = store.read(DAY_SUMMARIES, days).join(
        affected_keys, _METER_DAY_KEY, "left_anti"
    )
    summaries = unchanged_summaries.unionByName(
        deltas.summarize_counters_by_day(full_day_counters)
    )
    run_concurrently(
        store.spark,
        lambda: append_and_compact(store, LIVE_COUNTERS, counters),
        lambda: store.replace(DAY_SUMMARIES, summaries, days),
    )


def _read_prior_counters(
    store: Store, start_months: DataFrame, first_month: date
) -> DataFrame:
    """Return the first and last counter readings from bills before each meter's ``since`` month.

    The previous month is enough for most meters. Older bills are read only for meters with no
    reading there, or with several at a single timestamp, which might be the meter's earliest.
    """

    def read_boundary_counters(
        months: Collection[date], meters: DataFrame
    ) -> DataFrame:
        bills = (
            store.read(RUNNING_BILLS, months)
            .join(meters, METER_KEY)
            .filter("billing_month < since")
        )
        return bills.select(*METER_KEY, "first", "last")

    billed_months = store.written_partitions(RUNNING_BILLS)
    older_months = [month for month in billed_months if month < first_month][:-1]
    boundaries = read_boundary_counters(
        billed_months[len(older_months) :], start_months
    )
    if older_months:
        resolved_meters = boundaries.filter(
            "first.ts_utc < last.ts_utc OR first = last"
        )
        unresolved_meters = checkpoint_reliably(
            start_months.join(resolved_meters, METER_KEY, "left_anti")
        )
        if not unresolved_meters.isEmpty():
            boundaries = boundaries.union(
                read_boundary_counters(older_months, unresolved_meters)
            )
    return boundaries.select(
        *METER_KEY, explode(array_distinct(array("first", "last"))).alias("edge")
    )


def _recompute_bills(store: Store, affected_keys: DataFrame, first_month: date) -> None:
    """Upsert each affected meter's bills from its earliest affected month onward."""
    days = [
        day for day in store.written_partitions(DAY_SUMMARIES) if day >= first_month
    ]
    months = {day.replace(day=1) for day in days}
    start_months = affected_keys.groupBy(*METER_KEY).agg(
        trunc(F.min("local_date"), "month").alias("since")
    )
    recent_summaries = (
        store.read(DAY_SUMMARIES, days)
        .join(start_months, METER_KEY)
        .filter("local_date >= since")
    )
    prior_counters = _read_prior_counters(store, start_months, first_month)
    # Prior counters have null dates, so they provide the first delta's baseline but are not billed.
    bills = (
        deltas.aggregate_usage(
            recent_summaries.unionByName(prior_counters, allowMissingColumns=True)
        )
        .filter(col("billing_month").isNotNull())
        .join(store.read(METERS), METER_KEY, "left")
        .transform(deltas.with_energy)
        .transform(with_prices, store.read(INVOICE_PRICING))
        .withColumns(
            {
                "is_due": col("is_active").eqNullSafe(1) & (col("steps") > 0),
                "energy_kwh": F.round(total(KWH_COLUMNS.values()), 3),
                "energy_cost": energy_cost(),
            }
        )
    )
    store.upsert(RUNNING_BILLS, bills, METER_MONTH_KEY, months)


def _update_bills(store: Store, readings: DataFrame) -> None:
    counters = deltas.select_meter_counters(readings).withColumn(
        "local_date", clock.local_date("ts_utc")
    )
    affected_keys = checkpoint_reliably(counters.select(*_METER_DAY_KEY).distinct())
    if days := affected_keys.agg(collect_set("local_date")).first()[0]:
        _summarize_days(store, counters, affected_keys, days)
        _recompute_bills(store, affected_keys, min(days).replace(day=1))


MONTH_TO_DATE = StreamJob("month_to_date", READINGS, _update_bills)
