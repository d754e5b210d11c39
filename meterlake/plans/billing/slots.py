"""Billing by parking slot, for sites that keep their mapping in match-key files.

Unlike meter invoices, slot invoices use only successful polls, group readings by address, apply
no multiplier and process each month independently.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    lag,
    try_divide,
    when,
)

from meterlake.functions import clock
from meterlake.functions.amounts import coalesce_zero, total
from meterlake.functions.json_values import json_number, parse_json_object, member
from meterlake.functions.tariff import PERIODS, period_columns, with_tariff
from meterlake.operators.counters import aggregate_steps
from meterlake.operators.joins import salted_join
from meterlake.operators.ordering import get_last_per_key
from meterlake.plans.billing.deltas import KWH_COLUMNS, sum_rise_by_period
from meterlake.plans.billing.invoices import PRICE_COLUMNS, with_prices
from meterlake.plans.dimensions import MIN_CONSUMPTION_KWH, filter_valid_counters
from meterlake.session import checkpoint_reliably
from meterlake.sources.mappings import get_latest_by_address
from meterlake.sources.store import Store
from meterlake.sources.text_files import export_csv
from meterlake.tables import (
    ADDRESS_KEY,
    ADMIN_REQUESTS,
    ENDPOINT_KEY,
    GATEWAYS,
    INVOICE_PRICING,
    READINGS,
)

_SITE_MONTH_KEY = ["collector", "billing_month"]
_SLOT_KEY = ["collector", "slot_code"]
_ENERGY_COLUMNS = ["start_kwh", "end_kwh", *KWH_COLUMNS.values(), "energy_kwh"]
_EXCESS_COLUMNS = period_columns("excess")
_KWH_TYPE = "decimal(24,2)"


def aggregate_by_address_month(
    readings: DataFrame,
    gateways: DataFrame,
    mapping_lines: DataFrame,
    month: date | None = None,
) -> DataFrame:
    """Return the energy totals and slot for each address and ``billing_month`` with consumption."""
    counters = filter_valid_counters(readings)
    if month is not None:
        counters = counters.filter(clock.in_local_month(month))
    series_key = [*ADDRESS_KEY, "billing_month"]
    slots = get_latest_by_address(mapping_lines, "match_key", *_SLOT_KEY)
    return (
        aggregate_steps(
            with_tariff(counters), series_key, by=["tariff_period"], day="local_date"
        )
        .groupBy(*series_key)
        .agg(
            F.min("first")["kwh_import"].alias("start_kwh"),
            F.max("last")["kwh_import"].alias("end_kwh"),
            *sum_rise_by_period(KWH_COLUMNS),
            F.sum("rise").alias("energy_kwh"),
        )
        .filter(col("energy_kwh") >= MIN_CONSUMPTION_KWH)
        .join(gateways.select("gateway_id", *ENDPOINT_KEY), "gateway_id", "left")
        .join(slots, [*ENDPOINT_KEY, "unit_id"], "left")
    )


def compute_consumption_by_address(
    readings: DataFrame,
    gateways: DataFrame,
    mapping_lines: DataFrame,
    month: date | None = None,
) -> DataFrame:
    """Return energy per address, local month and period, labelled by slot, excluding idle months."""
    return aggregate_by_address_month(readings, gateways, mapping_lines, month).select(
        *ADDRESS_KEY,
        *clock.year_and_month(),
        *_SLOT_KEY,
        *_ENERGY_COLUMNS,
        (col("end_kwh") - col("start_kwh") == col("energy_kwh")).alias("consistent"),
    )


def _aggregate_by_slot_month(consumption: DataFrame) -> DataFrame:
    return (
        consumption.filter(col("slot_code").isNotNull())
        .groupBy(*_SLOT_KEY, "billing_month")
        .agg(*(F.sum(name).cast(_KWH_TYPE).alias(name) for name in _ENERGY_COLUMNS))
    )


def _get_latest_excess_costs(requests: DataFrame) -> DataFrame:
    """Return the excess-power cost per period from each site-month's latest parseable request."""
    valid_requests = (
        requests.filter(col("request_kind") == "set_excess_power")
        .filter(parse_json_object("body").isNotNull())
        .select(
            "collector",
            clock.billing_month().alias("billing_month"),
            "request_id",
            "body",
        )
    )
    latest = get_last_per_key(valid_requests, _SITE_MONTH_KEY, ["request_id"])
    return latest.withColumn("amounts", parse_json_object("body")).select(
        *_SITE_MONTH_KEY,
        *(
            json_number(member("amounts", name), "double").alias(name)
            for name in _EXCESS_COLUMNS.values()
        ),
    )


def compute_slot_invoices(
    readings: DataFrame,
    gateways: DataFrame,
    mapping_lines: DataFrame,
    pricing: DataFrame,
    requests: DataFrame,
    month: date | None = None,
) -> DataFrame:
    """Aggregate the readings and apply `compute_slot_costs`, for one month or all months."""
    return compute_slot_costs(
        aggregate_by_address_month(readings, gateways, mapping_lines, month),
        pricing,
        requests,
    )


def compute_slot_costs(
    consumption: DataFrame, pricing: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compute each slot's energy cost and its share of the site's fees and excess-power cost.

    Fees are split equally, and each period's excess cost is prorated by energy used in that period.
    Amounts are not rounded, so the shares sum to the site totals.
    """
    slots = checkpoint_reliably(_aggregate_by_slot_month(consumption))
    sites = slots.groupBy(*_SITE_MONTH_KEY).agg(
        count("*").alias("slots"),
        *(F.sum(name).alias(f"site_{name}") for name in KWH_COLUMNS.values()),
    )
    sites = with_prices(sites, pricing).join(
        _get_latest_excess_costs(requests), _SITE_MONTH_KEY, "left"
    )

    def prorate_excess_cost(period: str) -> Column:
        slot_kwh, site_kwh = (
            col(f"{prefix}{KWH_COLUMNS[period]}").cast("double")
            for prefix in ("", "site_")
        )
        return coalesce_zero(_EXCESS_COLUMNS[period]) * coalesce(
            try_divide(slot_kwh, site_kwh), 1 / col("slots")
        )

    costs = (
        (col(KWH_COLUMNS[p]) * col(PRICE_COLUMNS[p])).cast("decimal(32,8)")
        for p in PERIODS
    )
    amounts = {
        "energy_eur": total(costs).cast("double"),
        "capacity_eur": col("capacity_fee").cast("double") / col("slots"),
        "admin_eur": col("admin_fee").cast("double") / col("slots"),
        "excess_eur": total(map(prorate_excess_cost, PERIODS)),
    }
    return (
        salted_join(slots, sites, _SITE_MONTH_KEY, "inner", spread_by=["slot_code"])
        .withColumns(amounts)
        .select(*_SLOT_KEY, *clock.year_and_month(), *_ENERGY_COLUMNS, *amounts)
        .withColumn("total_eur", total(amounts))
    )


def run_month_close_checks(
    readings: DataFrame, gateways: DataFrame, mapping_lines: DataFrame
) -> DataFrame:
    """Aggregate all readings and apply `compute_close_findings`."""
    return compute_close_findings(
        aggregate_by_address_month(readings, gateways, mapping_lines)
    )


def compute_close_findings(consumption: DataFrame) -> DataFrame:
    """Check that each slot-month opens at the prior month's close and its energy equals end minus start."""
    slot_window = Window.partitionBy(*_SLOT_KEY).orderBy("billing_month")
    is_consecutive = lag("billing_month").over(slot_window) == add_months(
        "billing_month", -1
    )
    opening_gap = col("start_kwh") - col("previous_end_kwh")
    counter_delta = col("end_kwh") - col("start_kwh")
    return (
        _aggregate_by_slot_month(consumption)
        .withColumn(
            "previous_end_kwh", when(is_consecutive, lag("end_kwh").over(slot_window))
        )
        .select(
            *_SLOT_KEY,
            *clock.year_and_month(),
            "previous_end_kwh",
            "start_kwh",
            "end_kwh",
            "energy_kwh",
            opening_gap.alias("opening_gap_kwh"),
            counter_delta.alias("jump_kwh"),
            (opening_gap == 0).alias("starts_at_previous_end"),
            (col("energy_kwh") == counter_delta).alias("energy_matches_jump"),
        )
    )


def _read_month_readings(store: Store, month: date | None) -> DataFrame:
    if month is None:
        return store.read(READINGS)
    return store.read_between(READINGS, *clock.month_range(month))


def _export_csv(df: DataFrame, folder: str) -> DataFrame:
    df = checkpoint_reliably(df)
    export_csv(df, folder)
    return df


def export_consumption(
    store: Store,
    mapping_lines: DataFrame,
    folder: str,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Export `compute_consumption_by_address` as CSV to a new folder, for one month or all months."""
    first_day = clock.first_of_month(year, month)
    readings = _read_month_readings(store, first_day)
    gateways = store.read(GATEWAYS)
    return _export_csv(
        compute_consumption_by_address(readings, gateways, mapping_lines, first_day),
        folder,
    )


def export_slot_invoices(
    store: Store,
    mapping_lines: DataFrame,
    folder: str,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Export `compute_slot_invoices` as CSV to a new folder, for one month or all months."""
    first_day = clock.first_of_month(year, month)
    invoices = compute_slot_invoices(
        _read_month_readings(store, first_day),
        store.read(GATEWAYS),
        mapping_lines,
        *store.read_all(INVOICE_PRICING, ADMIN_REQUESTS),
        first_day,
    )
    return _export_csv(invoices, folder)
