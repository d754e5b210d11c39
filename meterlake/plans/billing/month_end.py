"""Month-end close job: import the daily files, then compute, validate and export slot invoices."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from meterlake.functions import clock
from meterlake.functions.amounts import coalesce_zero
from meterlake.operators.joins import lookup
from meterlake.operators.series import add_previous_reading
from meterlake.plans.billing import slots
from meterlake.plans.dimensions import is_successful_poll
from meterlake.plans.ingest.files import import_day_files
from meterlake.plans.quality.gaps import GAP_THRESHOLD_INTERVALS
from meterlake.session import checkpoint_reliably, run_concurrently
from meterlake.sources.poll_plan import poll_interval
from meterlake.sources.store import Store
from meterlake.sources.text_files import export_csv
from meterlake.tables import (
    ADDRESS_KEY,
    ADMIN_REQUESTS,
    COLLECTORS,
    GATEWAYS,
    INVOICE_PRICING,
    READING_ORDER,
    READINGS,
    Table,
)

SLOT_GAPS = Table(
    "month_end_gaps",
    """collector string, slot_code string, billing_month date, gateway_id bigint, unit_id int,
    gap_start timestamp_ntz, gap_end timestamp_ntz""",
    time_column="billing_month",
    grain="month",
)
CLOSE_FINDINGS = Table(
    "month_end_findings",
    """collector string, slot_code string, billing_month date, previous_end_kwh decimal(24,2),
    start_kwh decimal(24,2), end_kwh decimal(24,2), opening_gap_kwh decimal(25,2),
    jump_kwh decimal(25,2), energy_matches_jump boolean""",
    time_column="billing_month",
    grain="month",
)

_INVOICE_KEY = ["collector", "slot_code", "billing_month"]


def _filter_good_polls_by_address(
    readings: DataFrame, addresses: DataFrame
) -> DataFrame:
    successful_polls = readings.filter(is_successful_poll()).select(
        *ADDRESS_KEY, *READING_ORDER
    )
    return lookup(successful_polls, addresses, ADDRESS_KEY, "inner")


def _get_polls_with_lookback(
    store: Store, recent_readings: DataFrame, addresses: DataFrame, month: date
) -> DataFrame:
    """Return recent successful polls, plus all older ones for addresses with none before ``month``."""
    polls = _filter_good_polls_by_address(recent_readings, addresses)
    start_ts = clock.local_midnight(month)
    covered_addresses = (
        polls.filter(col("ts_utc") < clock.timestamp_literal(start_ts))
        .select(*ADDRESS_KEY)
        .distinct()
    )
    missing_addresses = checkpoint_reliably(
        addresses.join(covered_addresses, ADDRESS_KEY, "left_anti")
    )
    if missing_addresses.isEmpty():
        return polls
    return polls.unionByName(
        _filter_good_polls_by_address(
            store.read_between(READINGS, datetime.min, start_ts), missing_addresses
        )
    )


def _find_reading_gaps(
    store: Store, readings: DataFrame, usage: DataFrame, month: date | None
) -> DataFrame:
    """Find gaps between successful polls that end in a month in which their address is billed."""
    billed_addresses = usage.filter(col("slot_code").isNotNull()).select(
        *_INVOICE_KEY, *ADDRESS_KEY
    )
    addresses = (
        billed_addresses.join(store.read(COLLECTORS), "collector", "left")
        .select(*ADDRESS_KEY, poll_interval().alias("interval_sec"))
        .distinct()
    )
    if month is None:
        polls = _filter_good_polls_by_address(readings, addresses)
    else:
        polls = _get_polls_with_lookback(store, readings, addresses, month)
    gap_seconds = clock.elapsed_seconds("previous.ts_utc", "ts_utc")
    return (
        add_previous_reading(
            polls,
            ADDRESS_KEY,
            where=gap_seconds > col("interval_sec") * GAP_THRESHOLD_INTERVALS,
        )
        .select(
            *ADDRESS_KEY,
            clock.local_month("ts_utc").alias("billing_month"),
            col("previous.ts_utc").alias("gap_start"),
            col("ts_utc").alias("gap_end"),
        )
        .join(billed_addresses, [*ADDRESS_KEY, "billing_month"])
    )


def _add_review_flags(
    store: Store, slot_invoices: DataFrame, months: list[date] | None
) -> DataFrame:
    finding_columns = ["opening_gap_kwh", "energy_matches_jump"]
    gap_counts = (
        store.read(SLOT_GAPS, months)
        .groupBy(*_INVOICE_KEY)
        .agg(count("*").alias("gaps"))
    )
    month = clock.billing_month().alias("billing_month")
    is_valid = (
        col("priced")
        & (coalesce_zero("opening_gap_kwh") == 0)
        & col("energy_matches_jump")
    )
    return (
        slot_invoices.select("*", month)
        .join(
            store.read(CLOSE_FINDINGS, months).select(*_INVOICE_KEY, *finding_columns),
            _INVOICE_KEY,
        )
        .join(gap_counts, _INVOICE_KEY, "left")
        .join(
            store.read(INVOICE_PRICING).select(month, "pricing_id"),
            "billing_month",
            "left",
        )
        .withColumns(
            {"gaps": coalesce_zero("gaps"), "priced": col("pricing_id").isNotNull()}
        )
        .select(
            *slot_invoices.columns,
            *finding_columns,
            "gaps",
            "priced",
            (~is_valid).alias("needs_review"),
        )
    )


def close_month(
    store: Store,
    mapping_lines: DataFrame,
    day_lines: DataFrame,
    output_dir: str,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Import daily files, then export slot invoices for one or all months as CSV to a new directory.

    Every invoice is exported. It is flagged ``needs_review`` if its month has no pricing, its opening
    counter differs from the previous closing counter, or its energy differs from its counter delta.
    """
    month_start = clock.first_of_month(year, month)
    import_day_files(store, day_lines)
    if month_start is None:
        months, month_filter, readings = None, lit(True), store.read(READINGS)
    else:
        months, month_filter = [month_start], col("billing_month") == month_start
        lookback_start = clock.local_midnight(
            (month_start - timedelta(days=1)).replace(day=1)
        )
        readings = store.read_between(
            READINGS, lookback_start, clock.month_range(month_start)[1]
        )

    usage = checkpoint_reliably(
        slots.aggregate_by_address_month(readings, store.read(GATEWAYS), mapping_lines)
    )
    findings = slots.compute_close_findings(usage).withColumn(
        "billing_month", clock.billing_month()
    )
    gaps = _find_reading_gaps(store, readings, usage.filter(month_filter), month_start)
    with store.transaction():
        run_concurrently(
            store.spark,
            lambda: store.replace(SLOT_GAPS, gaps, months),
            lambda: store.replace(
                CLOSE_FINDINGS, findings.filter(month_filter), months
            ),
        )
    pricing_tables = store.read_all(INVOICE_PRICING, ADMIN_REQUESTS)
    slot_invoices = slots.compute_slot_costs(
        usage.filter(month_filter), *pricing_tables
    )
    checked_invoices = checkpoint_reliably(
        _add_review_flags(store, slot_invoices, months)
    )
    export_csv(checked_invoices, output_dir)
    return checked_invoices
