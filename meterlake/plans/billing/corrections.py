"""Invoice corrections for late-arriving historical readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from meterlake.functions import clock
from meterlake.functions.amounts import coalesce_zero
from meterlake.operators.joins import lookup
from meterlake.plans.billing.deltas import (
    METER_KEY,
    METER_MONTH_KEY,
    summarize_counters_by_day,
)
from meterlake.plans.billing.invoices import (
    INVOICES,
    BillingInputs,
    bill,
    meter_months,
    compute_invoices,
)
from meterlake.plans.ingest.files import import_history_files
from meterlake.session import checkpoint_reliably
from meterlake.sources.store import Store, collect_partitions
from meterlake.tables import INVOICE_PRICING, METERS, READINGS, Table

CORRECTIONS = Table(
    "invoice_corrections",
    """meter_id bigint, bill_year int, bill_month int, old_kwh decimal(25,3),
    new_kwh decimal(25,3), old_total decimal(30,2), new_total decimal(30,2),
    correction_eur decimal(31,2)""",
)


def find_affected_invoices(store: Store, inserted: DataFrame) -> BillingInputs:
    """Return billing inputs for the meters and unbilled months in the ``inserted`` readings."""
    readings, meters = store.read_all(READINGS, METERS)
    billed_months = store.written_partitions(INVOICES)
    with_month = inserted.withColumn("billing_month", clock.local_month("ts_utc"))
    unbilled_months = [
        month
        for month in collect_partitions(INVOICES, with_month)
        if month not in billed_months
    ]

    affected_meters = inserted.select(
        *METER_KEY, lit(True).alias("is_touched")
    ).distinct()
    required_readings = lookup(readings, affected_meters, METER_KEY, "left_semi")
    if unbilled_months:
        # A new month needs an invoice for every meter, but later readings do not affect it.
        _, cutoff = clock.month_range(unbilled_months[-1])
        is_before_cutoff = col("ts_utc") < clock.timestamp_literal(cutoff)
        required_readings = readings.filter(is_before_cutoff).unionByName(
            required_readings.filter(~is_before_cutoff)
        )
    months = when(col("is_touched"), lit(billed_months + unbilled_months)).otherwise(
        lit(unbilled_months)
    )
    to_bill = meter_months(
        meters.join(affected_meters, METER_KEY, "left"), months.cast("array<date>")
    )
    return BillingInputs(to_bill, summarize_counters_by_day(required_readings))


def rebill(store: Store, inputs: BillingInputs) -> DataFrame:
    """Recompute invoices, upsert those that changed and record one correction for each."""
    issued_invoices = store.read(INVOICES).select(
        *METER_MONTH_KEY,
        col("periods_kwh").alias("old_kwh"),
        col("invoice_total").alias("old_total"),
    )
    changed_invoices = checkpoint_reliably(
        compute_invoices(inputs, store.read(INVOICE_PRICING))
        .join(issued_invoices, METER_MONTH_KEY, "left")
        .filter("NOT (periods_kwh <=> old_kwh AND invoice_total <=> old_total)")
    )
    corrections = changed_invoices.select(
        "meter_id",
        "bill_year",
        "bill_month",
        "old_kwh",
        col("periods_kwh").alias("new_kwh"),
        "old_total",
        col("invoice_total").alias("new_total"),
        (col("invoice_total") - coalesce_zero("old_total")).alias("correction_eur"),
    )
    if months := collect_partitions(INVOICES, changed_invoices):
        with store.transaction():
            store.upsert(INVOICES, changed_invoices, METER_MONTH_KEY, months)
            store.append(CORRECTIONS, corrections)
    return corrections


def backfill_and_rebill(store: Store, history_lines: DataFrame) -> DataFrame:
    """Import history files and correct the invoices, running billing first if none exist yet."""
    with store.transaction():
        if not store.written_partitions(INVOICES):
            bill(store)
        import_result = import_history_files(store, history_lines)
        return rebill(store, find_affected_invoices(store, import_result.inserted))
