"""Billing queries over a data directory. Jobs that write use a branch, leaving the source unchanged."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions import clock
from meterlake.functions.amounts import format_report
from meterlake.functions.tariff import with_tariff
from meterlake.plans.billing import (
    analysis,
    corrections,
    deltas,
    documents,
    invoices,
    month_end,
    quotes,
    records,
    slots,
)
from meterlake.session import new_scratch_path
from meterlake.sources.store import Store
from meterlake.tables import (
    ADMIN_REQUESTS,
    CSV_LINES,
    GATEWAYS,
    INVOICE_PRICING,
    MAPPING_LINES,
    METERS,
    READINGS,
)


def monthly_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill every active meter for every month with readings and write invoices partitioned by month."""
    return format_report(
        invoices.bill(Store.open(spark, data_dir).branch()).drop("billing_month")
    )


def invoice_daily_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's energy per local day and tariff period."""
    tables = Store.open(spark, data_dir).read_all(READINGS, METERS)
    return format_report(
        invoices.compute_daily_breakdown(invoices.BillingInputs.of(*tables))
    )


def invoice_period_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's six period line items with energy, maximum power, price and cost."""
    tables = Store.open(spark, data_dir).read_all(READINGS, METERS, INVOICE_PRICING)
    return format_report(invoices.period_lines(*tables))


def invoice_span_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each invoice's counter span with its total across tariff periods."""
    tables = Store.open(spark, data_dir).read_all(READINGS, METERS)
    return format_report(
        invoices.check_counter_spans(invoices.BillingInputs.of(*tables))
    )


def invoicing_meter_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the meters to invoice, numbered in print order."""
    return invoices.assign_print_order(Store.open(spark, data_dir).read(METERS)).select(
        "meter_id",
        "list_no",
        "slot_code",
        "owner_name",
        "parking_slot",
        "serial",
        "invoice_label",
    )


def invoice_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an invoice quote for each quote request, applying its price overrides."""
    tables = Store.open(spark, data_dir).read_all(
        ADMIN_REQUESTS, READINGS, METERS, INVOICE_PRICING
    )
    return format_report(quotes.compute_quotes(*tables))


def invoice_print_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write printable HTML invoices in slot order, and return each one as a document."""
    tables = Store.open(spark, data_dir).read_all(READINGS, METERS, INVOICE_PRICING)
    return format_report(
        documents.print_invoices(*tables, new_scratch_path(spark, "invoices"))
    )


def invoice_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each invoice as a JSON document and return the records read back from the output."""
    return records.export_invoice_records(
        Store.open(spark, data_dir), new_scratch_path(spark, "invoice-records")
    )


def billing_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every billable counter delta with its local time and tariff period."""
    steps = deltas.compute_billable_steps(
        *Store.open(spark, data_dir).read_all(READINGS, METERS)
    )
    local_ts = clock.local_time("ts_utc").alias("local_ts")
    id_columns = ["reading_id", "meter_id", "previous_ts", "ts_utc"]
    return format_report(
        with_tariff(steps), *id_columns, local_ts, "tariff_period", "delta_kwh"
    )


def tariff_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every local hour with its holiday flag, tariff period and reading count."""
    return analysis.build_tariff_calendar(Store.open(spark, data_dir).read(READINGS))


def consumption_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return energy per month and tariff period for each address with consumption."""
    store = Store.open(spark, data_dir)
    output_dir = new_scratch_path(spark, "consumption")
    return format_report(
        slots.export_consumption(store, store.read(MAPPING_LINES), output_dir)
    )


def slot_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return each parking slot's monthly invoice with its share of the site's costs."""
    store = Store.open(spark, data_dir)
    output_dir = new_scratch_path(spark, "slot-invoices")
    return format_report(
        slots.export_slot_invoices(store, store.read(MAPPING_LINES), output_dir)
    )


def month_close_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each slot's counter continuity across months and its billed energy against the counter delta."""
    tables = Store.open(spark, data_dir).read_all(READINGS, GATEWAYS, MAPPING_LINES)
    return format_report(slots.run_month_close_checks(*tables))


def month_end_billing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the daily files, bill every slot and flag the invoices that need review."""
    store = Store.open(spark, data_dir).branch()
    output_dir = new_scratch_path(spark, "month-end")
    return format_report(
        month_end.close_month(
            store, *store.read_all(MAPPING_LINES, CSV_LINES), output_dir
        ),
        "collector",
        "slot_code",
        "bill_year",
        "bill_month",
        "energy_kwh",
        "total_eur",
        "opening_gap_kwh",
        "energy_matches_jump",
        "gaps",
        "priced",
        "needs_review",
    )


def rebill_after_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run billing, backfill the historical files, then rebill and return the corrections."""
    store = Store.open(spark, data_dir).branch()
    return format_report(corrections.backfill_and_rebill(store, store.read(CSV_LINES)))


def unbilled_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed and unbilled energy per gateway and month."""
    tables = Store.open(spark, data_dir).read_all(READINGS, METERS)
    return format_report(analysis.compute_energy_by_billability(*tables))


def gateway_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gateway's coincident peak demand per month and tariff period."""
    return format_report(
        analysis.compute_peak_demand(
            *Store.open(spark, data_dir).read_all(READINGS, METERS)
        )
    )


def prorated_period_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how polling gaps shift energy between tariff periods and months."""
    tables = Store.open(spark, data_dir).read_all(READINGS, METERS)
    return format_report(analysis.compute_prorated_energy(*tables))
