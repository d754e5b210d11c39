"""Invoices as self-contained nested records for downstream systems."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, struct

from meterlake.functions import clock
from meterlake.functions.amounts import format_report, multiplier
from meterlake.functions.tariff import PERIODS
from meterlake.plans.billing import invoices
from meterlake.plans.billing.counter_ends import read_billing_readings
from meterlake.plans.billing.deltas import KWH_COLUMNS, METER_KEY
from meterlake.plans.billing.overrides import COST_COLUMNS, with_overrides
from meterlake.plans.dimensions import display_serial
from meterlake.sources.store import Store
from meterlake.tables import FEES, INVOICE_PRICING, METERS, to_ddl

_DAY_SCHEMA = f"local_date date, {to_ddl(dict.fromkeys([*KWH_COLUMNS.values(), 'total_kwh'], 'double'))}"


def _build_period_line(index: int, period: str) -> Column:
    line = col("lines")[index]
    return struct(
        line.tariff_period,
        *(
            line[name].cast("double").alias(name)
            for name in ("energy_kwh", "max_power_kw")
        ),
        col(invoices.PRICE_COLUMNS[period]).alias("price"),
        col(COST_COLUMNS[period]).alias("cost"),
    )


def build_invoice_records(
    readings: DataFrame,
    meters: DataFrame,
    pricing: DataFrame,
    month: date | None = None,
    overrides: str = "{}",
) -> DataFrame:
    """Build one record per invoice with its meter, counters, line items, daily usage, energy gap and charges.

    ``overrides`` is a JSON object of prices and fees that take precedence over the stored values.
    """
    meter_details = meters.select(
        *METER_KEY, "parking_slot", display_serial().alias("serial")
    )
    detailed_invoices = invoices.build_detailed_invoices(
        readings, meters, pricing, month
    ).join(meter_details, METER_KEY)
    meter_multiplier = multiplier().cast("double").alias("multiplier")
    return format_report(
        with_overrides(detailed_invoices, lit(overrides)),
        *METER_KEY,
        *clock.year_and_month(),
        struct(
            "slot_code", "owner_name", "parking_slot", "serial", meter_multiplier
        ).alias("meter"),
        lit(clock.LOCAL_ZONE).alias("time_zone"),
        "previous_end_kwh",
        "baseline_kwh",
        "end_kwh",
        *invoices.build_span_gap_columns(),
        array(*map(_build_period_line, range(len(PERIODS)), PERIODS)).alias(
            "period_lines"
        ),
        col("days").cast(f"array<struct<{_DAY_SCHEMA}>>"),
        "energy_cost",
        *FEES,
        "invoice_total",
    )


def export_invoice_records(
    store: Store, output_dir: str, year: int | None = None, month: int | None = None
) -> DataFrame:
    """Write invoice records as JSON Lines to a new directory, partitioned by month, and read them back."""
    month_start = clock.first_of_month(year, month)
    tables = read_billing_readings(store, month_start), *store.read_all(
        METERS, INVOICE_PRICING
    )
    records = build_invoice_records(*tables, month_start)
    rebalanced = records.withColumn("month", clock.billing_month()).hint(
        "rebalance", "month"
    )
    rebalanced.write.partitionBy("month").json(str(output_dir), ignoreNullFields=False)
    return (
        store.spark.read.schema(records.schema)
        .json(str(output_dir))
        .select(records.columns)
    )


def get_invoice_record(
    store: Store, meter_id: int, year: int, month: int, overrides: str = "{}"
) -> DataFrame:
    """Return the invoice record for one active meter and month."""
    month_start = clock.first_of_month(year, month)
    meter_filter = col("meter_id") == meter_id
    meter = store.read(METERS).filter(meter_filter)
    if meter.filter("is_active = 1").isEmpty():
        raise ValueError(
            f"meter {meter_id} is {'unknown' if meter.isEmpty() else 'inactive'}"
        )
    readings = read_billing_readings(store, month_start).filter(meter_filter)
    return build_invoice_records(
        readings, meter, store.read(INVOICE_PRICING), month_start, overrides
    )
