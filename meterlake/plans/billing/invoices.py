"""Monthly invoices for all active meters, with line items, daily breakdowns and reconciliation."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    last,
    last_day,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    trunc,
    when,
)

from meterlake.functions import ColumnOrName, as_column, clock
from meterlake.functions.amounts import metered_energy, multiplier, coalesce_zero, total
from meterlake.functions.tariff import PERIODS, period_columns, with_tariff
from meterlake.operators.ordering import add_global_row_number
from meterlake.operators.sizing import spread_for_expansion
from meterlake.plans.billing import deltas
from meterlake.plans.billing.counter_ends import read_billing_readings
from meterlake.plans.billing.deltas import KWH_COLUMNS, METER_MONTH_KEY
from meterlake.plans.dimensions import active_meters, display_serial
from meterlake.session import checkpoint_reliably, run_concurrently
from meterlake.sources.store import Store
from meterlake.tables import FEES, INVOICE_PRICING, METERS, PRICES, Table, to_ddl

PRICE_COLUMNS = period_columns("price")

_INVOICE_COLUMNS = {
    "meter_id": "bigint",
    "billing_month": "date",
    "bill_year": "int",
    "bill_month": "int",
    "slot_code": "string",
    "owner_name": "string",
    **dict.fromkeys(["previous_end_kwh", "baseline_kwh", "end_kwh"], "decimal(14,2)"),
    **dict.fromkeys(
        [*KWH_COLUMNS.values(), "periods_kwh", "span_kwh"], "decimal(25,3)"
    ),
    **dict.fromkeys(["energy_cost", *FEES, "invoice_total"], "decimal(30,2)"),
}
INVOICES = Table(
    "invoices", to_ddl(_INVOICE_COLUMNS), time_column="billing_month", grain="month"
)


def with_prices(rows: DataFrame, pricing: DataFrame) -> DataFrame:
    """Add the prices and fees for each row's ``billing_month``, defaulting to zero if missing."""
    # One row per calendar month, so the broadcast size is independent of the number of meters.
    month = clock.billing_month().alias("billing_month")
    monthly_pricing = broadcast(pricing.select(month, *PRICES, *FEES))
    priced = rows.join(monthly_pricing, "billing_month", "left")
    return priced.withColumns({name: coalesce_zero(name) for name in FEES}).withColumns(
        {
            name: coalesce_zero(name).cast(data_type)
            for name, data_type in PRICES.items()
        }
    )


def get_month_pricing(
    pricing: DataFrame, month: date, overrides: Mapping[str, Decimal] | None = None
) -> DataFrame:
    """Return one month's pricing row with ``overrides`` applied. Missing amounts default to zero."""
    overrides = overrides or {}
    if unknown_keys := set(overrides) - {*PRICES, *FEES}:
        raise ValueError(f"not a price or fee: {', '.join(sorted(unknown_keys))}")
    month_df = pricing.sparkSession.range(1).select(lit(month).alias("billing_month"))
    amounts = (
        lit(overrides.get(name, col(name))).cast(data_type).alias(name)
        for name, data_type in (PRICES | FEES).items()
    )
    return with_prices(month_df, pricing).select(*clock.year_and_month(), *amounts)


def compute_period_cost(energy: ColumnOrName, price: ColumnOrName) -> Column:
    """Multiply a period's unrounded energy by its price and round to cents."""
    return F.round(as_column(energy) * as_column(price), 2).cast("decimal(28,2)")


def energy_cost(prices: Mapping[str, ColumnOrName] = PRICE_COLUMNS) -> Column:
    """Sum the costs of the six tariff periods."""
    return total(
        compute_period_cost(KWH_COLUMNS[period], prices[period]) for period in PERIODS
    )


def invoice_label() -> Column:
    """Return the meter's invoice label: its slot code, falling back to "Meter <id>"."""
    fallback_label = concat(lit("Meter "), col("meter_id").cast("string"))
    return when(col("slot_code") != "", col("slot_code")).otherwise(fallback_label)


def assign_print_order(meters: DataFrame) -> DataFrame:
    """Return the active meters with a row number ``list_no``, ordered by slot code."""
    billable_meters = active_meters(meters).select(
        "meter_id",
        "slot_code",
        "owner_name",
        "parking_slot",
        display_serial().alias("serial"),
        invoice_label().alias("invoice_label"),
    )
    return add_global_row_number(billable_meters, ["slot_code", "meter_id"], "list_no")


def _get_billing_months(readings: DataFrame, month: date | None) -> Column:
    """Return an array containing ``month``, or every local month with readings if it is None."""
    if month is not None:
        return array(lit(month))
    months = readings.select(clock.local_month("ts_utc").alias("month")).distinct()
    return months.agg(collect_list("month")).scalar()


def meter_months(meters: DataFrame, months: Column) -> DataFrame:
    """Return one row per active meter and ``billing_month`` in the ``months`` array."""
    meter_columns = ["meter_id", "slot_code", "owner_name", "multiplier"]
    return active_meters(meters).select(
        *meter_columns, explode(months).alias("billing_month")
    )


@dataclass(frozen=True)
class BillingInputs:
    """Inputs to the invoice calculation: the meter-months to bill and the counter summaries."""

    meter_months: DataFrame
    summaries: DataFrame

    @classmethod
    def of(
        cls, readings: DataFrame, meters: DataFrame, month: date | None = None
    ) -> Self:
        """Build the inputs to bill active meters for ``month``, or for all months if it is None."""
        summaries = deltas.summarize_counters_by_day(
            deltas.select_counters_for_month(readings, month)
        )
        return cls(
            meter_months(meters, _get_billing_months(readings, month)), summaries
        )


def compute_invoice_energy(inputs: BillingInputs) -> DataFrame:
    """Compute opening and closing counters and unrounded energy per active meter and billing month."""
    usage = deltas.aggregate_usage(inputs.summaries)
    billed_months = inputs.meter_months.withColumn("is_billed", lit(True))
    prior_months_window = (
        Window.partitionBy("meter_id")
        .orderBy("billing_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span_kwh = metered_energy(col("end_kwh") - col("baseline_kwh"))
    return (
        billed_months.join(usage, METER_MONTH_KEY, "full")
        .withColumns(
            {"first_kwh": col("first.kwh_import"), "end_kwh": col("last.kwh_import")}
        )
        .withColumn(
            "previous_end_kwh",
            last("end_kwh", ignorenulls=True).over(prior_months_window),
        )
        .filter("is_billed")
        .withColumn("baseline_kwh", coalesce("previous_end_kwh", "first_kwh"))
        .transform(deltas.with_energy)
        .withColumns(
            {
                "periods_kwh": total(KWH_COLUMNS.values()),
                "span_kwh": greatest(span_kwh, lit(0)),
            }
        )
    )


def compute_invoices(inputs: BillingInputs, pricing: DataFrame) -> DataFrame:
    """Compute the rows of the `INVOICES` table. Fees apply even to meters without readings."""
    priced = (
        with_prices(compute_invoice_energy(inputs), pricing)
        .withColumn("energy_cost", energy_cost())
        .withColumn("invoice_total", total(["energy_cost", *FEES]))
        .select("*", *clock.year_and_month())
    )
    return INVOICES.conformed(priced)


def invoices(
    readings: DataFrame,
    meters: DataFrame,
    pricing: DataFrame,
    month: date | None = None,
) -> DataFrame:
    """Return one invoice per active meter, for one month or for every month with readings."""
    return compute_invoices(BillingInputs.of(readings, meters, month), pricing)


def bill(store: Store, year: int | None = None, month: int | None = None) -> DataFrame:
    """Write invoices for one month, overwriting only that partition, or for all months."""
    month_start = clock.first_of_month(year, month)
    months = None if month_start is None else [month_start]
    readings = read_billing_readings(store, month_start)
    invoices_df = invoices(
        readings, *store.read_all(METERS, INVOICE_PRICING), month_start
    )
    store.replace(INVOICES, invoices_df, months)
    return store.read(INVOICES, months)


def compute_power_min_max(readings: DataFrame, month: date | None = None) -> DataFrame:
    """Build a map from tariff period to minimum and maximum power for each meter and month."""
    power_readings = readings.filter(
        col("meter_id").isNotNull() & col("power_kw").isNotNull()
    )
    if month is not None:
        power_readings = power_readings.filter(clock.in_local_month(month))
    power_by_period = map_from_entries(
        collect_list(struct("tariff_period", "extremes"))
    )
    return (
        with_tariff(power_readings)
        .groupBy(*METER_MONTH_KEY, "tariff_period")
        .agg(array(F.min("power_kw"), F.max("power_kw")).alias("extremes"))
        .groupBy(*METER_MONTH_KEY)
        .agg(power_by_period.alias("power"))
    )


def build_itemized_invoices(
    inputs: BillingInputs, power_min_max: DataFrame, pricing: DataFrame
) -> DataFrame:
    """Extend `compute_invoice_energy` with prices, fees and ``lines``, an array of six period line items."""

    def build_line_item(period: str) -> Column:
        # A negative multiplier turns the minimum power into the maximum.
        scaled_bounds = (col("power")[period][index] * multiplier() for index in (0, 1))
        return struct(
            lit(period).alias("tariff_period"),
            F.round(KWH_COLUMNS[period], 3).alias("energy_kwh"),
            F.round(greatest(*scaled_bounds, lit(0)), 3).alias("max_power_kw"),
            col(PRICE_COLUMNS[period]).alias("price"),
            compute_period_cost(KWH_COLUMNS[period], PRICE_COLUMNS[period]).alias(
                "cost"
            ),
        )

    with_power = with_prices(compute_invoice_energy(inputs), pricing).join(
        power_min_max, METER_MONTH_KEY, "left"
    )
    return with_power.withColumn("lines", array(*map(build_line_item, PERIODS))).drop(
        "power"
    )


def period_lines(
    readings: DataFrame,
    meters: DataFrame,
    pricing: DataFrame,
    month: date | None = None,
) -> DataFrame:
    """Return six rows per invoice, with each tariff period's energy, maximum power, price and cost."""
    inputs = BillingInputs.of(readings, meters, month)
    itemized = build_itemized_invoices(
        inputs, compute_power_min_max(readings, month), pricing
    )
    return itemized.select("meter_id", *clock.year_and_month(), inline("lines"))


def compute_daily_breakdown(inputs: BillingInputs) -> DataFrame:
    """Compute each invoice's energy per local day and period. The total sums the rounded values."""
    daily_usage = deltas.aggregate_usage(inputs.summaries, per="local_date")
    days = sequence("billing_month", last_day("billing_month"))
    return (
        spread_for_expansion(inputs.meter_months)
        .withColumn("local_date", explode(days))
        .join(daily_usage, ["meter_id", "local_date"], "left")
        .transform(deltas.with_energy)
        .select(
            "meter_id",
            "local_date",
            *(F.round(name, 3).alias(name) for name in KWH_COLUMNS.values()),
        )
        .withColumn("total_kwh", total(KWH_COLUMNS.values()))
    )


def build_detailed_invoices(
    readings: DataFrame,
    meters: DataFrame,
    pricing: DataFrame,
    month: date | None = None,
) -> DataFrame:
    """Extend `build_itemized_invoices` with ``days``, an array of `compute_daily_breakdown` rows."""
    lazy_inputs = BillingInputs.of(readings, meters, month)
    checkpointed = run_concurrently(
        readings.sparkSession,
        lambda: checkpoint_reliably(lazy_inputs.meter_months),
        lambda: checkpoint_reliably(lazy_inputs.summaries),
    )
    inputs = BillingInputs(*checkpointed)
    day_struct = struct("local_date", *KWH_COLUMNS.values(), "total_kwh")
    daily_breakdown = (
        compute_daily_breakdown(inputs)
        .groupBy("meter_id", trunc("local_date", "month").alias("billing_month"))
        .agg(sort_array(collect_list(day_struct)).alias("days"))
    )
    itemized = build_itemized_invoices(
        inputs, compute_power_min_max(readings, month), pricing
    )
    return itemized.join(daily_breakdown, METER_MONTH_KEY)


def build_span_gap_columns() -> list[Column]:
    """Return rounded columns for the counter span, the period total and their difference ``gap_kwh``."""
    return [
        F.round("span_kwh", 3).alias("span_kwh"),
        F.round("periods_kwh", 3).alias("periods_kwh"),
        F.round(col("span_kwh") - col("periods_kwh"), 6).alias("gap_kwh"),
    ]


def check_counter_spans(inputs: BillingInputs) -> DataFrame:
    """Reconcile each invoice's counter span with its period total; they differ after a counter decrease."""
    baseline_source = (
        when(col("previous_end_kwh").isNotNull(), "previous")
        .when(col("first_kwh").isNotNull(), "first")
        .otherwise("none")
    )
    return compute_invoice_energy(inputs).select(
        "meter_id",
        *clock.year_and_month(),
        baseline_source.alias("baseline_source"),
        coalesce_zero("counters").alias("counters"),
        coalesce_zero("falls").alias("falls"),
        *build_span_gap_columns(),
    )
