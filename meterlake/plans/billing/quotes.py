"""Quotes for individual invoices with price overrides. Stored prices are never modified."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from meterlake.functions import clock
from meterlake.functions.amounts import total
from meterlake.operators.joins import lookup, salted_join
from meterlake.plans.billing import deltas
from meterlake.plans.billing.deltas import KWH_COLUMNS, METER_KEY, METER_MONTH_KEY
from meterlake.plans.billing.invoices import energy_cost, with_prices
from meterlake.plans.billing.overrides import with_overrides
from meterlake.tables import FEES


def compute_quotes(
    requests: DataFrame, readings: DataFrame, meters: DataFrame, pricing: DataFrame
) -> DataFrame:
    """Return an ``outcome`` for each 'quote_invoice' request, with amounts only when it is 'ok'."""
    quote_requests = requests.filter(col("request_kind") == "quote_invoice")
    quoted_readings = lookup(
        readings, quote_requests.select(*METER_KEY).distinct(), METER_KEY, "left_semi"
    )
    usage = deltas.aggregate_usage(deltas.summarize_counters_by_day(quoted_readings))

    is_valid_month = col("bill_year").between(1, 9998) & col("bill_month").between(
        1, 12
    )
    outcome = (
        when(col("is_active").isNull(), "meter_not_found")
        .when(col("is_active") == 0, "meter_inactive")
        .when(is_valid_month, "ok")
        .otherwise("bad_month")
    )
    meter_lookup = meters.select(*METER_KEY, "is_active", "multiplier")
    priced = (
        lookup(quote_requests, meter_lookup, METER_KEY, spread_by=["request_id"])
        .withColumns({"outcome": outcome, "billing_month": clock.billing_month()})
        .transform(
            salted_join, usage, METER_MONTH_KEY, "left", spread_by=["request_id"]
        )
        .transform(deltas.with_energy)
        .transform(with_prices, pricing)
        .withColumn("saved_total", total([energy_cost(), *FEES]))
        .withColumn("energy_kwh", F.round(total(KWH_COLUMNS.values()), 3))
        .transform(with_overrides, "body")
    )
    amount_columns = ["energy_kwh", "energy_cost", "invoice_total", "saved_total"]
    is_ok = col("outcome") == "ok"
    return priced.select(
        "request_id",
        "outcome",
        *(when(is_ok, col(name)).alias(name) for name in amount_columns)
    )
