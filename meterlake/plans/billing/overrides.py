"""Invoice charges with price and fee overrides from a JSON object.

Overrides are not persisted, so they can have any magnitude and keep 18 decimal places. Amounts are
exact up to 10**20 euros; larger ones fall back to doubles, which lack cent precision at that size.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    struct,
    transform,
    try_add,
    try_multiply,
    when,
)

from meterlake.functions import ColumnOrName
from meterlake.functions.amounts import total
from meterlake.functions.json_values import json_number, parse_json_object, member
from meterlake.functions.tariff import PERIODS, period_columns
from meterlake.operators.parsing import with_parsed
from meterlake.plans.billing.deltas import KWH_COLUMNS
from meterlake.plans.billing.invoices import PRICE_COLUMNS
from meterlake.tables import FEES, PRICES

COST_COLUMNS = period_columns("cost")


def _build_amount_struct(decimal_value: Column, double_value: Column) -> Column:
    """Build a struct of an amount as a decimal (``exact``, null on overflow) and a double (``rough``)."""
    return struct(
        decimal_value.alias("exact"),
        coalesce(decimal_value.cast("double"), double_value).alias("rough"),
    )


def _truncate_decimals(value: Column, scale: int) -> Column:
    """Truncate ``value`` towards zero to ``scale`` decimal places."""
    return value - value % lit(Decimal(1).scaleb(-scale))


def _compute_exact_cost(energy: Column, price: Column) -> Column:
    """Multiply energy by price, rounding half up to cents, using partial products that fit 38 digits.

    The partial products share a sign, so truncating far below a cent cannot change the rounding.
    """
    price_fraction = (price % 1).cast("decimal(18,18)")
    fraction_product = _truncate_decimals(
        (energy % 1).cast("decimal(6,6)") * price_fraction, 18
    ).cast("decimal(18,18)")
    fractional_price_cost = (
        _truncate_decimals(energy, 0).cast("decimal(19,0)") * price_fraction
    ).cast("decimal(37,18)") + fraction_product
    integer_price_cost = try_multiply(
        energy, _truncate_decimals(price, 0).cast("decimal(20,0)")
    )
    product = try_add(
        integer_price_cost,
        _truncate_decimals(fractional_price_cost, 6).cast("decimal(26,6)"),
    )
    return F.round(product, 2).try_cast("decimal(22,2)")


def with_overrides(invoices: DataFrame, body: ColumnOrName) -> DataFrame:
    """Set prices, fees, ``p1_cost`` to ``p6_cost``, ``energy_cost`` and ``invoice_total``.

    ``invoices`` must contain unrounded energy and the stored prices and fees. Each JSON number in
    ``body`` overrides the amount of the same name; other values are ignored. All results are doubles.
    """

    def resolve_amounts(document: Column) -> dict[str, Column]:
        def resolve_amount(name: str) -> Column:
            decimal_value, double_value = (
                json_number(member(document, name), data_type)
                for data_type in ("decimal(38,18)", "double")
            )
            return _build_amount_struct(
                when(double_value.isNull(), col(name)).otherwise(decimal_value),
                double_value,
            )

        return {f"chosen_{name}": resolve_amount(name) for name in (*PRICES, *FEES)}

    def compute_line_cost(line: Column) -> Column:
        return _build_amount_struct(
            _compute_exact_cost(line.kwh, line.price.exact), line.kwh * line.price.rough
        )

    lines = (
        struct(
            col(KWH_COLUMNS[p]).alias("kwh"),
            col(f"chosen_{PRICE_COLUMNS[p]}").alias("price"),
        )
        for p in PERIODS
    )
    costs = [col("costs")[index] for index in range(len(PERIODS))]
    fees = [col(f"chosen_{name}") for name in FEES]
    energy_cost = _build_amount_struct(
        total(cost.exact for cost in costs), total(cost.rough for cost in costs)
    )
    exact_charges = [
        energy_cost.exact.try_cast("decimal(22,2)"),
        *(fee.exact.try_cast("decimal(36,16)") for fee in fees),
    ]
    invoice_total = _build_amount_struct(
        F.round(total(exact_charges), 2),
        total(charge.rough for charge in [energy_cost, *fees]),
    )
    output_amounts = {name: col(f"chosen_{name}") for name in (*PRICES, *FEES)}
    output_amounts |= dict(zip(COST_COLUMNS.values(), costs)) | {
        "energy_cost": energy_cost,
        "invoice_total": invoice_total,
    }
    return (
        with_parsed(invoices, parse_json_object(body), resolve_amounts)
        .withColumn("costs", transform(array(*lines), compute_line_cost))
        .withColumns({name: amount.rough for name, amount in output_amounts.items()})
        .drop("costs", *(f"chosen_{name}" for name in (*PRICES, *FEES)))
    )
