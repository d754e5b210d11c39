"""Exact arithmetic on energy and money. Values stay decimal until a report is returned."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DecimalType

from meterlake.functions import ColumnOrName, as_column

# Precision is capped so that multiplying by a price keeps scale 12 within the 38-digit limit.
ENERGY_TYPE = "decimal(25,6)"


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(columns: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, map(as_column, columns))


def multiplier() -> Column:
    """Return the meter's ``multiplier``, defaulting to 1 if null. A value of 0 is preserved."""
    return coalesce("multiplier", lit(1).cast("decimal(1,0)"))


def metered_energy(counter_delta: ColumnOrName) -> Column:
    """Multiply a counter delta by the meter's multiplier, without rounding."""
    return (as_column(counter_delta).cast("decimal(24,2)") * multiplier()).cast(
        ENERGY_TYPE
    )


def format_report(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select the given columns (default: all) and cast decimals to doubles for presentation."""
    df = df.select(*columns) if columns else df
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
