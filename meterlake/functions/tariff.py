"""The Spanish six-period access tariff (3.0TD) as column expressions."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    floor,
    lit,
    make_date,
    month,
    next_day,
    pmod,
    trunc,
    weekday,
    when,
)

from meterlake.functions import ColumnOrName, as_column, clock

PERIODS = ("P1", "P2", "P3", "P4", "P5", "P6")
OFF_PEAK = "P6"

# National holidays with a fixed date, as (month, day). Good Friday is the only movable one.
FIXED_HOLIDAYS = (
    (1, 1),
    (1, 6),
    (5, 1),
    (8, 15),
    (10, 12),
    (11, 1),
    (12, 6),
    (12, 8),
    (12, 25),
)

# Local hours on working days. Night hours are off-peak; hours in neither list are shoulder hours.
NIGHT_HOURS = (0, 1, 2, 3, 4, 5, 6, 7)
PEAK_HOURS = (10, 11, 12, 13, 18, 19, 20, 21)

# Tariff seasons, as (months, peak period, shoulder period).
SEASONS = (
    ((1, 2, 7, 12), "P1", "P2"),
    ((3, 11), "P2", "P3"),
    ((6, 8, 9), "P3", "P4"),
    ((4, 5, 10), "P4", "P5"),
)


def period_columns(suffix: str) -> dict[str, str]:
    """Map each period to its column name, such as 'P1' to ``p1_kwh`` for the suffix 'kwh'."""
    return {period: f"{period.lower()}_{suffix}" for period in PERIODS}


def easter_sunday(year: ColumnOrName) -> Column:
    """Compute Gregorian Easter, the Sunday after the paschal full moon (Lichtenberg, 1997)."""
    year = as_column(year)
    century = floor(year / 100)
    cycle_year = pmod(year, lit(19))
    moon_shift = 15 + floor((3 * century + 3) / 4) - floor((8 * century + 13) / 25)
    moon_age = pmod(19 * cycle_year + moon_shift, lit(30))
    days_after_equinox = moon_age - floor((moon_age + floor(cycle_year / 11)) / 29)
    full_moon = date_add(
        make_date(year, lit(3), lit(21)), days_after_equinox.cast("int")
    )
    return next_day(full_moon, "Sunday")


def is_holiday(day: ColumnOrName) -> Column:
    """Check whether a local date is one of the ten national holidays."""
    day = as_column(day)
    fixed = (month(day) * 100 + dayofmonth(day)).isin(
        [m * 100 + d for m, d in FIXED_HOLIDAYS]
    )
    good_friday = (weekday(day) == 4) & (date_add(day, 2) == easter_sunday(F.year(day)))
    return fixed | good_friday


def is_day_off(day: ColumnOrName) -> Column:
    """Check whether a local date falls on a weekend or a national holiday."""
    return (weekday(day) >= 5) | is_holiday(day)


def tariff_period(day: ColumnOrName, hour: ColumnOrName) -> Column:
    """Return the tariff period ('P1' to 'P6') for a local date and hour."""
    hour = as_column(hour)
    period = when(hour.isin(*NIGHT_HOURS) | is_day_off(day), OFF_PEAK)
    is_peak = hour.isin(*PEAK_HOURS)
    for months, peak, shoulder in SEASONS:
        period = period.when(
            month(day).isin(*months), when(is_peak, peak).otherwise(shoulder)
        )
    return period


@cache
def _build_tariff_period_expr() -> Column:
    """Build the tariff period expression. Cached because it takes about a thousand JVM calls."""
    return tariff_period("local_date", "local_hour")


def with_tariff(df: DataFrame, ts: ColumnOrName = "ts_utc") -> DataFrame:
    """Add ``local_date``, ``local_hour``, ``billing_month`` and ``tariff_period`` from UTC time."""
    local_seconds = col("_local_seconds")
    return (
        df.withColumn("_local_seconds", clock.to_local_seconds(clock.epoch_seconds(ts)))
        .withColumns(
            {
                "local_date": clock.date_from_seconds(local_seconds),
                "local_hour": clock.hour_from_seconds(local_seconds),
            }
        )
        .withColumns(
            {
                "billing_month": trunc("local_date", "month"),
                "tariff_period": _build_tariff_period_expr(),
            }
        )
        .drop("_local_seconds")
    )
