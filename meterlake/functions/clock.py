"""Time arithmetic on zone-less timestamps that never consults the session's time zone."""

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    make_date,
    pmod,
    timestamp_diff,
    timestamp_seconds,
    trunc,
    unix_seconds,
    unix_timestamp,
    when,
    window,
)

from meterlake.functions import ColumnOrName, as_column

LOCAL_ZONE = "Europe/Madrid"

MINUTE = 60
QUARTER_HOUR = 900
HOUR = 3_600
DAY = 86_400

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(moment: date) -> Column:
    """A zone-less timestamp literal; a date means its midnight."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def interval_seconds(seconds: Column | int) -> Column:
    """An interval of that many seconds."""
    return expr("INTERVAL 1 SECOND") * seconds


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Whole seconds since 1970, rounded down."""
    # unix_timestamp takes a zone-less value as it is, but it cuts the fraction towards zero.
    ts, seconds = as_column(ts), unix_timestamp(ts)
    rounded_up = (ts < timestamp_literal(_EPOCH)) & (ts < from_epoch_seconds(seconds))
    return seconds - rounded_up.cast("int")


def epoch_micros(ts: ColumnOrName) -> Column:
    """Microseconds since 1970."""
    return timestamp_diff("MICROSECOND", timestamp_literal(_EPOCH), ts)


def from_epoch_seconds(seconds: Column) -> Column:
    """The inverse of `epoch_seconds`."""
    return timestamp_literal(_EPOCH) + interval_seconds(seconds)


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """The exact seconds from ``start`` to ``end``, with their fraction."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def floor_time(ts: ColumnOrName, seconds: int) -> Column:
    """The start of the bucket of that many seconds in which ``ts`` falls.

    As with any tumbling window, a projection can hold only one, and rows without a time drop out.
    """
    return window(ts, f"{seconds} seconds")["start"]


def to_local_seconds(utc_seconds: Column) -> Column:
    """The local clock reading at a UTC moment, both as seconds since 1970."""
    # Several times faster than convert_timezone, which looks both zones up for every row.
    return unix_seconds(from_utc_timestamp(timestamp_seconds(utc_seconds), LOCAL_ZONE))


def local_time(ts: ColumnOrName) -> Column:
    """The local clock reading at a UTC timestamp."""
    seconds = epoch_seconds(ts)
    return as_column(ts) + interval_seconds(to_local_seconds(seconds) - seconds)


def date_from_seconds(seconds: Column) -> Column:
    """The date of a clock reading given as seconds since 1970."""
    return date_from_unix_date(floor(seconds / DAY).cast("int"))


def hour_from_seconds(seconds: Column) -> Column:
    """The hour, 0 to 23, of a clock reading given as seconds since 1970."""
    return (pmod(seconds, lit(DAY)) / HOUR).cast("int")


def local_date(ts: ColumnOrName) -> Column:
    """The local date at a UTC timestamp."""
    return date_from_seconds(to_local_seconds(epoch_seconds(ts)))


def local_month(ts: ColumnOrName) -> Column:
    """The first day of the local month at a UTC timestamp."""
    return trunc(local_date(ts), "month")


def utc_day(ts: ColumnOrName = "ts_utc") -> Column:
    """The UTC date of a timestamp."""
    return as_column(ts).cast("date")


def year_and_month() -> list[Column]:
    """The columns ``bill_year`` and ``bill_month``, from the date ``billing_month``."""
    month = col("billing_month")
    return [F.year(month).alias("bill_year"), F.month(month).alias("bill_month")]


def billing_month() -> Column:
    """The first day of ``bill_year`` and ``bill_month``; null if they name no real month."""
    real = col("bill_year").between(1, 9999) & col("bill_month").between(1, 12)
    return when(real, make_date("bill_year", "bill_month", lit(1)))


def in_range(start: datetime, end: datetime) -> Column:
    """Whether ``ts_utc`` lies from ``start`` up to, not including, ``end``."""
    if start >= end:
        raise ValueError(f"start must be before end, got {start} and {end}")
    return (col("ts_utc") >= timestamp_literal(start)) & (
        col("ts_utc") < timestamp_literal(end)
    )


def first_of_month(year: int | None, month: int | None) -> date | None:
    """The month that a caller asked for, or None for all months."""
    if year is None and month is None:
        return None
    if year is None or month is None:
        raise ValueError("give both a year and a month, or neither")
    if not 1 <= month <= 12:
        raise ValueError(f"a month is 1 to 12, got {month}")
    return date(year, month, 1)


def local_midnight(day: date) -> datetime:
    """The UTC moment at which a local day begins."""
    midnight = datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(LOCAL_ZONE))
    return midnight.astimezone(UTC).replace(tzinfo=None)


def month_range(month: date) -> tuple[datetime, datetime]:
    """The UTC start and end of the local month that begins on the day ``month``."""
    following = (month + timedelta(days=31)).replace(day=1)
    return local_midnight(month), local_midnight(following)


def in_local_month(month: date) -> Column:
    """Whether ``ts_utc`` lies in the local month that begins on the day ``month``."""
    return in_range(*month_range(month))
