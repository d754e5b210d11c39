"""List and paginate individual readings."""

from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, lit, sort_array, struct

from meterlake.functions import clock
from meterlake.operators.ordering import (
    add_global_row_number,
    add_row_number_per_key,
    get_top_n,
)
from meterlake.plans.dashboards import hourly
from meterlake.plans.dimensions import (
    get_current_meters,
    is_successful_poll,
    display_serial,
)
from meterlake.sources.store import Store
from meterlake.tables import ADDRESS_KEY, MEASURES, METERS, READINGS

PAGE_SIZE = 1000

_PAGE_ORDER = ["ts_utc", *ADDRESS_KEY, "reading_id"]
_PAGE_MEASURES = ["volt_v", "current_a", "power_kw", "kwh_import"]


def _iter_days_exponentially(days: Sequence[date]) -> Iterator[date]:
    """Yield the first, second, fourth, eighth, etc. of the given days."""
    return (days[(1 << step) - 1] for step in range(len(days).bit_length()))


def _find_first_with_min_rows(
    min_rows: int, candidates: Iterator[DataFrame], fallback: Callable[[], DataFrame]
) -> DataFrame:
    matches = (df for df in candidates if df.limit(min_rows).count() == min_rows)
    return next(matches, None) or fallback()


def read_latest_days(store: Store, min_rows: int) -> DataFrame:
    """Read enough of the latest daily partitions to reach ``min_rows``, falling back to all readings."""
    days = _iter_days_exponentially(store.written_partitions(READINGS)[::-1])
    starts = (datetime.combine(day, time.min) for day in days)
    candidates = (store.read_between(READINGS, start, datetime.max) for start in starts)
    return _find_first_with_min_rows(min_rows, candidates, lambda: store.read(READINGS))


def get_latest_readings(
    readings: DataFrame, meters: DataFrame, limit: int = 200
) -> DataFrame:
    """Return the latest readings, with details of the current meter at each address."""
    # Scan only the timestamp column to find a cutoff, so the full-width scan can skip older rows.
    timestamps = readings.select("ts_utc").orderBy(desc("ts_utc")).limit(limit)
    recent = readings.filter(col("ts_utc") >= timestamps.agg(F.min("ts_utc")).scalar())
    latest = get_top_n(recent, [desc("ts_utc"), desc("reading_id")], limit, "list_no")
    text_columns = ["slot_code", "owner_name", "parking_slot"]
    meter_details = get_current_meters(
        meters, "device_id", "device_uid", "is_active", *text_columns
    )
    return latest.join(meter_details, ADDRESS_KEY, "left").select(
        "reading_id",
        "list_no",
        "ts_utc",
        *ADDRESS_KEY,
        "meter_id",
        *MEASURES,
        display_serial().alias("serial"),
        *text_columns,
        (col("is_active") != 0).alias("is_active"),
    )


def paginate_readings(readings: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Assign ``page_no`` and ``row_in_page`` to all successful readings in time order."""
    successful = readings.filter(is_successful_poll()).select(
        *_PAGE_ORDER, *_PAGE_MEASURES
    )
    return add_global_row_number(successful, _PAGE_ORDER, "position", start=0).select(
        "reading_id",
        (expr(f"position DIV {int(page_size)}") + 1).alias("page_no"),
        (col("position") % page_size + 1).cast("int").alias("row_in_page"),
        "ts_utc",
        *ADDRESS_KEY,
        *_PAGE_MEASURES,
    )


def parse_cursor(text: str | None) -> Row | None:
    """Parse a ``time,gateway_id,unit_id,reading_id`` cursor into a Row; empty ids become null."""
    if text is None:
        return None
    timestamp, *ids = text.split(",")
    values = datetime.fromisoformat(timestamp), *(
        int(value) if value else None for value in ids
    )
    if len(values) != len(_PAGE_ORDER):
        raise ValueError(f"expected {','.join(_PAGE_ORDER)}, got {text}")
    return Row(*_PAGE_ORDER)(*values)


def _fetch_next_page(df: DataFrame, cursor: Row | None, page_size: int) -> DataFrame:
    if cursor is not None:
        since = clock.timestamp_literal(cursor.ts_utc)
        ids = (lit(cursor[name]).alias(name) for name in _PAGE_ORDER[1:])
        is_after_cursor = struct(*_PAGE_ORDER) > struct(since.alias("ts_utc"), *ids)
        df = df.filter((col("ts_utc") >= since) & is_after_cursor)
    return df.orderBy(*_PAGE_ORDER).limit(page_size)


def get_page_after(
    readings: DataFrame, cursor: Row | None, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the page after ``cursor``, or the first page; keyset pagination avoids numbering all rows."""
    successful = readings.filter(is_successful_poll()).select(
        *_PAGE_ORDER, *_PAGE_MEASURES
    )
    return _fetch_next_page(successful, cursor, page_size)


def read_page(
    store: Store, cursor: Row | None, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Read a page with `get_page_after`, widening the scanned date range until the page is full."""
    since = cursor.ts_utc if cursor else datetime.min

    def read_page_through(end_date: date) -> DataFrame:
        readings = store.read_between(
            READINGS, since, datetime.combine(end_date, time.max)
        )
        return get_page_after(readings, cursor, page_size)

    days = [day for day in store.written_partitions(READINGS) if day >= since.date()]
    return _find_first_with_min_rows(
        page_size,
        map(read_page_through, _iter_days_exponentially(days)),
        lambda: read_page_through(date.max),
    )


def read_bar_page(
    store: Store,
    slot: str,
    hour: datetime,
    cursor: Row | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return a page of drill-down readings for one hourly chart bar, scanning only that day."""
    start = hour.replace(minute=0, second=0, microsecond=0)
    end = hour.replace(minute=59, second=59, microsecond=999_999)
    tables = store.read_between(READINGS, start, end), store.read(METERS)
    bar = hourly.get_all_bars(*tables).filter(col("slot") == slot)
    return _fetch_next_page(
        hourly.get_readings_for_bars(*tables, bar, MEASURES), cursor, page_size
    )


def paginate_bar_readings(
    readings: DataFrame, meters: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one row per bar and page, with the page's ordered ``reading_ids``."""
    bar_key = ["slot", "hour_utc"]
    bars = hourly.get_all_bars(readings, meters)
    bar_readings = hourly.get_readings_for_bars(
        readings, meters, bars, measures=[], few_bars=False
    )
    page_no = (expr(f"(position - 1) DIV {int(page_size)}") + 1).alias("page_no")
    sorted_readings = sort_array(collect_list(struct("position", "reading_id")))
    return (
        add_row_number_per_key(bar_readings, bar_key, _PAGE_ORDER, "position")
        .groupBy(*bar_key, page_no, "bar_kwh")
        .agg(
            sorted_readings["reading_id"].alias("reading_ids"),
            F.min("ts_utc").alias("first_ts"),
            F.max("ts_utc").alias("last_ts"),
        )
        .withColumn(
            "has_more",
            col("page_no") < F.max("page_no").over(Window.partitionBy(*bar_key)),
        )
    )
