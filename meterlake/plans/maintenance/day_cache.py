"""A cache of parsed daily files. Each day is loaded only once unless it is refreshed."""

from collections.abc import Collection, Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    explode,
    lit,
    map_from_arrays,
    regexp_replace,
    sequence,
    when,
    xxhash64,
    year,
)

from meterlake.functions.amounts import coalesce_zero
from meterlake.sources.daily_csv import FILE_KEY, parse_daily_rows
from meterlake.sources.store import Store
from meterlake.sources.text_files import list_files, read_lines
from meterlake.tables import CSV_LINES, MEASURES, Table, to_ddl

CACHED_ROWS = Table(
    "cached_day_rows",
    f"""file_day date, collector string, file_name string, line_no int, ts_utc timestamp_ntz,
    host string, port int, unit_id int, device_uid string, {to_ddl(MEASURES)}, ok int, error string""",
    time_column="file_day",
)
CACHED_DAYS = Table(
    "cached_days", "file_day date, files bigint, cached_rows bigint, fingerprint bigint"
)

_DAY_FILE_PATTERN = r"(?s)^readings_([0-9]{4})([0-9]{2})([0-9]{2}).*\.csv\z"


def _date_range(first_day: date, last_day: date) -> list[date]:
    if first_day > last_day:
        raise ValueError(f"the first day {first_day} is after the last day {last_day}")
    return [
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]


def find_missing_days(store: Store, first_day: date, last_day: date) -> list[date]:
    """Return the days in an inclusive date range that are not cached."""
    cache_entries = store.read(CACHED_DAYS).filter(
        col("file_day").between(first_day, last_day)
    )
    cached_days = {row.file_day for row in cache_entries.collect()}
    return [day for day in _date_range(first_day, last_day) if day not in cached_days]


def cached_rows(store: Store, first_day: date, last_day: date) -> DataFrame:
    """Return the accepted rows cached for an inclusive date range."""
    return store.read(CACHED_ROWS, _date_range(first_day, last_day))


def file_day() -> Column:
    """Parse the date from the file name, or return null if it has no valid date."""
    file_name = col("file_name")
    iso_date = regexp_replace(file_name, _DAY_FILE_PATTERN, "$1-$2-$3")
    return when(file_name.rlike(_DAY_FILE_PATTERN), iso_date.try_cast("date"))


def _compute_fingerprints(store: Store, folder: str) -> dict[date, int]:
    """Hash the file names, sizes and modification times for each day that has files."""
    files = list_files(store.spark, folder, "readings_*.csv").withColumn(
        "file_day", file_day()
    )
    fingerprint = bit_xor(xxhash64(*FILE_KEY, "size", "modified"))
    return dict(
        files.filter(year("file_day") > 0)
        .groupBy("file_day")
        .agg(fingerprint)
        .collect()
    )


def _read_lines_for_days(
    store: Store, folder: str, days: Collection[date]
) -> DataFrame:
    if not days:
        return CSV_LINES.empty(store.spark)
    date_patterns = ",".join(f"{day:%Y%m%d}" for day in days)
    return read_lines(store.spark, folder, names=f"readings_{{{date_patterns}}}*.csv")


def _refresh_cache(
    store: Store, lines: DataFrame, days: list[date], fingerprints: Mapping[date, int]
) -> None:
    """Overwrite the cache for ``days`` from ``lines``. The days must be in ascending order."""
    file_name = col("file_name")
    # These bounds are pushed down to the scan so that it skips files outside the date range.
    bounds = (
        f"readings_{day:%Y%m%d}" for day in (days[0], days[-1] + timedelta(days=1))
    )
    selected_lines = (
        lines.filter(col("folder") == "daily")
        .filter(file_name.between(*bounds))
        .withColumn("file_day", file_day())
        .filter(col("file_day").isin(days))
    )
    file_stats = selected_lines.groupBy("file_day").agg(
        count_distinct(*FILE_KEY).alias("files")
    )
    fingerprint_by_day = map_from_arrays(
        lit(days), lit([fingerprints.get(day) for day in days])
    )
    file_stats = file_stats.withColumn(
        "fingerprint", fingerprint_by_day[col("file_day")]
    )
    with store.transaction():
        store.replace(
            CACHED_ROWS,
            parse_daily_rows(selected_lines).filter(col("reject_reason").isNull()),
            days,
        )
        written_rows = store.read(CACHED_ROWS, days)
        row_counts = written_rows.groupBy("file_day").agg(
            count("*").alias("cached_rows")
        )
        new_entries = file_stats.join(row_counts, "file_day", "left").fillna(
            {"cached_rows": 0}
        )
        unchanged_entries = store.read(CACHED_DAYS).filter(~col("file_day").isin(days))
        store.replace(CACHED_DAYS, unchanged_entries.unionByName(new_entries))


def load_period(
    store: Store,
    lines: DataFrame,
    first_day: date,
    last_day: date,
    fingerprints: Mapping[date, int] | None = None,
) -> DataFrame:
    """Cache accepted rows for the period's uncached days and return a status for every day.

    Files are assigned to days by the date in their name. Days without files are retried on the
    next load.
    """
    missing_days = find_missing_days(store, first_day, last_day)
    if missing_days:
        _refresh_cache(store, lines, missing_days, fingerprints or {})
    is_cache_miss = col("file_day").isin(missing_days)
    outcome = (
        when(col("files").isNull(), "no_file")
        .when(is_cache_miss, "loaded")
        .otherwise("cached")
    )
    return (
        store.spark.range(1)
        .select(explode(sequence(lit(first_day), lit(last_day))).alias("file_day"))
        .join(store.read(CACHED_DAYS), "file_day", "left")
        .select(
            "file_day",
            outcome.alias("outcome"),
            coalesce_zero(when(is_cache_miss, col("files"))).alias("files_read"),
            coalesce_zero("cached_rows").alias("rows_in_cache"),
        )
    )


def load_folder(
    store: Store, folder: str, first_day: date, last_day: date
) -> DataFrame:
    """Run `load_period` on the files under ``folder``, without opening files for cached days."""
    missing_days = find_missing_days(store, first_day, last_day)
    # Fingerprint before reading, so that concurrent appends are later detected as a change.
    fingerprints = _compute_fingerprints(store, folder) if missing_days else None
    lines = _read_lines_for_days(store, folder, missing_days)
    return load_period(store, lines, first_day, last_day, fingerprints)


def refresh(
    store: Store, folder: str, first_day: date = date.min, last_day: date = date.max
) -> DataFrame:
    """Sync the cache with ``folder`` for a period (all days by default) and return each day's status.

    A day is 'loaded' if it was not cached and 'reloaded' if any of its files changed. Otherwise it
    is 'cached' and its files are not opened. Days whose files were all deleted are left unchanged.
    """
    source_fingerprints = _compute_fingerprints(store, folder)
    source_days = sorted(
        day for day in source_fingerprints if first_day <= day <= last_day
    )
    cached_fingerprints = dict(
        store.read(CACHED_DAYS).select("file_day", "fingerprint").collect()
    )
    if stale_days := [
        day
        for day in source_days
        if cached_fingerprints.get(day) != source_fingerprints[day]
    ]:
        _refresh_cache(
            store,
            _read_lines_for_days(store, folder, stale_days),
            stale_days,
            source_fingerprints,
        )

    day = col("file_day")
    outcome = when(~day.isin(stale_days), "cached").when(
        day.isin(list(cached_fingerprints)), "reloaded"
    )
    aggregates = count("*").alias("rows_in_cache"), F.sum("kwh_import").alias(
        "counter_sum"
    )
    return (
        store.read(CACHED_DAYS)
        .filter(day.isin(source_days))
        .select(day, outcome.otherwise("loaded").alias("outcome"))
        .join(
            store.read(CACHED_ROWS, source_days).groupBy(day).agg(*aggregates),
            "file_day",
            "left",
        )
        .fillna({"rows_in_cache": 0})
    )


def clear(store: Store) -> None:
    """Remove all cached rows and days. Source files are not modified."""
    with store.transaction():
        for table in (CACHED_ROWS, CACHED_DAYS):
            store.replace(table, table.empty(store.spark))
