"""Extract per-run logs from collector logs so they can be retained after the log file is gone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    floor,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from meterlake.functions.text import has_content
from meterlake.operators.ordering import get_last_per_key
from meterlake.operators.series import with_max_so_far
from meterlake.operators.slices import assign_slices
from meterlake.session import checkpoint_reliably
from meterlake.sources.daily_csv import FILE_KEY
from meterlake.sources.probe_log import with_events

RUN_KEY = ["collector", "run_start_utc"]
# Line kinds that end a run's output, in addition to the next run marker.
CLOSING_KINDS = ("ingest", "collector_error")

_LINE_ORDER = ["line_no", "line_id"]
_LINES_PER_CELL = 100_000


def extract_run_logs(log_lines: DataFrame) -> DataFrame:
    """Return each run's ``log_file``, ``line_count``, ``log_text`` and POST ``http_status``.

    The text spans from the run marker (the last one, if duplicated) to the next marker or closing
    line, with trailing blank lines removed. Output logged before the marker is not recovered.
    """
    kind = col("kind")
    position = struct(*_LINE_ORDER)
    is_marker = kind == "run"
    is_closing = kind.isin(*CLOSING_KINDS)
    lines = checkpoint_reliably(
        with_events(log_lines)
        .select(*FILE_KEY, *_LINE_ORDER, "line_text", "kind", "event_ts", "http_status")
        .withColumn("border", when(is_marker | is_closing, position))
    )
    sliced_lines = assign_slices(
        lines, FILE_KEY, floor(col("line_no") / _LINES_PER_CELL), col("line_no")
    )
    sections = (
        with_max_so_far(sliced_lines, FILE_KEY, _LINE_ORDER, "border", "opening")
        .withColumn(
            "marker", when(is_marker, position).otherwise(col("opening"))["line_id"]
        )
        .groupBy(*FILE_KEY, "marker")
        .agg(
            F.max(when(is_marker, col("event_ts"))).alias("run_start_utc"),
            F.max(when(is_closing, col("http_status"))).alias("http_status"),
            F.max(when(~is_closing & has_content("line_text"), position)).alias("last"),
            collect_list(struct(position.alias("place"), "line_text")).alias("lines"),
        )
        .filter(col("run_start_utc").isNotNull())
    )
    run_lines = F.filter(sort_array("lines"), lambda line: line.place <= col("last"))
    return get_last_per_key(
        sections.withColumn("lines", run_lines), RUN_KEY, ["marker"]
    ).select(
        *RUN_KEY,
        col("file_name").alias("log_file"),
        size("lines").cast("bigint").alias("line_count"),
        concat(array_join("lines.line_text", "\n"), lit("\n")).alias("log_text"),
        "http_status",
    )
