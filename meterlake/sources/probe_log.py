"""Parse the collectors' text logs into typed events.

A run's output often precedes its marker, so each line is classified by its pattern alone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, when

from meterlake.functions import text
from meterlake.operators.parsing import with_parsed
from meterlake.operators.sizing import repartition_for_parsing

LOG_NAME = "probe_%s.log"

_FIELD_PATTERNS = {
    "time": text.ISO_TIME,
    "gateway": rf"[^{text.SPACE}]+",
    "unit": "[0-9]{1,9}",
    "status": "[0-9]{1,9}",
    "message": ".*",
}

# Regex template for each kind of log line, with placeholders for its fields.
LINE_PATTERNS = {
    "unit": r"{time}  {gateway}  u={unit}  .*",
    "run": r"=== RUN {time} ===",
    "gateway_open": r"\[GATEWAY OPEN\] {gateway}",
    "gateway_error": r"\[GATEWAY ERROR\] {gateway} :: {message}",
    "done": r"\[DONE\] {message}",
    "ingest": r"\[ingest\] status={status} resp={message}",
    "finalize": r"\[finalize\] {time} status={status} resp={message}",
    "collector_error": r"\[collector\] ERROR: {message}",
}


def _build_pattern(kind: str, capture_field: str | None = None) -> str:
    field_patterns = {
        name: f"({pattern})" if name == capture_field else pattern
        for name, pattern in _FIELD_PATTERNS.items()
    }
    return rf"(?s)^{LINE_PATTERNS[kind].format(**field_patterns)}\z"


def _matches_pattern(kind: str) -> Column:
    if "{time}" in LINE_PATTERNS[kind]:
        return text.iso_time(
            regexp_extract("line", _build_pattern(kind, "time"), 1)
        ).isNotNull()
    return col("line").rlike(_build_pattern(kind))


def _parse_event(kind: Column) -> dict[str, Column]:
    def extract_field(name: str) -> Column:
        candidates = (
            when(
                kind == line_kind,
                regexp_extract("line", _build_pattern(line_kind, name), 1),
            )
            for line_kind, template in LINE_PATTERNS.items()
            if f"{{{name}}}" in template
        )
        return coalesce(*candidates)

    return {
        "kind": kind,
        "event_ts": text.iso_time(extract_field("time")),
        "gateway": extract_field("gateway"),
        "unit_id": extract_field("unit").cast("int"),
        "http_status": extract_field("status").cast("int"),
        "message": when(kind == "other", col("line")).otherwise(
            extract_field("message")
        ),
    }


def with_events(lines: DataFrame) -> DataFrame:
    """Add ``kind`` and the event fields. Unmatched lines are 'other', with the line as message."""
    kind_exprs = (when(_matches_pattern(kind), kind) for kind in LINE_PATTERNS)
    return (
        repartition_for_parsing(lines)
        .withColumn("line", text.trimmed("line_text"))
        .transform(with_parsed, coalesce(*kind_exprs, lit("other")), _parse_event)
        .drop("line")
    )


def parse_log_events(lines: DataFrame) -> DataFrame:
    """Return one event per non-blank line."""
    non_blank_lines = lines.filter(text.has_content("line_text"))
    log_lines = non_blank_lines.select("line_id", "collector", "file_name", "line_text")
    return with_events(log_lines).drop("line_text")
