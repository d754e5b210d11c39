"""Streaming ingestion.

Readings are deduplicated against the readings table rather than with a watermark, so duplicates
are dropped no matter how late they arrive, and new readings are stored regardless of their age.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.plans.ingest.files import import_day_files
from meterlake.plans.ingest.posted import ingest_posts
from meterlake.sources.posts import posts_from_lines
from meterlake.sources.store import Store
from meterlake.streaming.day_tables import MAX_FOLDERS_PER_DAY
from meterlake.streaming.runner import StreamJob
from meterlake.tables import CSV_LINES, INGEST_POSTS, READINGS, Table

INSERTED_LINES = Table(
    "inserted_lines",
    """reading_id bigint, ts_utc timestamp_ntz, host string, port int, unit_id int, line_id bigint,
    meter_id bigint, power_kw decimal(12,3), kwh_import decimal(14,2), ok int""",
)

# Posts from text files have no ID. Generated IDs start at a high offset to avoid collisions.
_TEXT_POST_ID_OFFSET = 1 << 62
_LAST_TEXT_POST_ID_KEY = "last_text_post_id"


def _import_lines(store: Store, lines: DataFrame) -> DataFrame:
    inserted = import_day_files(store, lines).inserted
    if not inserted.isEmpty():
        store.append(INSERTED_LINES, inserted)
    store.compact(READINGS, MAX_FOLDERS_PER_DAY)
    return inserted


def _import_posts(store: Store, posts: DataFrame) -> DataFrame:
    inserted = ingest_posts(store, posts).readings.inserted
    store.compact(READINGS, MAX_FOLDERS_PER_DAY)
    return inserted


def _build_next_posts(store: Store, lines: DataFrame) -> DataFrame:
    last_id = store.mark(_LAST_TEXT_POST_ID_KEY, _TEXT_POST_ID_OFFSET)
    posts = posts_from_lines(lines, id_offset=last_id)
    store.set_mark(
        _LAST_TEXT_POST_ID_KEY, posts.agg(F.max("post_id")).first()[0] or last_id
    )
    return posts


DAY_FILE_INGEST = StreamJob(
    "day_file_ingest",
    CSV_LINES,
    _import_lines,
    from_lines=lambda _, lines: lines,
    files_grow=True,
    ingests=True,
)
POST_INGEST = StreamJob(
    "post_ingest",
    INGEST_POSTS,
    _import_posts,
    from_lines=_build_next_posts,
    ingests=True,
)
