"""Read folders of text files as tables of numbered lines, and export tables as CSV.

A file's *collector* is its folder's path relative to the input root, or the root folder's name for
top-level files. A Spark partition folder ``collector=name`` is interpreted as ``name``.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    element_at,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    try_url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import FractionalType

from meterlake.functions.text import format_fixed_point
from meterlake.operators.joins import lookup
from meterlake.operators.ordering import add_global_row_number
from meterlake.session import checkpoint_reliably
from meterlake.sources.folders import Folders
from meterlake.tables import CSV_LINES

# RFC 4180: quote only where needed, escape quotes by doubling them, and leave values unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_GLOB = "*.[cC][sS][vV]"

_SPLIT_KEY = ["file_path", "file_block_start"]
_URI_PREFIX_PATTERN = r"^[^/]*(?://[^/]*)?/"
_COLLECTOR_PREFIX = "collector="
_BYTE_ORDER_MARK_BYTES = 3
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_LOCK = RLock()


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def _parse_file_path(spark: SparkSession, root: str) -> dict[str, Column]:
    """Derive ``collector`` and ``file_name`` from the ``file_path`` URI of a file under ``root``."""
    root_depth = len(
        re.sub(_URI_PREFIX_PATTERN, "", Folders(spark).absolute(root)).split("/")
    )
    segments = split(
        _percent_decode(regexp_replace("file_path", _URI_PREFIX_PATTERN, "")), "/"
    )
    parent_index = size(segments) - 2
    folders = F.filter(
        segments,
        lambda _, index: index.between(
            least(lit(root_depth), parent_index), parent_index
        ),
    )

    def parse_folder_name(folder: Column) -> Column:
        value = _percent_decode(substr(folder, lit(len(_COLLECTOR_PREFIX) + 1)))
        return when(folder.startswith(_COLLECTOR_PREFIX), value).otherwise(folder)

    return {
        "collector": array_join(transform(folders, parse_folder_name), "/"),
        "file_name": element_at(segments, -1),
    }


def _build_glob_reader(spark: SparkSession, path: str, names: str) -> DataFrameReader:
    if not Folders(spark).exists(path):
        raise FileNotFoundError(f"no files at {path}")
    return spark.read.option("pathGlobFilter", names)


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing parallelism at two tasks per core instead of one per folder."""
    with _LISTING_LOCK:
        original_parallelism = spark.conf.get(_LISTING_PARALLELISM_KEY)
        spark.conf.set(
            _LISTING_PARALLELISM_KEY,
            min(int(original_parallelism), 2 * spark.sparkContext.defaultParallelism),
        )
        try:
            yield
        finally:
            spark.conf.set(_LISTING_PARALLELISM_KEY, original_parallelism)


def list_files(spark: SparkSession, path: str, names: str = "*") -> DataFrame:
    """List non-empty files under ``path`` with ``size`` and ``modified``, without opening them."""
    reader = _build_glob_reader(spark, path, names)
    with listing_in_few_tasks(spark):
        files = reader.load(str(path), "binaryFile", recursiveFileLookup=True)
    return (
        files.selectExpr(
            "_metadata.file_path", "length AS size", "modificationTime AS modified"
        )
        .coalesce(spark.sparkContext.defaultParallelism)
        .withColumns(_parse_file_path(spark, path))
        .drop("file_path")
    )


def read_lines_with_metadata(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read the lines of the text files under ``path`` with their file and split metadata."""
    lines = reader.text(str(path), lineSep="\n", recursiveFileLookup=True)
    metadata_fields = [*_SPLIT_KEY, "file_size", "file_modification_time"]
    return lines.select(*(f"_metadata.{name}" for name in metadata_fields), "value")


def build_lines_and_files(
    raw_lines: DataFrame, root: str, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Convert `read_lines_with_metadata` output to ``csv_lines`` rows and per-file statistics.

    ``line_id`` increases by collector, file name and line. Large files are read in parallel splits
    and numbered using the splits' line counts. The statistics describe each file as it was read:
    ``size``, ``ended_lines`` (complete line count) and ``waiting`` (last line has no line feed).
    """
    lines = checkpoint_reliably(
        raw_lines.select(
            *_SPLIT_KEY,
            "file_size",
            monotonically_increasing_id().alias("position"),
            (octet_length("value") + 1).alias("bytes"),
            make_valid_utf8("value").alias("line_text"),
        )
    )
    file_key_columns = _parse_file_path(raw_lines.sparkSession, root)
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    splits = (
        lines.groupBy(*_SPLIT_KEY)
        .agg(
            F.min("position").alias("first_position"),
            count("*").alias("lines"),
            F.sum("bytes").alias("line_bytes"),
            F.max("file_size").alias("size"),
        )
        .withColumns(
            {
                "lines_before": F.sum("lines").over(file_window) - col("lines"),
                **file_key_columns,
            }
        )
    )
    splits = add_global_row_number(
        splits, [*file_key_columns, *_SPLIT_KEY], "split_no", start=0
    )
    max_split_lines = splits.agg(F.max("lines")).first()[0] or 0
    split_line_no = col("position") - col("first_position") + 1
    numbered_lines = lookup(
        lines, splits, _SPLIT_KEY, "inner", spread_by=["position"]
    ).select(
        (col("split_no") * max_split_lines + split_line_no).alias("line_id"),
        "collector",
        lit(folder).alias("folder"),
        "file_name",
        (col("lines_before") + split_line_no).cast("int").alias("line_no"),
        "line_text",
    )
    has_partial_line = ~(F.max("size") - F.sum("line_bytes")).isin(
        0, _BYTE_ORDER_MARK_BYTES
    )
    file_stats = splits.groupBy(*file_key_columns).agg(
        F.max("size").alias("size"),
        (F.sum("lines") - has_partial_line.cast("int")).alias("ended_lines"),
        has_partial_line.alias("waiting"),
    )
    return numbered_lines, file_stats


def read_lines(
    spark: SparkSession,
    path: str,
    folder: str = "daily",
    names: str = "*",
    missing_ok: bool = False,
) -> DataFrame:
    """Read numbered lines from the UTF-8 files under ``path`` that match the glob ``names``."""
    if missing_ok and not Folders(spark).exists(path):
        return CSV_LINES.empty(spark)
    return build_lines_and_files(
        read_lines_with_metadata(_build_glob_reader(spark, path, names), path),
        path,
        folder,
    )[0]


def read_day_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of the CSV files under ``path``, skipping the collector logs stored there."""
    return read_lines(spark, path, "daily", CSV_GLOB)


def export_csv(
    df: DataFrame, output_dir: str, decimals: int = 2, by_collector: bool = False
) -> None:
    """Write CSV files with a header and fixed decimals. ``output_dir`` must not already exist."""
    fractional_columns = [
        f.name for f in df.schema if isinstance(f.dataType, FractionalType)
    ]
    formatted = df.withColumns(
        {name: format_fixed_point(name, decimals) for name in fractional_columns}
    )
    partition_columns = ["collector"] if by_collector else []
    formatted.write.options(**CSV_OPTIONS).partitionBy(partition_columns).csv(
        str(output_dir)
    )
