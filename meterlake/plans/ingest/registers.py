"""Ingest raw register polls as readings and export them as day files."""

from itertools import chain, count, filterfalse

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    format_string,
    greatest,
    lit,
    max_by,
    struct,
    substring,
    substring_index,
    when,
)

from meterlake.functions import text
from meterlake.plans.ingest.loader import LoadResult, load_readings
from meterlake.session import checkpoint_reliably
from meterlake.sources.daily_csv import FILE_NAME, HEADER
from meterlake.sources.folders import Folders
from meterlake.sources.register_reads import (
    POLL_KEY,
    SERIAL_FIELD,
    decode_reads,
    build_poll_rows,
)
from meterlake.sources.store import Store
from meterlake.sources.text_files import CSV_OPTIONS
from meterlake.tables import MEASURES, Table, to_ddl

POLLER_STATE = Table("poller_state", "last_poll_utc timestamp_ntz, inserted bigint")

# Day files use two decimal places for the energy counter and three for all other measures.
_DECIMAL_PLACES = dict.fromkeys(MEASURES, 3) | {"kwh_import": 2}


def ingest_polls(store: Store, reads: DataFrame) -> LoadResult:
    """Insert one reading per new poll, and record the last poll time and the inserted count."""
    lineage_columns = {
        "route": lit("registers"),
        "source": text.format_gateway_address(),
        "position": col("read_id"),
    }
    with store.transaction():
        load_result = load_readings(
            store, build_poll_rows(reads).withColumns(lineage_columns), ["read_id"]
        )
        previous_poll_ts = store.read(POLLER_STATE).agg(F.max("last_poll_utc")).scalar()
        state = load_result.seen.agg(F.max("ts_utc").alias("last_poll_utc")).select(
            greatest("last_poll_utc", previous_poll_ts).alias("last_poll_utc"),
            lit(load_result.inserted.count()).alias("inserted"),
        )
        store.replace(POLLER_STATE, state)
    return load_result


def _format_measure(value: Column, scale: int) -> Column:
    """Format a value to ``scale`` decimal places, even if it would overflow a decimal type."""
    return coalesce(
        text.format_fixed_point(value, scale), format_string(f"%.{scale}f", value)
    )


def build_day_file_fields(reads: DataFrame) -> DataFrame:
    """Return one row per poll with its ``file_name`` and the twelve day-file fields as strings.

    Only the latest read of each field is used. If any field is missing or cannot be decoded, the
    poll is marked as failed, with null measures and the error from the first such field.
    """
    fields = (SERIAL_FIELD, *MEASURES)
    is_decoded = col("device_uid").isNotNull() | col("decoded_value").isNotNull()
    read_struct = struct(
        "device_uid", "decoded_value", "error", is_decoded.alias("decodes")
    )
    latest_reads = (
        max_by(read_struct, when(col("field_name") == name, col("read_id"))).alias(name)
        for name in fields
    )
    errors = (
        when(
            ~col(f"{name}.decodes").eqNullSafe(True), coalesce(f"{name}.error", lit(""))
        )
        for name in fields
    )
    succeeded = col("failure").isNull()
    timestamp_str = col("ts_utc").cast("string")
    date_str = substring(timestamp_str, 1, 10)
    return (
        decode_reads(reads)
        .groupBy(*POLL_KEY)
        .agg(*latest_reads)
        .withColumn("failure", coalesce(*errors))
        .select(
            *POLL_KEY,
            text.format_dated_name(FILE_NAME, "ts_utc").alias("file_name"),
            concat(date_str, lit("T"), substring(timestamp_str, 12, 8), lit("Z")).alias(
                "timestamp_utc"
            ),
            text.format_gateway_address().alias("gateway"),
            col("unit_id").cast("string").alias("unit"),
            col(SERIAL_FIELD)["device_uid"].alias("device_uid"),
            *(
                when(
                    succeeded, _format_measure(col(name)["decoded_value"], scale)
                ).alias(name)
                for name, scale in _DECIMAL_PLACES.items()
            ),
            when(succeeded, "True").otherwise("False").alias("ok"),
            text.non_empty("failure").alias("error"),
        )
    )


def _write_day_files(lines: DataFrame, output_dir: str) -> None:
    """Write the lines and rename each part file by date, adding a numeric suffix on collision."""
    folders = Folders(lines.sparkSession)
    sorted_lines = lines.hint("rebalance", "file_name").sortWithinPartitions(
        "file_name", "timestamp_utc", "gateway", col("unit").cast("int")
    )
    with folders.staging(output_dir) as staging_dir:
        sorted_lines.write.options(**CSV_OPTIONS).partitionBy("file_name").csv(
            staging_dir, mode="append"
        )
        for partition in (
            name for name in folders.names(staging_dir) if name.startswith("file_name=")
        ):
            stem = f"{output_dir}/{partition.removeprefix('file_name=').removesuffix('.csv')}"
            candidate_paths = chain(
                [f"{stem}.csv"], (f"{stem}-{suffix}.csv" for suffix in count(2))
            )
            part_files = [
                name
                for name in folders.names(f"{staging_dir}/{partition}")
                if name.endswith(".csv")
            ]
            for part_file, target_path in zip(
                part_files, filterfalse(folders.exists, candidate_paths)
            ):
                folders.move(f"{staging_dir}/{partition}/{part_file}", target_path)


def export_polls(reads: DataFrame, output_dir: str) -> DataFrame:
    """Export the polls as day files in ``output_dir`` and return the CSV line for every poll.

    Large days and later appends produce additional files such as ``readings_20260406-2.csv``.
    Lines already in the directory are skipped, so reruns are idempotent.
    """
    spark = reads.sparkSession
    polls = checkpoint_reliably(build_day_file_fields(reads))
    new_lines = polls.select(*HEADER)
    if Folders(spark).exists(output_dir):
        file_stems = polls.agg(
            collect_set(substring_index("file_name", ".", 1))
        ).first()[0]
        reader = spark.read.schema(to_ddl(dict.fromkeys(HEADER, "string"))).options(
            **CSV_OPTIONS
        )
        reader = reader.option("pathGlobFilter", f"{{{','.join(file_stems)}}}*.csv")
        new_lines = new_lines.exceptAll(reader.csv(str(output_dir), multiLine=True))
    date_str = substring("timestamp_utc", 1, 10)
    _write_day_files(
        new_lines.withColumn("file_name", text.format_dated_name(FILE_NAME, date_str)),
        str(output_dir),
    )
    csv_line = concat_ws(",", *map(text.csv_quoted, HEADER))
    return polls.select(*POLL_KEY, "file_name", csv_line.alias("line_text"))
