"""Decode raw register responses (one row per polled field) and aggregate them by poll."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, max_by, when

from meterlake.functions.registers import packed_serial, decode_register_value, word
from meterlake.operators.parsing import with_parsed
from meterlake.operators.sizing import repartition_for_parsing
from meterlake.tables import MEASURES

SERIAL_FIELD = "serial"
POLL_KEY = ["ts_utc", "host", "port", "unit_id"]


def _decode_words(words: Column) -> dict[str, Column]:
    is_serial = col("field_name") == SERIAL_FIELD
    return {
        "decoded_value": when(
            ~is_serial, decode_register_value("word_type", words[0], words[1])
        ),
        "device_uid": when(is_serial, packed_serial("words")),
    }


def decode_reads(reads: DataFrame) -> DataFrame:
    """Add ``device_uid`` to serial number reads and ``decoded_value`` to all others."""
    first_two_words = array(word("words", 0), word("words", 1))
    return with_parsed(
        repartition_for_parsing(reads, *POLL_KEY), first_two_words, _decode_words
    )


def build_poll_rows(reads: DataFrame) -> DataFrame:
    """Return one row per poll with the latest successfully decoded value of each measure.

    A poll with no valid measures gets the ``reject_reason`` 'no_values'.
    """
    is_decoded = col("decoded_value").isNotNull()
    latest_measures = (
        max_by(
            "decoded_value",
            when(is_decoded & (col("field_name") == name), col("read_id")),
        )
        .try_cast(data_type)
        .alias(name)
        for name, data_type in MEASURES.items()
    )
    polls = (
        decode_reads(reads)
        .groupBy(*POLL_KEY)
        .agg(F.min("read_id").alias("read_id"), *latest_measures)
    )
    return polls.withColumns(
        {
            "ok": lit(1),
            "error": lit(None).cast("string"),
            "reject_reason": when(coalesce(*MEASURES).isNull(), "no_values"),
        }
    )
