"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage consumes the full output of the previous one, and all but the last preserve the
``documents`` schema. Each result is written to the shared directory and read by the next stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from meterlake.llm import bpe, decontamination, line_dedup, near_duplicates, quality
from meterlake.llm.queries import ENCODING_TOKENIZER, read_table
from meterlake.llm.support.pretokens import resolve_tokenizer_path
from meterlake.llm.support.scratch import ScratchDir, stored


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or are null or empty. Duplicate rows are kept."""
    return quality.drop_rejected(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents with no lines left.

    ``n_chars`` is recomputed. Null and empty texts and duplicate rows pass through.
    """
    deduped_df = line_dedup.drop_redundant_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster (80% 5-word shingle overlap).

    Texts without words are not clustered and pass through.
    """
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Texts without words are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``ids``. Null text yields no tokens."""
    encoded_df = bpe.encode(docs, resolve_tokenizer_path(ENCODING_TOKENIZER))
    return encoded_df.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality_rules", keep_prose),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, which must also contain ``benchmark``."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchDir(spark, "corpus-stages") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir), "corpus")
