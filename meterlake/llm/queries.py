"""Reports that run each operator with its production settings on a directory of Parquet tables.

Large outputs such as texts and token ids are reported as digests to make runs easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    map_values,
    octet_length,
    sha2,
    size,
    transform,
)

from meterlake.llm import (
    bpe,
    class_model,
    decontamination,
    line_dedup,
    near_duplicates,
    quality,
    repeats,
    secret_ledger,
    token_counts,
)
from meterlake.llm.fertility import Fertility
from meterlake.llm.signatures import Similarity
from meterlake.llm.support.pretokens import resolve_tokenizer_path
from meterlake.llm.support.rows import text_or_empty
from meterlake.session import new_scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=3, percent=85)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``conversations`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _digest(value: Column | str, name: str) -> Column:
    return sha2(value, 256).alias(name)


def _size(values: Column | str, name: str) -> Column:
    return size(values).cast("long").alias(name)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words in benchmark 10-grams and the items they match."""
    contamination = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        _size("hit_words", "n_hit"),
        _size("item_ids", "n_items"),
        _digest(array_join("item_ids", ","), "items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in duplicate 400-byte substrings and a digest of the rest."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        _size("removed_spans", "n_spans"),
        _digest("kept_bytes", "kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and flags, with fertility for the first vocabulary."""
    fertility = map_values("fertility")[0]
    return quality.assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "script",
        array_join("breaches", ",").alias("breaches"),
        *(fertility[metric].alias(metric) for metric in Fertility._fields),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group at 85% Jaccard similarity on 3-word shingles."""
    return near_duplicates.find_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts and whether it exceeds the context window."""
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan with a new ledger and report each document's secrets as ``kind:start:end``."""

    def format_spans(findings: Column | str) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in secret_ledger.BASE_RULES]
    scan_results = secret_ledger.scan_history(
        read_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "secret-ledger"),
    )
    return scan_results.select(
        "doc_id",
        *(_size(filter_by_kind(kind), f"n_{kind}") for kind in base_kinds),
        _digest(format_spans(filter_by_kind(*base_kinds)), "base_sha256"),
        format_spans("findings").alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based language model trained on about 90% of the corpus.

    The holdout set is selected by a checksum of the id and includes documents with a null id.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 10 == 0, lit(True))
    model = class_model.fit(docs.filter(~held_out))
    return class_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's BPE token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    decoded = bpe.encode(
        docs, resolve_tokenizer_path(ENCODING_TOKENIZER), and_decode=True
    )
    return decoded.select(
        "doc_id",
        _size("ids", "n_tokens"),
        _digest(array_join(col("ids").cast("array<string>"), " "), "ids_sha256"),
        _digest("decoded", "decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text after line deduplication and the removed line numbers."""
    deduplicated = line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", _size("removed_lines", "n_removed"), "removed_lines", "text"
    )
