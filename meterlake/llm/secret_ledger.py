"""Incremental secret scanning of a history, scanning each distinct text once per rule version.

A *blob* is a text identified by its SHA-256 hash. The *ledger* is a Parquet directory that records
which rule versions have scanned each blob, and their findings. It stores offsets, never the secrets
themselves. Each row is valid on its own, so interrupted or repeated runs are safe.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from meterlake.llm.support.rows import (
    left_join_sparse,
    filter_possible_matches,
    text_or_empty,
)
from meterlake.llm.support.scratch import ScratchDir, stored
from meterlake.llm.support.texts import blocks
from meterlake.sources.folders import Folders

_FINDING_TYPE = pa.struct(
    {"rule": pa.string(), "kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
)
LEDGER_SCHEMA = """blob string, rules array<string>,
    findings array<struct<rule: string, kind: string, start: int, end: int>>"""


def _entropy(text: str) -> float:
    return -sum(
        n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
    )


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. The regex ``pattern`` must be valid in both Python and RE2.

    Matches are leftmost and non-overlapping. The full match is reported if capture group
    ``secret_group`` has at least ``min_chars`` characters and ``min_entropy`` bits per character.
    """

    kind: str
    pattern: str
    min_chars: int = 0
    secret_group: int = 0
    min_entropy: float = 0.0

    @property
    def version(self) -> str:
        """A fingerprint that changes whenever any field of the rule changes."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each finding, in code points."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            secret = match[self.secret_group] or ""
            if len(secret) >= self.min_chars and _entropy(secret) >= self.min_entropy:
                yield match.span()


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_chars=12,
        secret_group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("private_key", "-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----"),
    Rule("service_token", r"\b(?:gh[opsur]_|xox[abprs]-|[sr]k_live_)[A-Za-z0-9-]{20,}"),
    Rule("web_token", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    Rule("url_password", r"://[^\s:/@]+:([^\s:/@]+)@", min_chars=6, secret_group=1),
    Rule("random", "[A-Za-z0-9+/_-]{40,}={0,2}", min_entropy=4.5),
)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the ledger. Each row has a ``blob``, one run's ``rules`` and their ``findings``."""
    if not Folders(spark).exists(path):
        return spark.createDataFrame([], LEDGER_SCHEMA).limit(0)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def _content_hash() -> Column:
    return sha2(text_or_empty(), 256)


def _collect_array_union(col_name: str) -> Column:
    return array_distinct(flatten(collect_set(col_name))).alias(col_name)


def _find_unscanned_blobs(
    blobs: DataFrame, ledger: DataFrame, rule_versions: Column
) -> DataFrame:
    """Return the blobs that need scanning, each with the ``rule_versions`` not yet applied."""
    scanned = ledger.groupBy("blob").agg(_collect_array_union("rules"))
    missing = coalesce(array_except(rule_versions, "rules"), rule_versions).alias(
        "rules"
    )
    pending = (
        blobs.select("blob")
        .distinct()
        .join(scanned, "blob", "left")
        .select("blob", missing)
    )
    return pending.filter(size("rules") > 0)


def _scan_blobs(pending_blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob's ``text`` with its pending ``rules`` and return the new ledger rows."""
    rules_by_version = {rule.version: rule for rule in rules}

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            findings = [[] for _ in range(len(block))]
            rows = pc.list_parent_indices(block["rules"])
            versions = block["rules"].flatten()
            for version, rule in rules_by_version.items():
                pending_rows = rows.filter(pc.equal(versions, version))
                # Use RE2 as a fast prefilter, then get the match offsets with Python's re.
                has_match = pc.match_substring_regex(
                    block["text"].take(pending_rows), rule.pattern
                )
                for row in pending_rows.filter(has_match).to_pylist():
                    spans = rule.spans(block["text"][row].as_py())
                    findings[row] += [(version, rule.kind, *span) for span in spans]
            findings_array = pa.array(findings, pa.list_(_FINDING_TYPE))
            yield block.select(["blob", "rules"]).append_column(
                "findings", findings_array
            )

    return pending_blobs.mapInArrow(scan_batches, LEDGER_SCHEMA)


def scan_history(
    history: DataFrame, ledger_path: str, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Add ``blob`` and ``findings`` to every row, skipping scans already recorded in the ledger.

    ``history`` has one row per version, with ``text`` and any metadata such as path and commit.
    A finding has ``kind``, ``start`` and ``end`` (exclusive), with offsets in code points. Findings
    are sorted by start, then by order in ``rules``. Findings from other rule versions are omitted.

    Null text is treated as the empty blob and has no findings. Long texts are not truncated. All
    rows are preserved, including duplicates and rows with nulls. Existing ``blob`` and ``findings``
    columns are overwritten.
    """
    spark = history.sparkSession
    rule_versions = lit([rule.version for rule in rules]).cast("array<string>")
    blobs = history.select(_content_hash().alias("blob"), text_or_empty())
    with ScratchDir(spark, "secret-scan") as scratch:
        unscanned = scratch.table(
            _find_unscanned_blobs(blobs, read_ledger(spark, ledger_path), rule_versions)
        )
        if not unscanned.isEmpty():
            texts = filter_possible_matches(blobs, unscanned).dropDuplicates(["blob"])
            _scan_blobs(texts.join(unscanned, "blob"), rules).write.mode(
                "append"
            ).parquet(ledger_path)

    def with_sort_key(finding: Column) -> Column:
        rank = array_position(rule_versions, finding.rule).alias("rank")
        return struct(finding.start, rank, finding.dropFields("rule").alias("finding"))

    active_findings = F.filter(
        sort_array(transform("findings", with_sort_key)), lambda x: x.rank > 0
    )
    findings_by_blob = (
        read_ledger(spark, ledger_path)
        .filter(size("findings") > 0)
        .groupBy("blob")
        .agg(_collect_array_union("findings"))
        .select("blob", active_findings["finding"].alias("findings"))
    )
    hashed = history.withColumn("blob", _content_hash())
    joined = left_join_sparse(
        hashed, col("blob"), stored(findings_by_blob, "secret-findings")
    )
    return joined.withColumn("findings", coalesce("findings", array()))
