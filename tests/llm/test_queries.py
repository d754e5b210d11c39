"""Validate the sample corpus reports against SQL, brute force or the tokenizers library."""

import hashlib
import math
import re
import zlib
from collections import Counter

import duckdb
import pytest

from meterlake.llm import check_sql, queries
from tests.llm import brute_force
from tests.llm.corpora import assert_same_rows
from tests.llm.test_tokens import BYTES, WORDS, library, reference_token_ids


def digest(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


@pytest.fixture(scope="module")
def sql(sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        yield lambda query: connection.sql(query).fetchall()


@pytest.fixture(scope="module")
def rows(sql):
    return sql("SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id")


def test_benchmark_overlap(spark, sample_dir, sql):
    actual = queries.benchmark_overlap(spark, sample_dir)
    assert_same_rows(actual, sql(check_sql.BENCHMARK_OVERLAP_SQL))


def test_near_duplicate_groups(spark, sample_dir, sql):
    actual = queries.near_duplicate_groups(spark, sample_dir)
    assert_same_rows(actual, sql(check_sql.NEAR_DUPLICATE_GROUPS_SQL))


def test_repeated_passages(spark, sample_dir, rows):
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            digest(kept_bytes),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, brute_force.repeats(rows, 400)
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_quality_verdicts_match_labels(spark, sample_dir, sql, rows):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    assert all(
        verdicts[doc_id][1:7] == brute_force.compute_base_metrics(text)
        for doc_id, text in rows
    )
    labels = sql("SELECT doc_id, quality = 1 FROM labels")
    correct = [
        verdicts[doc_id].kept == label
        for doc_id, label in labels
        if not verdicts[doc_id].base_failed
    ]
    assert sum(correct) >= 0.97 * len(correct) > 0


def test_document_tokens(spark, sample_dir, rows):
    expected = [
        (
            doc_id,
            len(text.encode()),
            n := len(reference_token_ids(BYTES, text)),
            n > 1024,
        )
        for doc_id, text in rows
    ]
    assert_same_rows(queries.document_tokens(spark, sample_dir), expected)


def test_secret_findings(spark, sample_dir, rows):
    key_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = {
        "assign": (key_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }

    def compute_expected(text):
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in rules.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        serialized = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
        )
        return *(sum(span[0] == kind for span in spans) for kind in rules), digest(
            serialized
        )

    actual = queries.secret_findings(spark, sample_dir).drop("spans")
    assert_same_rows(
        actual, [(doc_id, *compute_expected(text)) for doc_id, text in rows]
    )


def test_language_model_scores(spark, sample_dir, rows):
    tokens_by_doc = {doc_id: [*brute_force.words(text), None] for doc_id, text in rows}
    held_out = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(b"%d" % doc_id) % 10 == 0
    }
    counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out
        for token in tokens_by_doc[doc_id]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)

    actual = (
        queries.language_model_scores(spark, sample_dir).orderBy("doc_id").collect()
    )
    for row, (doc_id, doc_tokens) in zip(actual, tokens_by_doc.items(), strict=True):
        num_known = sum(token in counts for token in doc_tokens)
        assert row[:5] == (
            doc_id,
            doc_id in held_out,
            len(doc_tokens),
            num_known,
            counts.total(),
        )
        base_score = sum(
            math.log10((counts[token] + 0.1) / total) for token in doc_tokens
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-10)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_bpe_round_trip(spark, sample_dir, rows):
    def compute_expected(text):
        ids = reference_token_ids(WORDS, text)
        decoded = library(WORDS).decode(ids, skip_special_tokens=False)
        return len(ids), digest(" ".join(map(str, ids))), digest(decoded)

    actual = queries.bpe_round_trip(spark, sample_dir)
    assert_same_rows(
        actual, [(doc_id, *compute_expected(text)) for doc_id, text in rows]
    )


def test_line_dedup_removes_duplicates_and_keeps_most_distinct_lines(
    spark, sample_dir, rows
):
    def count_lines(texts):
        return Counter(
            line for text in texts for line in text.split("\n") if line.strip()
        )

    actual = queries.deduplicated_lines(spark, sample_dir).collect()
    before = count_lines(text for _, text in rows)
    after = count_lines(row.text or "" for row in actual)
    assert len(actual) == len(rows) and set(after.values()) == {1}
    assert after.keys() <= before.keys() and len(after) > 0.9 * len(before)
