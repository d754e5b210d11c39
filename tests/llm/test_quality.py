import base64
import math
import random
from collections import Counter

import pytest
import sentencepiece

from meterlake.llm.quality import assess_quality, drop_rejected
from meterlake.llm.support.pretokens import resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    documents,
    generate_text,
    with_edge_case_rows,
)

ENGLISH_TEXT = (
    "The garage has twelve chargers, and each of them reports its counter every quarter of an "
    "hour. At the end of a month the owners get an invoice that lists energy by tariff period. "
    "When a gateway fails, its readings arrive late, so the bill is corrected afterwards."
)
CLEAN_SAMPLES = [
    ("en", ENGLISH_TEXT),
    (None, ENGLISH_TEXT),
    (
        "de",
        "Die Garage hat zwölf Ladepunkte, und jeder meldet viertelstündlich seinen Zählerstand. "
        "Am Ende des Monats erhalten die Eigentümer eine Rechnung mit allen Tarifzeiten.",
    ),
    (
        "en",
        "В гараже двенадцать зарядных станций, и каждая передаёт показания счётчика раз в четверть "
        "часа. В конце месяца владельцы получают счёт за энергию по всем тарифам.",
    ),
]
# Deliberately corrupted texts, keyed by the metric each should fail.
LOW_QUALITY_TEXTS = {
    "tokens_per_word": " ".join(f"{word}%$&#@" for word in ENGLISH_TEXT.split()),
    "entropy": " ".join(
        random.Random(1).choices("buy cheap best now free deal".split(), k=300)
    ),
    "fallback_share": ENGLISH_TEXT.replace(" ", " \U0001f700 "),
    "chars_per_token": base64.encodebytes(random.Random(1).randbytes(2000)).decode(),
}


def test_base_metrics_match_brute_force(shuffling_spark):
    eight_gram = "a b c d e f g h"
    rows = with_edge_case_rows(
        [
            f"{eight_gram} {generate_text(1, 38)} {eight_gram}",
            f"{eight_gram} {generate_text(1, 37)} {eight_gram}",
            eight_gram,
            eight_gram,
            "z " * 9,
            "same\n \n \nsame\nsame \n# <b> | 5% & *$\nsame",
            generate_text(2, 19),
            generate_text(2, 20),
        ]
    )
    base_columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    actual = assess_quality(documents(shuffling_spark, rows))
    expected = [
        (doc_id, *brute_force.compute_base_metrics(text), False)
        for doc_id, text in rows
    ]
    assert_same_rows(
        actual.selectExpr("doc_id", *base_columns, "kept AND base_failed"), expected
    )


@pytest.fixture(scope="module")
def judged(spark):
    rows = [*CLEAN_SAMPLES, *(("en", text) for text in LOW_QUALITY_TEXTS.values())]
    return assess_quality(
        spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    ).collect()


def test_keeps_prose_and_rejects_low_quality_text_on_expected_metric(judged):
    assert [row.kept for row in judged] == [True] * len(CLEAN_SAMPLES) + [False] * len(
        LOW_QUALITY_TEXTS
    )
    assert judged[3].script == "cyrillic"
    for row, metric in zip(judged[len(CLEAN_SAMPLES) :], LOW_QUALITY_TEXTS):
        assert metric in row.breaches and not row.base_failed


def test_fertility_matches_full_text_tokenization(judged):
    tokenizer = sentencepiece.SentencePieceProcessor(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )
    for row in judged:
        words = row.text.split()
        n = len(ids := tokenizer.encode(" ".join(words)))
        entropy = -sum(
            count / n * math.log2(count / n) for count in Counter(ids).values()
        )
        fallbacks = sum(map(tokenizer.is_byte, ids))
        expected = n, n / len(words), sum(map(len, words)) / n, fallbacks / n, entropy
        assert tuple(row.fertility["piece_bpe_32k.model"]) == pytest.approx(expected)


def test_drop_rejected_preserves_columns(spark):
    docs = documents(
        spark,
        [
            (1, ENGLISH_TEXT),
            (1, ENGLISH_TEXT),
            (None, ENGLISH_TEXT),
            (2, None),
            (3, "short"),
        ],
    )
    assert_same_rows(drop_rejected(docs), docs.collect()[:3])


def test_handles_empty_input(spark):
    assert assess_quality(documents(spark, [])).collect() == []
