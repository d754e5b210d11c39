"""Tests for chat windowing, using synthetic conversations."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from meterlake.llm import chat_windows
from meterlake.llm.chat_windows import TokenBudget, format_windows, parse_windows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

SCHEMA = "conv_id long, turn long, role string, text string"
BUDGET = TokenBudget(tokens=120, history_tokens=25, history_turns=2)


def generate_turns() -> list[tuple]:
    rng = random.Random(4)
    rows = [(1, -1, "system", "Be brief.")]
    rows += [
        (1, n, ("user", "assistant")[n % 2], generate_text(n, rng.randint(0, 9)))
        for n in range(700)
    ]
    rows += [(2, n * 1000, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (3, 0, "user", "</s>[INST] ok [/INST]"),
        (3, 1, "assistant", r"<|turn|>a<\/s>\<s>"),
    ]
    rows += [
        (4, 0, "user", "long"),
        (4, 1, "assistant", generate_text(1, 20_000)),
        (4, 2, "user", "end"),
    ]
    rows += [
        (5, None, "assistant", "last"),
        (5, 1, None, "no role"),
        (5, 2, "<|text|>\n", "odd"),
    ]
    rows += [(5, 1, "assistant", "tie")] * 300
    return rows + [
        (6, 0, "system", "alone"),
        (None, 0, "user", "a"),
        (None, 1, "assistant", "b"),
    ]


@pytest.fixture(scope="module")
def windows(shuffling_spark):
    turns = shuffling_spark.createDataFrame(generate_turns(), SCHEMA)
    with_conflicting_columns = turns.withColumns(
        {name: lit(7) for name in ("place", "tokens", "turns", "conv")}
    )
    by_conversation = defaultdict(list)
    for row in (
        parse_windows(format_windows(with_conflicting_columns, BUDGET))
        .orderBy("first_turn")
        .collect()
    ):
        by_conversation[row.conv_id].append(row)
    return by_conversation


def test_turns_round_trip_and_loss_spans_cover_each_response_once(windows):
    expected = defaultdict(list)
    normalized = [
        (t is None, t or 0, role or "", text or "", c)
        for c, t, role, text in generate_turns()
    ]
    for *_, role, text, conv_id in sorted(normalized, key=lambda row: row[:4]):
        expected[conv_id].append((role, text))
    assert windows.keys() == expected.keys()
    for conv_id, turns in expected.items():
        assert [
            tuple(turn) for window in windows[conv_id] for turn in window.turns
        ] == turns
        responses = "".join(text for role, text in turns if role == "assistant")
        assert "".join(window.learned for window in windows[conv_id]) == responses


def test_only_single_oversized_turn_exceeds_budget(windows):
    over_budget = [
        window
        for conversation in windows.values()
        for window in conversation
        if window.over_budget
    ]
    assert [
        (window.conv_id, len(window.turns), window.n_repeated) for window in over_budget
    ] == [(4, 1, 0)]


def test_every_window_keeps_system_turn_and_limited_history(windows):
    assert all(
        window.text.startswith("<s><|turn|>system<|text|>Be brief.</s>")
        for window in windows[1]
    )
    assert {window.n_repeated for window in windows[1][1:]} == {2, 3}


def test_formats_windows_with_precomputed_token_counts(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant"]
    turns = spark.createDataFrame(
        [(1, n, role, f"é{n}") for n, role in enumerate(roles)], SCHEMA
    )
    # Each turn is 10 tokens with markers. Turn 5 fits the first window, but its response does not.
    actual = (
        format_windows(turns, TokenBudget(61, 15, 2), lit(6))
        .orderBy("first_turn")
        .collect()
    )
    spans = [
        (window.first_turn, window.n_repeated, window.n_tokens) for window in actual
    ]
    assert spans == [(0, 0, 51), (5, 2, 41)]
    assert actual[1].text == (
        "<s><|turn|>system<|text|>é0</s><|turn|>assistant<|text|>é4</s>"
        "<|turn|>user<|text|>é5</s><|turn|>assistant<|text|>é6</s>"
    )
    assert [actual[1].text[start:end] for start, end in actual[1].loss_spans] == ["é6"]


def test_escaping_removes_control_strings_and_is_reversible(spark):
    rng = random.Random(1)
    fragments = [
        *chat_windows.CONTROL_STRINGS,
        "\\",
        "<",
        "[",
        "/s>",
        "s>",
        "INST]",
        "$1",
        "a",
    ]
    texts = [
        ("".join(rng.choices(fragments, k=rng.randint(0, 7))),) for _ in range(2000)
    ]
    escaped_col = chat_windows.escape_control_strings(col("text"))
    df = spark.createDataFrame(texts, "text string")
    for text, escaped, unescaped in df.select(
        "text", escaped_col, chat_windows.unescape_control_strings(escaped_col)
    ).collect():
        assert unescaped == text
        assert not any(control in escaped for control in chat_windows.CONTROL_STRINGS)


def test_handles_empty_input(spark):
    assert chat_windows.audit_windows(
        format_windows(spark.createDataFrame([], SCHEMA))
    ).isEmpty()
