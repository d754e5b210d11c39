"""Conversations as training windows within a token budget, in built-in functions only.

A window reads ``<s>`` and then, for each turn, ``<|turn|>role<|text|>text</s>``. A control string
inside a role or text gets a backslash after its first character, or one more if it has some there
already. All other text stays as it is, and `unescaped` gives back exactly the input.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    format_string,
    get,
    greatest,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

BEGIN = "<s>"
TURN = "<|turn|>"
TEXT = "<|text|>"
END = "</s>"
# The template's own markers, and those that common tokenizers would take for special tokens.
CONTROL_STRINGS = (
    BEGIN,
    TURN,
    TEXT,
    END,
    "[INST]",
    "[/INST]",
    "<|endoftext|>",
    "<|startoftext|>",
)
_CONTROL_TAIL = (
    r"(\\*(?:" + "|".join(re.escape(name[1:]) for name in CONTROL_STRINGS) + "))"
)

_MARKER_TOKENS = 4  # per turn: three markers and the role
_SECTION_TURNS = 256  # the most new turns that one row ever holds


@dataclass(frozen=True)
class TokenBudget:
    """The tokens of a window, and how much of the earlier conversation it may repeat."""

    tokens: int = 1024
    history_tokens: int = 256
    history_turns: int = 2

    def __post_init__(self) -> None:
        if self.tokens < 1 or not 0 <= self.history_turns <= _SECTION_TURNS:
            raise ValueError(
                f"tokens must be positive and history_turns 0 to {_SECTION_TURNS}"
            )


def escape_control_strings(text: Column) -> Column:
    """The text without any control string in it."""
    return regexp_replace(text, r"([<\[])" + _CONTROL_TAIL, r"$1\\$2")


def unescape_control_strings(text: Column) -> Column:
    """The inverse of `escaped`."""
    return regexp_replace(text, r"([<\[])\\" + _CONTROL_TAIL, "$1$2")


def estimate_tokens(text: Column) -> Column:
    """A token for up to four letters, up to three digits, or any other visible character."""
    return regexp_count(text, lit(r"\p{L}{1,4}|\p{N}{1,3}|\S"))


def _prefix_sums(amounts: Column, start: int = 0) -> Column:
    """Element ``i`` is ``start`` plus the first ``i`` amounts."""
    first = array(lit(start)).cast("array<long>")
    return aggregate(
        amounts, first, lambda sums, n: array_append(sums, _last_element(sums) + n)
    )


def _last_element(values: Column) -> Column:
    return try_element_at(values, lit(-1))


def _number_turns(turns: DataFrame) -> DataFrame:
    """Add ``place``, a turn's number from 0. A long conversation is numbered in blocks."""
    block = coalesce(floor(col("turn") / _SECTION_TURNS), lit(2**63 - 1))
    turns = turns.withColumn("block", block)
    earlier = F.sum("count").over(Window.partitionBy("conv").orderBy("block")) - col(
        "count"
    )
    starts = (
        turns.groupBy("conv", "block")
        .count()
        .select("conv", "block", earlier.alias("start"))
    )
    inside = Window.partitionBy("conv", "block").orderBy("turn", "role", "text")
    place = col("start") + row_number().over(inside) - 1
    return turns.join(starts, ["conv", "block"]).withColumn("place", place)


def _split_into_sections(numbered: DataFrame, budget: TokenBudget) -> DataFrame:
    """Rows of consecutive ``turns``, of which the first ``n_old`` only serve as history.

    An opening system turn is not among them; it stands in ``system``, a list of one or none.
    """
    place = col("place")
    turn = struct("place", "role", "text", "tokens")
    is_system = (place == 0) & (col("role") == "system")
    own, ahead = (
        floor((place + more) / _SECTION_TURNS) for more in (0, budget.history_turns)
    )
    sections = (
        numbered.withColumn("section", explode(sequence(own, ahead)))
        .groupBy("conv", "section")
        .agg(
            sort_array(collect_list(when(~is_system, turn))).alias("turns"),
            count_if((own < col("section")) & ~is_system).cast("int").alias("n_old"),
            bool_or(own == col("section")).alias("has_new"),
        )
        .filter("has_new")
    )
    systems = numbered.filter(is_system).select("conv", array(turn).alias("system"))
    joined = sections.join(systems, "conv", "left")
    return joined.withColumn("system", coalesce("system", array()))


def _find_window_starts(budget: TokenBudget) -> Column:
    """Per window, where in ``turns`` its history (``old``) and its new turns (``new``) begin."""
    turns = col("turns")
    sums = col("sums")
    room = col("room")

    def opening(old: Column, new: Column) -> Column:
        return struct(old.alias("old"), new.alias("new"))

    def add_turn(openings: Column, index: Column) -> Column:
        role = turns[index].role
        next_role = get(turns, index + 1).role
        answer_end = index + 2
        is_prompt = (role != "assistant") & (next_role == "assistant")
        together = is_prompt & (get(sums, answer_end) - sums[index] <= room)
        end = sums[when(together, answer_end).otherwise(index + 1)]
        reachable = F.filter(
            sequence(greatest(index - budget.history_turns, lit(0)), index),
            lambda old: (sums[index] - sums[old] <= budget.history_tokens)
            & (end - sums[old] <= room),
        )
        fits = end - get(sums, _last_element(openings).old) <= room
        opened = array_append(
            openings, opening(coalesce(get(reachable, 0), index), index)
        )
        return when(fits, openings).otherwise(opened)

    none = array().cast("array<struct<old: int, new: int>>")
    chosen = aggregate(sequence("n_old", size(turns) - 1), none, add_turn)
    return when(size(turns) > 0, chosen).otherwise(array(opening(lit(0), lit(0))))


def _split_into_windows(sections: DataFrame, budget: TokenBudget) -> DataFrame:
    """One row per window, with all the ``turns`` that it shows."""
    fixed = 1 + coalesce(get("system", 0).tokens, lit(0))
    old = col("opening.old")
    new = col("opening.new")
    sums = col("sums")
    stop = coalesce(get("openings", col("index") + 1).new, size("turns"))
    is_first = (col("section") == 0) & (col("index") == 0)
    return (
        sections.withColumns(
            {"sums": _prefix_sums(col("turns.tokens")), "room": budget.tokens - fixed}
        )
        .withColumn("openings", _find_window_starts(budget))
        .select("*", posexplode_outer("openings").alias("index", "opening"))
        .select(
            "conv.conv_id",
            when(is_first, 0).otherwise(get("turns", new).place).alias("first_turn"),
            when(is_first, 0).otherwise(size("system") + new - old).alias("n_repeated"),
            (fixed + sums[stop] - sums[old]).alias("n_tokens"),
            concat("system", F.slice("turns", old + 1, stop - old)).alias("turns"),
        )
    )


def format_windows(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    text_tokens: Column | None = None,
) -> DataFrame:
    """Cut rows of ``conv_id``, ``turn``, ``role`` and ``text`` into formatted windows.

    Prefix sums of the turns' tokens choose spans of whole turns, and a prompt stays with its
    answer where both fit. Every window repeats an opening system turn and then limited history;
    these are its first ``n_repeated`` turns. ``loss_spans`` covers the texts of the other assistant
    turns, in code points with the end excluded, so that each is learned exactly once. Windows are
    ordered by ``first_turn``, the place of their first new turn, and have at most 256 new turns.
    ``text_tokens`` is a column with exact counts, if there is one; else they are estimated.

    A turn that is too long is not cut: its window is ``over_budget``. A null role or text is empty.
    Null turn numbers come last, ties go by role and text, and repeated rows are separate turns.
    Rows without ``conv_id`` form one conversation. Other columns are ignored.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    tokens = estimate_tokens(text)
    tokens = tokens if text_tokens is None else coalesce(text_tokens, tokens)
    plain = turns.select(
        struct("conv_id").alias("conv"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        (tokens.cast("long") + _MARKER_TOKENS).alias("tokens"),
    )

    def rendered(turn: Column) -> Column:
        return struct(
            concat(lit(TURN), escape_control_strings(turn.role), lit(TEXT)).alias(
                "head"
            ),
            concat(escape_control_strings(turn.text), lit(END)).alias("body"),
            (turn.role == "assistant").alias("is_answer"),
        )

    def loss_span(part: Column, index: Column) -> Column:
        start = col("ends")[index] + F.length(part.head)
        end = col("ends")[index + 1] - len(END)
        is_target = part.is_answer & (index >= col("n_repeated"))
        return when(is_target, struct(start.alias("start"), end.alias("end")))

    shown = transform("parts", lambda part: concat(part.head, part.body))
    return (
        _split_into_windows(_split_into_sections(_number_turns(plain), budget), budget)
        .withColumn("parts", transform("turns", rendered))
        .withColumn(
            "ends", _prefix_sums(transform(shown, lambda s: F.length(s)), len(BEGIN))
        )
        .select(
            "conv_id",
            "first_turn",
            "n_repeated",
            "n_tokens",
            (col("n_tokens") > budget.tokens).alias("over_budget"),
            concat(lit(BEGIN), array_join(shown, "")).alias("text"),
            array_compact(transform("parts", loss_span)).alias("loss_spans"),
        )
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Add what a window's text and mask alone say: its new ``turns``, and the ``learned`` text."""

    def parsed(part: Column) -> Column:
        role, body = (substring_index(part, TEXT, side) for side in (1, -1))
        text = substring_index(body, END, 1)
        return struct(
            unescape_control_strings(role).alias("role"),
            unescape_control_strings(text).alias("text"),
        )

    def masked(span: Column) -> Column:
        start = (span.start + 1).cast("int")
        length = (span.end - span.start).cast("int")
        return unescape_control_strings(col("text").substr(start, length))

    new = F.filter(
        split("text", re.escape(TURN)), lambda _, index: index > col("n_repeated")
    )
    learned = array_join(transform("loss_spans", masked), "")
    return windows.withColumns({"turns": transform(new, parsed), "learned": learned})


def audit_windows(windows: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of `read_back`, to hold against the source.

    A digest needs a whole conversation in one row, which the windows themselves never do.
    """
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    piece = struct("first_turn", array_join(lines, "").alias("turns"), "learned")
    learned = array_join("pieces.learned", "")
    return (
        parse_windows(windows)
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            sort_array(collect_list(piece)).alias("pieces"),
            F.sum(F.length("text")).alias("formatted_chars"),
            count("*").alias("n_windows"),
        )
        .select(
            "conv_id",
            "n_turns",
            sha2(array_join("pieces.turns", ""), 256).alias("turns_sha256"),
            F.length(learned).cast("long").alias("loss_chars"),
            sha2(learned, 256).alias("loss_sha256"),
            "formatted_chars",
            "n_windows",
        )
    )
