"""Small synthetic corpora and shared test helpers."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Documents = list[tuple[int | None, str | None]]

# Column names that the operators also use, included to catch name collisions.
CONFLICTING_COLUMNS = (
    "doc node root line digest unit row start count _key _fields _word _bits _removed _keep_one "
    "n_tokens n_words kept ids decoded blob findings removed_lines removed_spans"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  two   words \n\n",
    "It's 42, isn't it? We'll see; I'M 3.14 o'clock''s",
    "Ünïcode ÉTÉ été ΟΔΟΣ İstanbul ǅ ß ﬁ K×Ö÷ÿ. Ÿ, µª",
    "no break    wide 　 \x85next\x1cfile line ​",
    "日本語のテキスト、한국어 😀👩‍👩‍👧 \x00\x7f ﻿ \U0010ffff",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> </w> word</w>",
    "line\r\nends\r\n\r\n  indented\n\ttabbed \n",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from random syllables. Texts with different seeds share no long passage."""
    rng = random.Random(seed)
    syllables = "ba do fe gi ku la mé no pi ra su té vo wa xe zu on el ir ast".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10_000)}"
    return " ".join(words)


def with_edge_case_rows(texts: Iterable[str | None]) -> Documents:
    """Assign IDs and append edge cases: unusual or long texts, null IDs, duplicate IDs and rows."""
    rows: Documents = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(900, 30_000)])
    )
    rows += [
        (None, generate_text(901, 90)),
        (None, generate_text(902, 90)),
        (None, None),
    ]
    rows += [(-5, generate_text(903, 90)), (-5, generate_text(904, 90))]
    return rows + [(2**62, generate_text(905, 90))] * 2


def documents(spark: SparkSession, rows: Documents) -> DataFrame:
    """Build a two-partition DataFrame with extra columns that have conflicting or unusual names."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    extra_columns = {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b c"]}
    return (
        spark.createDataFrame(pa.table(columns)).coalesce(2).withColumns(extra_columns)
    )


def assert_same_rows(actual_df: DataFrame, expected_rows: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicate counts and ignoring order."""

    def to_hashable(value: object) -> object:
        if isinstance(value, list | tuple):
            return tuple(map(to_hashable, value))
        return bytes(value) if isinstance(value, bytearray) else value

    actual = Counter(map(to_hashable, actual_df.collect()))
    expected = Counter(map(to_hashable, expected_rows))
    unexpected, missing = (
        str(list(rows))[:600] for rows in (actual - expected, expected - actual)
    )
    assert actual == expected, f"unexpected: {unexpected}\nmissing: {missing}"
