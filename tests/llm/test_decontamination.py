import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm.decontamination import drop_contaminated, find_contamination
from meterlake.llm.support.texts import as_utf8_bytes
from meterlake.llm.wu_manber import WuManber
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    documents,
    generate_text,
    with_edge_case_rows,
)

BENCHMARK_WORDS = generate_text(1, 30).split()
BENCHMARK_ITEMS = [
    (10, " ".join(BENCHMARK_WORDS)),
    (9, " ".join(BENCHMARK_WORDS[5:20])),
    (9, "Just three WORDS"),
    (3, "ÉTÉ"),
    (3, "ÉTÉ"),
    (None, "an item without id"),
    (4, None),
    (5, " ?! "),
]
ROWS = with_edge_case_rows(
    [
        f"{generate_text(2, 400)} {' '.join(BENCHMARK_WORDS[3:17])}. {generate_text(3, 9)} {'--'.join(BENCHMARK_WORDS[20:])}",
        " ".join(BENCHMARK_WORDS[:9]),
        " ".join(BENCHMARK_WORDS[9:12]),
        "x" + " ".join(BENCHMARK_WORDS[:10]),
        "just, THREE_words just three wordsmith",
        "(an item without id)",
    ]
)


def benchmark(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=24), max_size=8, unique=True),
    st.text("ab", max_size=60),
    st.sampled_from([1, 40]),
)
def test_wu_manber_finds_every_occurrence(patterns, text, repetitions):
    text = (text + "".join(patterns)) * repetitions
    starts, pattern_ids = WuManber(as_utf8_bytes(pa.array(patterns, pa.string()))).find(
        text.encode()
    )
    expected = [
        (start, pattern_id)
        for start in range(len(text))
        for pattern_id, pattern in enumerate(patterns)
        if text.startswith(pattern, start)
    ]
    assert sorted(zip(starts.tolist(), pattern_ids.tolist())) == expected


def test_contamination_matches_brute_force(spark):
    actual = find_contamination(documents(spark, ROWS), benchmark(spark))
    assert_same_rows(actual, brute_force.contamination(ROWS, BENCHMARK_ITEMS))
    assert actual.filter("doc_id = 0").first().item_ids == ["10", "9"]


def test_multi_block_benchmark_matches_brute_force(shuffling_spark):
    docs = documents(shuffling_spark, ROWS)
    items = benchmark(shuffling_spark)
    actual = find_contamination(docs, items, block_bytes=150)
    assert_same_rows(actual, brute_force.contamination(ROWS, BENCHMARK_ITEMS))


def test_only_contaminated_rows_are_dropped(shuffling_spark):
    docs = documents(shuffling_spark, ROWS)
    clean_docs = drop_contaminated(docs, benchmark(shuffling_spark))
    assert_same_rows(
        clean_docs, [row for row in docs.collect() if row.doc_id not in (0, 4, 5, 12)]
    )


def test_handles_empty_inputs(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).isEmpty()
    actual = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert_same_rows(actual, [(1, 2, [], [])])
