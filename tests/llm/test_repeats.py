import tracemalloc
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm.induced_sorting import build_suffix_array
from meterlake.llm.repeats import RepeatSearchConfig, remove_repeats
from meterlake.llm.spill import SpillConfig, PriorityQueue
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    documents,
    replace_random_words,
    generate_text,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("spill")


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(2, 4), max_size=80),
    st.integers(1, 4),
    st.sampled_from([2, 30, 1000]),
    st.sampled_from([16, 96, 4096]),
)
def test_suffix_array_and_lcp_match_naive_sort(
    folder, text, repetitions, max_lcp, memory_rows
):
    text = text * repetitions
    pages = build_suffix_array(
        [np.array(text, np.int64)],
        5,
        max_lcp,
        SpillConfig(folder.as_uri(), memory_rows),
    )
    suffix_order = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    expected = [
        [start, min(max_lcp, len(commonprefix([text[start:], text[prev_start:]])))]
        for start, prev_start in zip(suffix_order, [len(text), *suffix_order])
    ]
    assert [pair for page in pages for pair in page.tolist()] == expected


def test_priority_queue_spills_to_disk_and_cleans_up(tmp_path):
    keys = np.random.default_rng(0).permutation(5000)
    queue = PriorityQueue(SpillConfig(tmp_path.as_uri(), memory_rows=256))
    for batch in np.split(keys, 100):
        queue.push(np.column_stack([batch, -batch]))
    assert len(list(tmp_path.iterdir())) > 10
    assert np.concatenate(list(queue.drain())).tolist() == [
        [key, -key] for key in range(5000)
    ]
    assert not list(tmp_path.iterdir())


def test_shard_sort_peak_memory_is_well_below_suffix_array_size(tmp_path):
    text = np.frombuffer(generate_text(1, 40_000).encode(), np.uint8).astype(np.uint16)
    tracemalloc.start()
    pages = build_suffix_array(
        np.array_split(text, 100), 256, 400, SpillConfig(tmp_path.as_uri(), 1 << 13)
    )
    total = sum(int(page[:, 0].sum()) for page in pages)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert total == sum(range(len(text)))
    assert peak < len(text) * 32 / 3


def get_removal_results(spark, rows, config=RepeatSearchConfig()):
    result = remove_repeats(documents(spark, rows), config)
    return result.select("doc_id", "removed_spans", "kept_bytes")


def test_removed_bytes_match_brute_force(spark):
    passage = generate_text(1, 600)
    duplicated = generate_text(2, 100)
    at_threshold, below_threshold, split_passage = (
        generate_text(seed, 200).replace("é", "e") for seed in (3, 4, 5)
    )
    rows = with_edge_case_rows(
        [
            *(replace_random_words(passage, seed, 6) for seed in range(4)),
            *(
                f"{sep}{at_threshold[:400]}{sep}{below_threshold[:399]}{sep}"
                for sep in "12"
            ),
            *(
                f"{generate_text(seed, 80)}{letter}{duplicated}{letter}"
                for seed, letter in enumerate("éè", 20)
            ),
            f"{generate_text(6, 90)} | {generate_text(7, 30)} | {generate_text(6, 90)}",
            split_passage[:300],
            split_passage[300:600],
            split_passage[:600],
            "a" * 400,
            "b" * 401,
            "xyz" * 3000,
        ]
    )
    assert_same_rows(get_removal_results(spark, rows), brute_force.repeats(rows, 400))


def test_frequent_passage_split_across_shards_matches_brute_force(shuffling_spark):
    passage = generate_text(1, 12)
    rows = [
        (n, generate_text(n, 6) + passage[n % 9 :] + generate_text(-n - 500, 6))
        for n in range(2, 120)
    ]
    rows += [
        (200, generate_text(7, 12)[:60] + "!"),
        (201, generate_text(7, 12)[:55] + "?"),
    ]
    config = RepeatSearchConfig(
        min_bytes=40, choices=20, shard_bytes=3000, memory_rows=512
    )
    assert_same_rows(
        get_removal_results(shuffling_spark, rows, config),
        brute_force.repeats(rows, 40),
    )


def test_handles_empty_input(spark):
    assert get_removal_results(spark, []).isEmpty()
