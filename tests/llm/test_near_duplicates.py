import random

import numpy as np

from meterlake.llm.near_duplicates import drop_near_duplicates, find_groups
from meterlake.llm.signatures import CoordinateIndex, Similarity
from meterlake.llm.support.scratch import ScratchDir
from meterlake.llm.support.union_find import DisjointSets
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    documents,
    replace_random_words,
    generate_text,
    with_edge_case_rows,
)


def test_prefix_and_skip_merging_count_every_collision():
    rng = np.random.default_rng(0)
    signatures = rng.integers(0, 2, (200, 100))
    eligible = rng.random(200) < 0.8
    index = CoordinateIndex(signatures)
    for probe in rng.choice(3, (30, 100), p=[0.49, 0.49, 0.02]):
        for threshold in (1, 45, 50, 58, 100):
            expected = np.flatnonzero(
                ((signatures == probe).sum(1) >= threshold) & eligible
            )
            assert (
                index.matches(probe, threshold, eligible).tolist() == expected.tolist()
            )


def test_union_find_merges_long_chains_and_star_graphs(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 99)),
        (200, 200),
    ]
    with ScratchDir(spark, "test") as scratch:
        disjoint_sets = DisjointSets(spark, scratch)
        disjoint_sets.union(spark.createDataFrame(edges, "one long, other long"))
        roots = disjoint_sets.find(spark.range(100).toDF("node"))
        assert_same_rows(roots, [(n, 0 if n < 40 else min(n, 50)) for n in range(100)])


def test_groups_match_brute_force_when_skewed_bucket_is_tiled(shuffling_spark):
    original = generate_text(1, 120)
    edit_chain = [generate_text(2, 120)]
    for seed in range(8):
        edit_chain.append(replace_random_words(edit_chain[-1], seed, 3))
    # Edits of this variant match each other but not the original, which has the most copies.
    variant = replace_random_words(original, 99, 5)
    words = [f"w{n}" for n in range(22)]
    rows = with_edge_case_rows(
        [
            *(replace_random_words(original, seed, 1 + seed % 6) for seed in range(60)),
            *[original] * 3,
            *(replace_random_words(variant, seed, 1) for seed in range(100, 104)),
            *reversed(edit_chain),
            *(" ".join(words[:size]) for size in (22, 19, 16)),
            "ONE",
            "two\twords",
        ]
    )
    similarity = Similarity(shingle_words=3, percent=85, tile_weight=30_000)
    actual = find_groups(documents(shuffling_spark, rows), similarity)
    assert_same_rows(actual, brute_force.near_duplicates(rows, 3, 85))


def test_keeps_exactly_one_row_per_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    expected = [
        (3, replace_random_words(text, 1, 2)),
        (5, other_text),
        (7, None),
        (8, ""),
        (None, generate_text(3, 50)),
    ]
    docs = documents(
        spark, [*expected, (4, text), (None, text), (5, other_text), (6, other_text)]
    )
    assert_same_rows(drop_near_duplicates(docs), documents(spark, expected).collect())


def test_handles_empty_input(spark):
    assert find_groups(documents(spark, [])).isEmpty()
