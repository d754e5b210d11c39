import math
import random
from collections import Counter

import numpy as np
import pytest

from meterlake.llm import class_model
from meterlake.llm.exchange import END, RARE
from meterlake.llm.support import pair_shards
from meterlake.llm.support.lists import count_pairs
from meterlake.llm.support.scratch import ScratchDir
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_edge_case_rows

WORD_CLASSES = ("det", "adj", "noun", "verb")
CLUSTERING_CONFIG = class_model.ClusteringConfig(classes=10, min_count=5, sweeps=8)
BROADCAST_UNITS = 50


def sentence(seed: int) -> str:
    """Generate a synthetic sentence that cycles through the four word classes in a fixed order."""
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, 21)]
    return " ".join(
        f"{word_class}{rng.choices(range(20), weights)[0]}"
        for word_class in WORD_CLASSES * 5
    )


def tokens(text: str | None) -> list[str]:
    return [*(word.decode() for word in brute_force.words(text)), class_model.END_TOKEN]


TRAINING_ROWS = list(
    enumerate([*map(sentence, range(300)), *EDGE_CASE_TEXTS, sentence(0)])
)


@pytest.fixture(scope="module")
def model(shuffling_spark):
    return class_model.fit(
        documents(shuffling_spark, TRAINING_ROWS), CLUSTERING_CONFIG, BROADCAST_UNITS
    )


def test_exchange_clustering_recovers_word_classes_beyond_broadcast_limit(model):
    clustered = model.lexicon.filter(f"word_class > {END}").collect()
    class_label_pairs = {
        (row.word_class, row.unit.rstrip("0123456789")) for row in clustered
    }
    assert len(clustered) == 80 > BROADCAST_UNITS
    assert len(class_label_pairs) == len(
        {word_class for word_class, _ in class_label_pairs}
    )


def test_held_out_text_beats_unigram_baseline_unless_shuffled(shuffling_spark, model):
    held_out = sentence(-1000)
    docs = documents(
        shuffling_spark, [(1, held_out), (2, " ".join(sorted(held_out.split())))]
    )
    ordered, shuffled = class_model.score(docs, model).orderBy("doc_id").collect()
    assert ordered.score > ordered.base_score + 8
    assert shuffled.score < shuffled.base_score == pytest.approx(ordered.base_score)


def test_next_word_probabilities_sum_to_one(model):
    totals = 10 ** model.log_lifts() @ (model.masses / model.masses.sum())
    assert totals == pytest.approx(np.ones(CLUSTERING_CONFIG.classes))


@pytest.mark.parametrize("broadcast_units", [0, 7, 10**6])
def test_scores_match_reference_model_with_same_classes(
    shuffling_spark, model, broadcast_units
):
    class_by_word = {row.unit: row.word_class for row in model.lexicon.collect()}

    def iter_transitions(text):
        words = tokens(text)
        for prev_word, word in zip([class_model.END_TOKEN, *words], words):
            yield class_by_word.get(prev_word, RARE), class_by_word.get(
                word, RARE
            ), word

    train_transitions = [
        step for _, text in TRAINING_ROWS for step in iter_transitions(text)
    ]
    word_counts = Counter(word for *_, word in train_transitions)
    bigram_counts = Counter(step[:2] for step in train_transitions)
    history_counts = Counter(step[0] for step in train_transitions)
    class_mass = Counter({RARE: 0.1})
    for word, n in word_counts.items():
        class_mass[class_by_word[word]] += n + 0.1
    total = len(train_transitions) + 0.1 * (len(word_counts) + 1)

    def compute_expected(text):
        base_score = score = 0
        for history, word_class, word in iter_transitions(text):
            smoothed = (
                bigram_counts[history, word_class]
                + CLUSTERING_CONFIG.classes * class_mass[word_class] / total
            )
            transition_prob = smoothed / (
                history_counts[history] + CLUSTERING_CONFIG.classes
            )
            base_score += math.log10((word_counts[word] + 0.1) / total)
            score += math.log10(
                transition_prob * (word_counts[word] + 0.1) / class_mass[word_class]
            )
        return (
            len(tokens(text)),
            sum(word in word_counts for word in tokens(text)),
            base_score,
            score,
        )

    rows = with_edge_case_rows(sentence(seed).upper() for seed in range(295, 305))
    actual = class_model.score(
        documents(shuffling_spark, rows), model, broadcast_units
    ).collect()
    expected = sorted((str(doc_id), *compute_expected(text)) for doc_id, text in rows)
    assert model.train_tokens == len(train_transitions)
    assert sorted((str(row[0]), *row[1:5]) for row in actual) == list(
        map(pytest.approx, expected)
    )


def test_model_is_independent_of_broadcast_limit_and_shard_size(
    spark, model, monkeypatch
):
    monkeypatch.setattr(pair_shards, "PAIRS_PER_SHARD", 500)
    refitted = class_model.fit(documents(spark, TRAINING_ROWS), CLUSTERING_CONFIG)
    assert sorted(refitted.lexicon.collect()) == sorted(model.lexicon.collect())
    assert np.array_equal(refitted.transitions, model.transitions)


def test_transitions_use_correct_previous_word_class_with_large_vocabulary(spark):
    texts = [" ".join(f"the w{i}" for i in range(start, 9000, 9)) for start in range(9)]
    config = class_model.ClusteringConfig(classes=6, min_count=1, sweeps=1)
    fitted = class_model.fit(documents(spark, list(enumerate(texts))), config)
    class_by_word = {row.unit: row.word_class for row in fitted.lexicon.collect()}
    expected = np.zeros((config.classes, config.classes))
    for text in texts:
        classes = [END, *(class_by_word[word] for word in tokens(text))]
        np.add.at(expected, (classes[:-1], classes[1:]), 1)
    assert fitted.transitions[RARE].sum() == 0
    assert np.array_equal(fitted.transitions, expected)


def test_handles_empty_inputs(spark):
    empty_model = class_model.fit(documents(spark, []))
    assert class_model.score(documents(spark, []), empty_model).isEmpty()
    row = class_model.score(documents(spark, [(1, "a b")]), empty_model).first()
    assert tuple(row) == pytest.approx((1, 3, 0, 0, 0, 1))


def test_non_broadcast_bigrams_are_not_exploded_into_rows(shuffling_spark, monkeypatch):
    rng = random.Random(0)
    row_counts = []
    original_partial_bigrams = class_model._partial_bigrams
    texts = [" ".join(f"w{rng.randrange(400)}" for _ in range(200)) for _ in range(10)]

    def partial_bigrams_spy(*args):
        partial_counts = original_partial_bigrams(*args)
        row_counts.append(partial_counts.count())
        return partial_counts

    monkeypatch.setattr(class_model, "_partial_bigrams", partial_bigrams_spy)
    config = class_model.ClusteringConfig(classes=6, min_count=5, sweeps=1)
    fitted = class_model.fit(
        documents(shuffling_spark, list(enumerate(texts))), config, 0
    )
    class_by_word = {row.unit: row.word_class for row in fitted.lexicon.collect()}
    expected = np.zeros((config.classes, config.classes))
    for text in texts:
        classes = [END, *(class_by_word[word] for word in tokens(text))]
        np.add.at(expected, (classes[:-1], classes[1:]), 1)
    assert np.array_equal(fitted.transitions, expected) and expected[RARE].sum() > 0
    assert row_counts[0] <= len(texts)


def test_sorted_pairs_with_small_counts_pack_under_three_bytes_each():
    word_ids = (2 ** np.random.default_rng(0).uniform(0, 18, 200_000)).astype(np.int32)
    first, second, counts = count_pairs(word_ids[:-1], word_ids[1:])
    shards = pair_shards.pack_pairs((first + second) % 8, first, second, counts)
    assert sum(map(len, shards["counts"].to_pylist())) < 3 * len(counts)


def test_packing_round_trips_unsorted_extreme_values():
    columns = [
        [2**31 - 1, 0, 70_000, 3],
        [0, 2**31 - 1, 1, 256],
        [1, 2**62, 255, 2**32],
    ]
    shards = pair_shards.pack_pairs(np.zeros(4, int), *map(np.array, columns))
    assert [
        [column.tolist() for column in row]
        for row in pair_shards.unpack_pairs([shards])
    ] == [columns]


def test_sweeps_do_not_materialize_one_row_per_infrequent_word_pair(
    shuffling_spark, monkeypatch
):
    rng = random.Random(0)
    row_counts = []
    original_table = ScratchDir.table
    texts = [" ".join(f"w{rng.randrange(100)}" for _ in range(200)) for _ in range(10)]

    def table_spy(*args, **kwargs):
        df = original_table(*args, **kwargs)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(ScratchDir, "table", table_spy)
    monkeypatch.setattr(pair_shards, "PAIRS_PER_SHARD", 500)
    config = class_model.ClusteringConfig(classes=6, min_count=5, sweeps=1)
    fitted = class_model.fit(
        documents(shuffling_spark, list(enumerate(texts))), config, 0
    )
    class_by_word = {row.unit: row.word_class for row in fitted.lexicon.collect()}
    expected = np.zeros((config.classes, config.classes))
    for text in texts:
        classes = [END, *(class_by_word[word] for word in tokens(text))]
        np.add.at(expected, (classes[:-1], classes[1:]), 1)
    assert np.array_equal(fitted.transitions, expected)
    assert max(row_counts) < 2 * len(class_by_word)
