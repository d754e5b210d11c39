"""Word clustering with the exchange algorithm, maximizing a class bigram model's likelihood.

Each word is reassigned to the class with the highest likelihood gain (Kneser and Ney, 1993).
Tasks evaluate moves against the same snapshot of class counts, which is then recomputed. Only a
subset of the words moves in each iteration, to avoid oscillation (Uszkoreit and Brants, 2008).

Class assignments are stored in a table. Those of the most frequent words are also broadcast to the
tasks to avoid hot keys in a shuffle; the rest are joined to packed shards of their bigrams.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, pmod, when, xxhash64

from meterlake.llm.support import pair_shards
from meterlake.llm.support.lists import run_start_mask
from meterlake.llm.support.scratch import ScratchDir

# Reserved as both word ids and class ids, for out-of-vocabulary words and the end-of-text marker.
RARE, END = 0, 1
NUM_RESERVED_CLASSES = 2
WORD_BATCH_SIZE = 1024

# Sections of a context vector, each with one cell per class: left context, right context, own class.
_BEFORE, _AFTER, _OWN = _SIDES = range(3)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the training text's log likelihood."""
    marginal_terms = (
        _x_log_x(transitions.sum(0)).sum() + _x_log_x(transitions.sum(1)).sum()
    )
    return float(_x_log_x(transitions).sum() - marginal_terms)


def compute_gains(
    contexts: np.ndarray, transitions: np.ndarray, current_classes: np.ndarray
) -> np.ndarray:
    """Compute the log likelihood gain of assigning each word to each class.

    ``contexts`` holds the class counts of each word's left context. For the right context, pass
    ``transitions`` transposed. The neighbours' classes are held fixed.
    """

    def compute_deltas(
        totals: np.ndarray, counts: np.ndarray, own_classes: np.ndarray
    ) -> np.ndarray:
        unique_counts, inverse = np.unique(counts, return_inverse=True)
        deltas = (_x_log_x(totals + unique_counts[:, None]) - _x_log_x(totals))[inverse]
        deltas[np.arange(len(own_classes)), own_classes] = _x_log_x(
            totals[own_classes]
        ) - _x_log_x(totals[own_classes] - counts)
        return deltas

    gains = -compute_deltas(transitions.sum(0), contexts.sum(1), current_classes)
    for neighbour_class, row in enumerate(transitions):
        words = np.flatnonzero(contexts[:, neighbour_class])
        gains[words] += compute_deltas(
            row, contexts[words, neighbour_class], current_classes[words]
        )
    return gains


def select_best_classes(gains: np.ndarray) -> np.ndarray:
    """Return the non-reserved class with the highest gain for each word."""
    return NUM_RESERVED_CLASSES + gains[:, NUM_RESERVED_CLASSES:].argmax(1)


@dataclass(frozen=True)
class _Neighbours:
    """Bigrams in both directions, split by whether the neighbour's class is broadcast or joined."""

    near: DataFrame  # neighbours with ids below ``n_broadcast``, sharded by word
    far: DataFrame | None  # all other neighbours, sharded by neighbour
    n_broadcast: int
    n_shards: int
    n_far_shards: int


def _build_neighbours(
    bigrams: DataFrame, n_broadcast: int, scratch: ScratchDir
) -> _Neighbours:
    def sum_shard_sizes(shards: DataFrame) -> int:
        return shards.agg(F.sum("size")).first()[0] or 0

    def build_shards(is_near: bool, n_shards: int) -> DataFrame:
        def assign_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for left, right, n in pair_shards.unpack_pairs(batches):
                word = np.concatenate([right, left])
                neighbour = np.concatenate([left, right])
                neighbour_and_side = neighbour << 1 | np.repeat(
                    np.int32([_BEFORE, _AFTER]), len(n)
                )
                columns = (
                    (word if is_near else neighbour) % n_shards,
                    word,
                    neighbour_and_side,
                    np.tile(n, 2),
                )
                indices = np.flatnonzero((neighbour < n_broadcast) == is_near)
                indices = indices[np.argsort(word[indices], kind="stable")]
                yield pair_shards.pack_pairs(*(column[indices] for column in columns))

        partial_shards = bigrams.mapInArrow(assign_shards, pair_shards.SHARD_SCHEMA)
        return scratch.table(
            pair_shards.aggregate_shards(partial_shards), size_of=bigrams
        )

    n_directed_pairs = 2 * sum_shard_sizes(bigrams)
    n_shards = n_directed_pairs // pair_shards.PAIRS_PER_SHARD + 1
    near = build_shards(True, n_shards)
    n_far_pairs = n_directed_pairs - sum_shard_sizes(near)
    n_far_shards = n_far_pairs // pair_shards.PAIRS_PER_SHARD + 1
    far = build_shards(False, n_far_shards) if n_far_pairs else None
    return _Neighbours(near, far, n_broadcast, n_shards, n_far_shards)


def _count_far_contexts(
    neighbours: _Neighbours, assignments: DataFrame, n_classes: int
) -> DataFrame:
    """Compute the non-broadcast part of `_count_contexts` by cogrouping shards and assignments."""
    n_shards = neighbours.n_shards
    n_far_shards = neighbours.n_far_shards

    def count_shard(shard: pa.Table, class_lookup: pa.Table) -> pa.Table:
        if not len(shard):
            return shard
        [(word, neighbour_and_side, n)] = pair_shards.unpack_pairs(shard.to_batches())
        word_class = (
            class_lookup["word_class"]
            .take(pc.index_in(neighbour_and_side >> 1, class_lookup["word"]))
            .to_numpy()
        )
        word, cell, n = pair_shards.sum_pair_counts(
            word, (neighbour_and_side & 1) * n_classes + word_class, n
        )
        return pa.table(pair_shards.pack_pairs(word % n_shards, word, cell, n))

    infrequent = assignments.filter(col("word") >= neighbours.n_broadcast)
    infrequent = infrequent.withColumn(
        "of_shard", col("word").cast("long") % n_far_shards
    )
    cogrouped = neighbours.far.groupBy("shard").cogroup(infrequent.groupBy("of_shard"))
    return cogrouped.applyInArrow(count_shard, pair_shards.SHARD_SCHEMA)


def _count_contexts(
    neighbours: _Neighbours, assignments: DataFrame, n_classes: int
) -> DataFrame:
    """Compute each word's context vector under the given ``assignments``, as packed shards."""
    n_shards = neighbours.n_shards
    frequent = (
        assignments.filter(col("word") < neighbours.n_broadcast)
        .toArrow()
        .sort_by("word")
    )
    class_lookup = (
        frequent["word_class"].to_numpy().astype(np.min_scalar_type(n_classes))
    )

    def count_near_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for word, neighbour_and_side, n in pair_shards.unpack_pairs(batches):
            cell = (neighbour_and_side & 1) * n_classes + class_lookup[
                neighbour_and_side >> 1
            ]
            counts = np.bincount(word // n_shards * np.int64(2 * n_classes) + cell, n)
            nonzero = np.flatnonzero(counts)
            shard = word[0] % n_shards
            row, cell = np.divmod(nonzero, 2 * n_classes)
            word = row * n_shards + shard
            yield pair_shards.pack_pairs(
                np.full(len(word), shard), word, cell, counts[nonzero]
            )

    own_class_cols = (
        col("word") % n_shards,
        "word",
        _OWN * n_classes + col("word_class"),
        lit(1),
    )
    partial_counts = neighbours.near.mapInArrow(
        count_near_contexts, pair_shards.SHARD_SCHEMA
    )
    partial_counts = partial_counts.union(
        pair_shards.pack_rows(assignments.select(*own_class_cols))
    )
    if neighbours.far is not None:
        partial_counts = partial_counts.union(
            _count_far_contexts(neighbours, assignments, n_classes)
        )
    return pair_shards.aggregate_shards(partial_counts)


def _iter_context_blocks(
    batches: Iterator[pa.RecordBatch], n_classes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield blocks of word ids, their classes, and their left and right context counts."""
    for word, cell, n in pair_shards.unpack_pairs(batches):
        split_points = np.flatnonzero(run_start_mask(word))[
            WORD_BATCH_SIZE::WORD_BATCH_SIZE
        ]
        for words, cells, cell_counts in zip(
            *(np.split(column, split_points) for column in (word, cell, n))
        ):
            is_new_word = run_start_mask(words)
            counts = np.zeros((np.count_nonzero(is_new_word), len(_SIDES) * n_classes))
            counts[np.cumsum(is_new_word) - 1, cells] = cell_counts
            left, right, class_one_hot = np.hsplit(counts, len(_SIDES))
            yield words[is_new_word], class_one_hot.argmax(1), left, right


def sum_transition_counts(partial_counts: DataFrame, n_classes: int) -> np.ndarray:
    """Sum partial counts ``n`` by ``history`` and ``word_class`` into a transition count matrix."""
    totals = (
        partial_counts.groupBy("history", "word_class")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    matrix = np.zeros((n_classes, n_classes))
    for history, word_class, n in totals:
        matrix[history, word_class] = n
    return matrix


def _count_transitions(contexts: DataFrame, n_classes: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_classes, n_classes))
        for _, current_classes, left, _ in _iter_context_blocks(batches, n_classes):
            np.add.at(counts, current_classes, left)
        word_class, history = nonzero = np.nonzero(counts)
        yield pa.record_batch(
            {"history": history, "word_class": word_class, "n": counts[nonzero]}
        )

    partial_counts = contexts.mapInArrow(
        count_partition, "history long, word_class long, n double"
    )
    return sum_transition_counts(partial_counts, n_classes)


def _propose_moves(contexts: DataFrame, transitions: np.ndarray) -> DataFrame:
    """Return each ``word``, its ``word_class`` and its ``best`` class with all other words fixed."""

    def find_best_classes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for word, current_classes, left, right in _iter_context_blocks(
            batches, len(transitions)
        ):
            gains = compute_gains(left, transitions, current_classes) + compute_gains(
                right, transitions.T, current_classes
            )
            best_classes = np.where(
                word < NUM_RESERVED_CLASSES, current_classes, select_best_classes(gains)
            )
            yield pa.record_batch(
                {"word": word, "word_class": current_classes, "best": best_classes}
            )

    return contexts.mapInArrow(
        find_best_classes, "word int, word_class long, best long"
    )


def _cap_moves_per_class(
    proposals: DataFrame, is_sampled: Column, n_classes: int
) -> DataFrame:
    """Apply the sampled moves, limiting the moves into each class to roughly its current size.

    The limit stops incoming words from dominating a small class. The most frequent words take
    priority. The cutoff comes from a histogram of word ids, which avoids sorting the words.
    """
    is_candidate = is_sampled & (col("best") != col("word_class"))
    rank_bin = floor(log2("word") * 64)
    members = proposals.select("word_class", lit(-1).alias("level"))
    histogram = members.union(proposals.filter(is_candidate).select("best", rank_bin))
    capacity = [0] * n_classes
    cutoff_bins = [-1] * n_classes
    for class_id, bin_id, n_words in sorted(
        histogram.groupBy("word_class", "level").count().collect()
    ):
        if bin_id < 0:
            capacity[class_id] = n_words
        elif capacity[class_id] > 0 or cutoff_bins[class_id] < 0:
            capacity[class_id], cutoff_bins[class_id] = (
                capacity[class_id] - n_words,
                bin_id,
            )
    is_accepted = is_candidate & (rank_bin <= lit(cutoff_bins)[col("best")])
    word_class = when(is_accepted, col("best")).otherwise(col("word_class"))
    return proposals.select("word", word_class.alias("word_class"))


def cluster_words(
    bigrams: DataFrame,
    n_words: int,
    n_classes: int,
    max_iterations: int,
    broadcast_words: int,
    scratch: ScratchDir,
) -> tuple[DataFrame, np.ndarray]:
    """Return the ``word`` to ``word_class`` assignments and the class transition counts.

    ``bigrams`` holds materialized `pair_shards` of adjacent words. Word ids are in descending
    frequency order, and classes are initialized round-robin. An iteration that lowers the
    likelihood is rolled back, and the fraction of words sampled to move is halved. The returned
    assignments are only valid for the lifetime of ``scratch``.
    """
    neighbours = _build_neighbours(
        bigrams, NUM_RESERVED_CLASSES + broadcast_words, scratch
    )

    def compute_counts(assignments: DataFrame) -> tuple[DataFrame, np.ndarray]:
        contexts = _count_contexts(neighbours, assignments, n_classes)
        contexts = scratch.table(contexts, size_of=bigrams)
        return contexts, _count_transitions(contexts, n_classes)

    word = col("word")
    initial_class = NUM_RESERVED_CLASSES + (word - NUM_RESERVED_CLASSES) % (
        n_classes - NUM_RESERVED_CLASSES
    )
    assignments = bigrams.sparkSession.range(
        0, n_words, 1, n_words // pair_shards.PAIRS_PER_SHARD + 1
    )
    assignments = assignments.select(col("id").cast("int").alias("word"))
    assignments = assignments.withColumn(
        "word_class", when(word < NUM_RESERVED_CLASSES, word).otherwise(initial_class)
    )
    contexts, transitions = compute_counts(assignments)
    proposals, sample_fraction = None, 1.0
    for iteration in range(max_iterations):
        if proposals is None:
            proposals = scratch.table(_propose_moves(contexts, transitions))
            if proposals.filter("best != word_class").isEmpty():
                break
        is_sampled = pmod(
            xxhash64(word, lit(iteration)), lit(1 << 30)
        ) < sample_fraction * (1 << 30)
        new_assignments = _cap_moves_per_class(proposals, is_sampled, n_classes)
        new_contexts, new_transitions = compute_counts(new_assignments)
        if log_likelihood(new_transitions) >= log_likelihood(transitions):
            assignments, contexts, transitions, proposals = (
                new_assignments,
                new_contexts,
                new_transitions,
                None,
            )
        else:
            sample_fraction /= 2
    return assignments, transitions
