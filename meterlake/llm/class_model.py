"""Distributed training and scoring for a class-based bigram language model (Brown et al., 1992).

    P(word | previous) = P(class of word | class of previous) * P(word | its class)

A text is tokenized into ASCII-lowercased words followed by an end token. Each sufficiently frequent
word is clustered by its left and right context, and uses the same class as the predicted word and
as the previous word. The remaining words share the rare-word class. All words keep their own
counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    posexplode,
)

from meterlake.llm import exchange
from meterlake.llm.exchange import END, RARE
from meterlake.llm.support import pair_shards
from meterlake.llm.support.lists import Lists, count_pairs, build_struct_lists
from meterlake.llm.support.rows import inner_join_sparse, text_or_empty
from meterlake.llm.support.scratch import ScratchDir, stored
from meterlake.llm.support.texts import Units, blocks, split_words
from meterlake.llm.support.vocabulary import (
    MAX_BROADCAST_UNITS,
    COUNTING_BLOCK_BYTES,
    LOOKUP_BLOCK_BYTES,
    select_frequent_units,
    unit_counts,
)
from meterlake.operators.ordering import add_global_row_number
from meterlake.operators.sizing import repartition_for_parsing

SMOOTHING_COUNT = (
    0.1  # pseudocount for each word, and for one entry shared by all unknown words
)
END_TOKEN = ""  # cannot collide with a word, since words are never empty


@dataclass(frozen=True)
class ClusteringConfig:
    """Clustering hyperparameters. Words seen fewer than ``min_count`` times get the rare class."""

    classes: int = 32
    min_count: int = 10
    sweeps: int = 5

    def __post_init__(self) -> None:
        if self.classes <= exchange.NUM_RESERVED_CLASSES:
            raise ValueError(
                f"a model needs more than {exchange.NUM_RESERVED_CLASSES} classes"
            )


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. Only ``lexicon``, a materialized table, grows with the corpus."""

    lexicon: DataFrame  # unit, n and word_class of every training token
    transitions: np.ndarray  # counts indexed by history class and word class
    masses: np.ndarray  # sum of smoothed word counts per class

    @property
    def train_tokens(self) -> int:
        """The number of training tokens."""
        return int(self.transitions.sum())

    def log_lifts(self) -> np.ndarray:
        """Return log10(P(class | history) / P(class)), smoothing transitions towards P(class)."""
        prior = self.masses / self.masses.sum()
        weight = len(self.masses)
        scaled = np.divide(
            self.transitions, prior, np.zeros_like(self.transitions), where=prior > 0
        )
        return np.log10(
            (scaled + weight) / (self.transitions.sum(1, keepdims=True) + weight)
        )


def _tokens(texts: pa.Array) -> Units:
    words = split_words(pc.ascii_lower(texts))
    codes = np.insert(words.codes.values, words.codes.offsets[1:], len(words.distinct))
    offsets = words.codes.offsets + np.arange(len(texts) + 1)
    return Units(
        Lists(codes, offsets), pa.concat_arrays([words.distinct, pa.array([END_TOKEN])])
    )


def _previous_values(values: np.ndarray) -> np.ndarray:
    """Lag values by one with wraparound, so an end token precedes the first word of every text."""
    return np.roll(values, 1)


def _partial_bigrams(
    texts: DataFrame, frequent: pa.Table, n_words: int, n_shards: int
) -> DataFrame:
    """Per block, emit packed bigram counts for ``frequent`` words and one row for all other pairs.

    That row lists the ``units`` whose word ids are still unresolved. Its pairs refer to them by
    temporary ids starting at ``n_words``.
    """
    frequent_bc = texts.sparkSession.sparkContext.broadcast(
        frequent.select(["unit", "word"])
    )
    others_are_rare = END + len(frequent) == n_words

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, COUNTING_BLOCK_BYTES):
            tokens = _tokens(block["text"])
            matches = frequent_bc.value["word"].take(
                pc.index_in(tokens.distinct, frequent_bc.value["unit"])
            )
            word_ids = matches.fill_null(RARE).to_numpy().astype(np.int32)
            unknown = np.flatnonzero((word_ids == RARE) & (not others_are_rare))
            word_ids[unknown] = n_words + np.arange(len(unknown))
            word_ids = word_ids[tokens.codes.values]
            left, right, n = count_pairs(_previous_values(word_ids), word_ids)
            is_resolved = (left < n_words) & (right < n_words)
            columns = (
                np.where(is_resolved, (left + right) % n_shards, 0),
                left,
                right,
                n,
            )
            resolved, unresolved = (
                pa.table(pair_shards.pack_pairs(*(column[mask] for column in columns)))
                for mask in (is_resolved, ~is_resolved)
            )
            units = pa.ListArray.from_arrays(
                [0, len(unknown)], tokens.distinct.take(unknown)
            )
            tables = [
                resolved,
                unresolved.append_column("units", units[: len(unresolved)]),
            ]
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    partial_counts = texts.mapInArrow(
        count_partition, f"{pair_shards.SHARD_SCHEMA}, units array<string>"
    )
    return partial_counts.withColumn("row", monotonically_increasing_id())


def _count_bigrams(
    partial_counts: DataFrame, words: DataFrame, n_words: int, n_shards: int
) -> DataFrame:
    """Aggregate materialized `_partial_bigrams` output into counts per pair of word ids.

    A join resolves each unit once per block, while the pairs stay packed.
    """

    def resolve_word_ids(row: pa.Table, matches: pa.Table) -> pa.Table:
        [(*pair_ids, n)] = pair_shards.unpack_pairs(row.to_batches())
        id_map = np.full(np.max(pair_ids) - n_words + 1, RARE)
        id_map[matches["place"].to_numpy()] = matches["word"].to_numpy()
        pair_ids = (
            np.where(ids < n_words, ids, id_map[(ids - n_words).clip(0)])
            for ids in pair_ids
        )
        left, right, n = pair_shards.sum_pair_counts(*pair_ids, n)
        return pa.table(
            pair_shards.pack_pairs((left + right) % n_shards, left, right, n)
        )

    unresolved = partial_counts.filter(col("units").isNotNull())
    units = unresolved.select("row", posexplode("units").alias("place", "unit"))
    word_ids = inner_join_sparse(units, words).select(
        col("row").alias("of_row"), "place", "word"
    )
    cogrouped = (
        unresolved.drop("units").groupBy("row").cogroup(word_ids.groupBy("of_row"))
    )
    remapped = cogrouped.applyInArrow(resolve_word_ids, pair_shards.SHARD_SCHEMA)
    already_resolved = partial_counts.filter(col("units").isNull()).select(
        remapped.columns
    )
    return pair_shards.aggregate_shards(already_resolved.union(remapped))


def fit(
    docs: DataFrame,
    size: ClusteringConfig = ClusteringConfig(),
    broadcast_units: int = MAX_BROADCAST_UNITS,
) -> ClassModel:
    """Fit a model on ``text``. Null text is treated as empty and contributes only an end token.

    Up to ``broadcast_units`` frequent words are resolved by broadcast lookup and the rest by joins.
    This limit does not affect the fitted model.

    Duplicate rows each count. A model fitted on empty input assigns probability 1 to every text.
    """
    spark = docs.sparkSession
    texts = repartition_for_parsing(docs).select(text_or_empty())
    with ScratchDir(spark, "class-model") as scratch:
        vocabulary = scratch.table(unit_counts(texts, _tokens))
        is_end = col("unit") == END_TOKEN
        has_class = is_end | (col("n") >= size.min_count)
        n_tokens, n_clustered = vocabulary.agg(F.sum("n"), count_if(has_class)).first()
        n_words = END + n_clustered
        n_shards = (n_tokens or 0) // pair_shards.PAIRS_PER_SHARD + 1
        words = add_global_row_number(
            vocabulary.filter(has_class), [~is_end, desc("n"), "unit"], "word", END
        )
        words = scratch.table(words, size_of=vocabulary)

        with ScratchDir(spark, "class-bigrams") as bigram_scratch:
            frequent = select_frequent_units(words, broadcast_units)
            partial_counts = bigram_scratch.table(
                _partial_bigrams(texts, frequent, n_words, n_shards)
            )
            bigrams = scratch.table(
                _count_bigrams(partial_counts, words, n_words, n_shards),
                size_of=partial_counts,
            )
        classes, transitions = exchange.cluster_words(
            bigrams, n_words, size.classes, size.sweeps, broadcast_units, scratch
        )

        clustered = words.join(classes, "word").select(
            "unit", col("word_class").cast("long")
        )
        lexicon = vocabulary.join(clustered, "unit", "left").fillna(
            {"word_class": RARE}
        )
        lexicon = stored(lexicon, "class-lexicon")
    masses = np.zeros(size.classes)
    masses[RARE] = SMOOTHING_COUNT
    class_counts = lexicon.groupBy("word_class").agg(F.sum("n"), count("*"))
    for word_class, n, words in class_counts.collect():
        masses[word_class] += n + SMOOTHING_COUNT * words
    return ClassModel(lexicon, transitions, masses)


def _score_frequent_tokens(
    texts: DataFrame, model: ClassModel, frequent: pa.Table
) -> DataFrame:
    """Compute partial scores per document, treating tokens outside ``frequent`` as unknown.

    Those tokens are listed in ``rare``, each with the classes assumed ``before`` and ``after`` it,
    and with the ``previous`` unit if that is not frequent either.
    """
    frequent_bc = texts.sparkSession.sparkContext.broadcast(frequent)
    log_lifts = model.log_lifts()

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, LOOKUP_BLOCK_BYTES):
            tokens = _tokens(block["text"])
            codes = tokens.codes.values
            doc_indices = tokens.codes.owners()
            matches = frequent_bc.value.take(
                pc.index_in(tokens.distinct, frequent_bc.value["unit"])
            )
            counts = matches["n"].fill_null(0).to_numpy()
            word_class = matches["word_class"].fill_null(RARE).to_numpy()[codes]
            prev_class = _previous_values(word_class)
            is_rare = (counts == 0)[codes]
            prev_codes = pa.array(
                _previous_values(codes)[is_rare],
                mask=~_previous_values(is_rare)[is_rare],
            )
            fields = {
                "unit": tokens.distinct.take(codes[is_rare]),
                "previous": tokens.distinct.take(prev_codes),
                "before": prev_class[is_rare],
                "after": np.roll(word_class, -1)[is_rare],
            }
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_tokens": tokens.codes.lengths(),
                    "n_known": tokens.codes.sums(~is_rare),
                    "log_counts": np.bincount(
                        doc_indices, np.log10(counts + SMOOTHING_COUNT)[codes]
                    ),
                    "log_lifts": np.bincount(
                        doc_indices, log_lifts[prev_class, word_class]
                    ),
                    "rare": build_struct_lists(
                        doc_indices[is_rare], len(block), **fields
                    ),
                }
            )

    sums_schema = (
        "doc_id long, n_tokens long, n_known long, log_counts double, log_lifts double"
    )
    rare_schema = (
        "rare array<struct<unit: string, previous: string, before: long, after: long>>"
    )
    return texts.mapInArrow(score_partition, f"{sums_schema}, {rare_schema}")


def _compute_rare_corrections(rare: DataFrame, model: ClassModel) -> DataFrame:
    """Compute score corrections per ``row`` for ``rare`` tokens that were treated as unknown."""
    log_lifts = lit(model.log_lifts().ravel())
    word_class = col("word_class")
    prev_class = col("history")
    next_class = col("after")

    def get_lift(from_class: Column | int, to_class: Column | int) -> Column:
        return log_lifts[from_class * len(model.masses) + to_class]

    def get_lift_delta(from_class: Column | int) -> Column:
        return get_lift(from_class, word_class) - get_lift(from_class, RARE)

    # A word's class affects both its incoming and its outgoing transition.
    delta = (
        get_lift_delta(col("before"))
        + get_lift(word_class, next_class)
        - get_lift(RARE, next_class)
    )
    token_corrections = rare.join(model.lexicon, "unit").select(
        "row",
        lit(1).alias("n_known"),
        log10(col("n") / SMOOTHING_COUNT + 1).alias("log_counts"),
        delta.alias("log_lifts"),
    )
    # Adjacent words need a pairwise term, since each correction assumed the other word was rare.
    clustered = model.lexicon.filter(word_class != RARE).select("unit", "word_class")
    pair_corrections = (
        rare.join(clustered.toDF("previous", "history"), "previous")
        .join(clustered, "unit")
        .select(
            "row",
            (get_lift_delta(prev_class) - get_lift_delta(RARE)).alias("log_lifts"),
        )
    )
    sums = [F.sum(name).alias(f"more_{name}") for name in token_corrections.columns[1:]]
    return (
        token_corrections.unionByName(pair_corrections, allowMissingColumns=True)
        .groupBy("row")
        .agg(*sums)
    )


def score(
    docs: DataFrame, model: ClassModel, broadcast_units: int = MAX_BROADCAST_UNITS
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the text's log10 probability under the model, and ``base_score`` is the smoothed
    unigram baseline. Up to ``broadcast_units`` frequent words, which would be hot keys in a
    shuffle, are resolved by broadcast lookup. All others are first scored as unknown; a join then
    corrects those found in the lexicon, both as the predicted word and as the previous word.

    Each row is scored independently and without truncation, even if its id is null or duplicated.
    Null or empty text consists of just the end token. Other columns are ignored.
    """

    def apply_correction(name: str) -> Column:
        return col(name) + coalesce(col(f"more_{name}"), lit(0))

    texts = repartition_for_parsing(docs).select(
        col("doc_id").cast("long"), text_or_empty()
    )
    # Always broadcast the end token so that corrections never cross document boundaries.
    end_entry = model.lexicon.filter(col("unit") == END_TOKEN).toArrow()
    frequent = pa.concat_tables(
        [select_frequent_units(model.lexicon, broadcast_units), end_entry]
    )
    with ScratchDir(docs.sparkSession, "class-scores") as scratch:
        partial_scores = _score_frequent_tokens(texts, model, frequent.combine_chunks())
        partial_scores = scratch.table(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        corrections = _compute_rare_corrections(
            partial_scores.select("row", inline("rare")), model
        )
        base_score = apply_correction("log_counts") - col("n_tokens") * float(
            np.log10(model.masses.sum())
        )
        scores = partial_scores.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            apply_correction("n_known").alias("n_known"),
            base_score.alias("base_score"),
            (base_score + apply_correction("log_lifts")).alias("score"),
        )
        scores = stored(scores, "class-scores")
    return scores.withColumn(
        "perplexity", F.pow(lit(10), -col("score") / col("n_tokens"))
    )
