"""Detect benchmark contamination in documents with a map-side Wu-Manber search.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased. Each pattern is a word n-gram of a benchmark item, or the whole item if it is shorter.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_set,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from meterlake.llm.support.lists import Lists, lengths_to_offsets, count_pairs, ranges
from meterlake.llm.support.rows import (
    document_key,
    filter_by_verdicts,
    key_field_ddl,
    text_or_empty,
)
from meterlake.llm.support.scratch import ScratchDir, stored
from meterlake.llm.support.sharing import broadcast
from meterlake.llm.support.texts import as_strings, blocks, as_utf8_bytes
from meterlake.llm.wu_manber import WuManber
from meterlake.operators.sizing import repartition_for_parsing

WINDOW_WORDS = 10
ITEM_BLOCK_BYTES = 4 << 20

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def _tokenize(texts: pa.Array) -> Iterator[list[bytes]]:
    return (
        text.translate(_NORMALIZATION_TABLE).split()
        for text in as_strings(texts.cast(pa.binary()))
    )


def _join_padded(words: list[bytes]) -> bytes:
    """Join words with spaces and pad both ends, so that only whole words can match."""
    return b" %b " % b" ".join(words)


class _ItemIndex:
    """Inverted index from distinct n-grams to the benchmark items that contain them."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        ngrams, ngram_items = [], []
        for item_idx, words in enumerate(_tokenize(items["text"].combine_chunks())):
            for start in range(max(len(words) - window_words + 1, bool(words))):
                ngrams.append(_join_padded(words[start : start + window_words]))
                ngram_items.append(item_idx)
        encoded = pa.array(ngrams, pa.binary()).dictionary_encode()
        patterns = as_utf8_bytes(encoded.dictionary)
        pattern_idx, item_idx, _ = count_pairs(
            encoded.indices.to_numpy(), np.array(ngram_items, np.int64)
        )
        self._items = Lists.grouped(item_idx, pattern_idx, len(patterns))
        self._item_ids = items["item_id"].combine_chunks()
        self._widths = pc.count_substring(encoded.dictionary, " ").to_numpy() - 1
        self._search = WuManber(patterns)

    def hits(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Return the word count, matched word positions and matched item ids for each text."""
        word_counts, padded_texts = zip(
            *((len(words), _join_padded(words)) for words in _tokenize(texts))
        )
        # Matches cannot span texts: two spaces separate them, which no pattern contains.
        joined = b"".join(padded_texts)
        offsets = lengths_to_offsets([len(text) for text in padded_texts])
        match_starts, pattern_idx = self._search.find(joined)
        doc_idx = np.searchsorted(offsets, match_starts, "right") - 1
        space_offsets = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        word_starts = np.searchsorted(space_offsets, match_starts) - np.searchsorted(
            space_offsets, offsets[doc_idx]
        )

        match_lengths = self._widths[pattern_idx]
        hit_doc_idx, hit_positions, _ = count_pairs(
            np.repeat(doc_idx, match_lengths), ranges(word_starts, match_lengths)
        )
        doc_idx, pattern_idx, _ = count_pairs(doc_idx, pattern_idx)
        matched_items = self._items.take(pattern_idx)
        item_doc_idx, item_idx, _ = count_pairs(
            doc_idx[matched_items.owners()], matched_items.values
        )
        item_offsets = lengths_to_offsets(
            np.bincount(item_doc_idx, minlength=len(texts))
        ).astype(np.int32)
        return {
            "n_words": np.array(word_counts, np.int64),
            "hit_words": Lists.grouped(
                hit_positions, hit_doc_idx, len(texts)
            ).to_arrow(),
            "item_ids": pa.ListArray.from_arrays(
                item_offsets, self._item_ids.take(item_idx)
            ),
        }


def _search_benchmark_blocks(
    docs: DataFrame, benchmark: DataFrame, window_words: int, block_bytes: int
) -> Iterator[DataFrame]:
    """Yield the search results for all documents, one DataFrame per benchmark block.

    Materialize each result before requesting the next, because advancing destroys its broadcast.
    """
    items = benchmark.select(col("item_id").cast("string"), text_or_empty()).distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    texts = repartition_for_parsing(docs).select(document_key(), text_or_empty())
    schema = f"{key_field_ddl(texts)}, n_words long, hit_words array<int>, item_ids array<string>"
    for block_id in range(n_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        )
        index = broadcast(docs.sparkSession, _ItemIndex(block.toArrow(), window_words))

        def search_partition(
            batches: Iterator[pa.RecordBatch], index=index
        ) -> Iterator[pa.RecordBatch]:
            for rows in blocks(batches):
                yield pa.record_batch(
                    {"doc": rows["doc"], **index.value.hits(rows["text"])}
                )

        yield texts.mapInArrow(search_partition, schema)
        index.destroy()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for every document.

    ``hit_words`` holds the zero-based positions of the words covered by any matching n-gram, and
    ``item_ids`` the ids of the matching items, as sorted strings. ``benchmark`` must have
    ``item_id`` and ``text`` columns. It is broadcast in blocks of about ``block_bytes``, and each
    block requires one scan of the documents.

    Null or empty text in either input has no words. Items with a null id contribute to
    ``hit_words`` but not to ``item_ids``, and duplicate items are listed once. Documents with a
    null or duplicate id each get their own row. Texts are never truncated, and other columns are
    ignored.
    """
    with ScratchDir(docs.sparkSession, "contamination") as scratch:
        results = list(
            map(
                scratch.table,
                _search_benchmark_blocks(docs, benchmark, window_words, block_bytes),
            )
        )
        if len(results) > 1:
            agg_exprs = [
                array_distinct(flatten(collect_set(name))).alias(name)
                for name in ("hit_words", "item_ids")
            ]
            hits = reduce(DataFrame.unionByName, results).groupBy("doc").agg(*agg_exprs)
            results = [
                results[0].select("doc", "n_words").join(scratch.table(hits), "doc")
            ]
        report = results[0].select(
            "doc.doc_id",
            "n_words",
            sort_array("hit_words").alias("hit_words"),
            sort_array(array_compact("item_ids")).alias("item_ids"),
        )
        return stored(report, "contamination")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no match, preserving all columns."""
    with ScratchDir(docs.sparkSession, "contamination") as scratch:
        keys_per_block = [
            scratch.table(result.filter(size("hit_words") > 0).select("doc"))
            for result in _search_benchmark_blocks(
                docs, benchmark, window_words, block_bytes
            )
        ]
        contaminated_keys = reduce(DataFrame.unionByName, keys_per_block).distinct()
        verdicts = stored(
            contaminated_keys.withColumn("keep_one", lit(False)), "contaminated"
        )
    return filter_by_verdicts(docs, document_key(), verdicts)
