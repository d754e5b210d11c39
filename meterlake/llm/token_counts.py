"""Count tokens without producing token ids, tokenizing each distinct pre-token only once."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
)
from tokenizers import Tokenizer

from meterlake.llm.support.lists import count_pairs, build_struct_lists
from meterlake.llm.support.pretokens import PreTokenizer, to_byte_level
from meterlake.llm.support.rows import text_or_empty
from meterlake.llm.support.scratch import ScratchDir, stored
from meterlake.llm.support.texts import as_strings, blocks
from meterlake.llm.support.vocabulary import (
    MAX_BROADCAST_UNITS,
    LOOKUP_BLOCK_BYTES,
    select_frequent_units,
    unit_counts,
)
from meterlake.operators.sizing import repartition_for_parsing


def _add_subword_counts(
    pre_tokens: DataFrame, tokenizer_path: str, special_tokens: set[str]
) -> DataFrame:
    """Add ``pieces``, the number of subword tokens in each pre-token."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = pre_tokens.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = Tokenizer.from_str(tokenizer_broadcast.value).model.tokenize
        for batch in batches:
            units = as_strings(batch["unit"])
            subword_counts = [
                1 if unit in special_tokens else len(tokenize(to_byte_level(unit)))
                for unit in units
            ]
            yield batch.append_column("pieces", pa.array(subword_counts, pa.int64()))

    return pre_tokens.mapInArrow(count_subwords, "unit string, n long, pieces long")


def _count_pre_tokens(
    texts: DataFrame, pre_tokenizer: PreTokenizer, frequent_units: pa.Table
) -> DataFrame:
    """Sum the token counts of each document's frequent pre-tokens, and tally its rare ones."""
    lookup_broadcast = texts.sparkSession.sparkContext.broadcast(frequent_units)

    def join_frequent_units(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookup_table = lookup_broadcast.value
        for block in blocks(batches, LOOKUP_BLOCK_BYTES):
            units = pre_tokenizer.split(block["text"])
            matched_counts = lookup_table["pieces"].take(
                pc.index_in(units.distinct, lookup_table["unit"])
            )
            doc_indices, codes, frequencies = count_pairs(
                units.codes.owners(), units.codes.values
            )
            subword_counts = matched_counts.fill_null(0).to_numpy()[codes]
            is_rare = subword_counts == 0
            rare_units = units.distinct.take(codes[is_rare])
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
                    "n_tokens": np.bincount(
                        doc_indices, subword_counts * frequencies, len(block)
                    ).astype(np.int64),
                    "rare": build_struct_lists(
                        doc_indices[is_rare],
                        len(block),
                        unit=rare_units,
                        times=frequencies[is_rare],
                    ),
                }
            )

    rare_ddl = "rare array<struct<unit: string, times: long>>"
    return texts.mapInArrow(
        join_frequent_units, f"doc_id long, n_bytes long, n_tokens long, {rare_ddl}"
    )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, broadcast_units: int = MAX_BROADCAST_UNITS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` using a byte-level BPE tokenizer file.

    No BOS or EOS token is added, and a special token that appears in a text counts as one token.
    Subword counts for up to ``broadcast_units`` frequent pre-tokens, which would be hot keys in
    a shuffle, are broadcast and joined map-side. The rest use a shuffle join.

    Each row is counted independently, even with a null or duplicate id. A null or empty text has
    zero bytes and tokens. Texts are never truncated, and other columns are ignored.
    """
    pre_tokenizer = PreTokenizer(tokenizer_path)
    texts = repartition_for_parsing(docs).select(
        col("doc_id").cast("long"), text_or_empty()
    )
    with ScratchDir(docs.sparkSession, "token-counts") as scratch:
        vocabulary = unit_counts(texts, pre_tokenizer.split)
        subword_counts = scratch.table(
            _add_subword_counts(
                vocabulary, tokenizer_path, set(pre_tokenizer.special_ids)
            )
        )
        doc_counts = _count_pre_tokens(
            texts, pre_tokenizer, select_frequent_units(subword_counts, broadcast_units)
        )
        doc_counts = scratch.table(
            doc_counts.withColumn("row", monotonically_increasing_id())
        )
        rare_counts = (
            doc_counts.select("row", inline("rare"))
            .join(subword_counts, "unit")
            .groupBy("row")
            .agg(F.sum(col("times") * col("pieces")).alias("rest"))
        )
        total = (col("n_tokens") + coalesce("rest", lit(0))).alias("n_tokens")
        totals = doc_counts.join(rare_counts, "row", "left").select(
            "doc_id", "n_bytes", total
        )
        return stored(totals, "token-counts")
