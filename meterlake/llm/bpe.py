"""BPE encoding by dynamic programming over prefixes, and decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text. Each prefix of a pre-token therefore has one possible last token: the one that ends
there and is compatible with the last token of the preceding prefix. Merges are never replayed.
"""

import json
import math
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import repeat
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from meterlake.llm.support.lists import Lists, TokenCache
from meterlake.llm.support.pretokens import PreTokenizer, unspelled
from meterlake.llm.support.rows import text_or_empty, with_fields
from meterlake.llm.support.sharing import broadcast
from meterlake.llm.support.texts import as_strings, block_slices
from meterlake.operators.sizing import repartition_for_parsing

_PAIR_CACHE_SIZE = 1 << 17
_DECODE_BATCH_SIZE = 1 << 20


class PrefixEncoder:
    """Encodes individual pre-tokens using the merges of a ``tokenizers`` BPE model."""

    def __init__(self, model: dict, special_ids: dict[str, int]) -> None:
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        self._special_ids = special_ids
        self._marks_ends = bool(word_suffix)
        self._pair_ranks: dict[tuple[int, int], int] = {}
        # Maps each token to the (rank, left, right) of the merge producing it. Bytes have rank -1.
        self._origins: dict[int, tuple[int, int, int]] = {}
        symbols = {}
        for token, token_id in vocab.items():
            if len(char := token.removesuffix(word_suffix)) == 1:
                symbols[token_id] = chr(unspelled(char)[0] + 256 * (char != token))
                self._origins[token_id] = (-1, token_id, token_id)
        for rank, merge in enumerate(model["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left = vocab[first]
            right = vocab[second]
            token_id = vocab[first + second]
            # A token is only reachable if no earlier merge combines its two parts differently.
            if left in symbols and right in symbols and self.compatible(left, right):
                symbols[token_id] = symbols[left] + symbols[right]
                self._origins[token_id] = (rank, left, right)
                self._pair_ranks[left, right] = rank
        self._suffixes = ahocorasick.Automaton()
        for token_id, pattern in symbols.items():
            self._suffixes.add_word(pattern, (token_id, len(pattern)))
        self._suffixes.make_automaton()

    def compatible(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated text of two tokens as the same two tokens.

        Undoes their merges in reverse order. At each step, the pair spanning the boundary must not
        have a merge that takes priority over the one just undone. Ties go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._pair_ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_inner = self._origins[left]
            right_rank, right_inner, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_inner
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_inner
            else:
                return True
        return False

    def encode(
        self, pre_token: str, is_compatible: Callable[[int, int], bool]
    ) -> list[int]:
        """Encode one pre-token. ``is_compatible`` is `compatible` or a cached wrapper of it."""
        if pre_token in self._special_ids:
            return [self._special_ids[pre_token]]
        symbols = pre_token.encode().decode("latin-1")
        if self._marks_ends:
            symbols = symbols[:-1] + chr(ord(symbols[-1]) + 256)

        last_tokens: list = [None] * len(symbols)
        for end, match in self._suffixes.iter(symbols):
            if last_tokens[end] is None:
                token_id, length = match
                if length > end or is_compatible(
                    last_tokens[end - length][0], token_id
                ):
                    last_tokens[end] = match
        ids, end = [], len(symbols) - 1
        while end >= 0:
            token_id, length = last_tokens[end]
            ids.append(token_id)
            end -= length
        return ids[::-1]


class _Codec:
    """Encodes and decodes blocks of texts using one tokenizer file.

    Lookup tables are built lazily and cached on each worker's copy of the broadcast value.
    """

    def __init__(self, tokenizer_path: str) -> None:
        self._source = Path(tokenizer_path).read_bytes()
        self._splitter = PreTokenizer(tokenizer_path)
        decoder = (json.loads(self._source)["decoder"] or {}).get("type")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"{tokenizer_path} has a decoder that is not supported")
        self._to_bytes, self._separator = (
            (unspelled, b"") if decoder else (str.encode, b" ")
        )

    @cached_property
    def _ids_of(self) -> TokenCache:
        encoder = PrefixEncoder(
            json.loads(self._source)["model"], self._splitter.special_ids
        )
        is_compatible = lru_cache(_PAIR_CACHE_SIZE)(encoder.compatible)
        return TokenCache(
            lambda pre_tokens: map(encoder.encode, pre_tokens, repeat(is_compatible))
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        """Decoded bytes indexed by token id, with a trailing null entry for unknown ids."""
        vocab = json.loads(self._source)["model"]["vocab"]
        by_id = {token_id: self._to_bytes(token) for token, token_id in vocab.items()}
        by_id |= {
            token_id: token.encode()
            for token, token_id in self._splitter.special_ids.items()
        }
        return pa.array(map(by_id.get, range(max(by_id) + 2)), pa.binary())

    def encoded(self, batches: Iterator[pa.Array]) -> Iterator[Lists]:
        """Yield the token ids of all texts, one block at a time."""
        for texts in batches:
            for row_slice in block_slices(texts):
                pre_tokens = self._splitter.split(texts[row_slice])
                yield pre_tokens.codes.expanded(
                    self._ids_of(as_strings(pre_tokens.distinct))
                )

    def decoded(self, ids: Lists) -> pa.Array:
        """Decode each list of token ids to a string."""
        unknown_id = len(self._tokens) - 1
        in_range = (ids.values >= 0) & (ids.values < unknown_id)
        tokens = self._tokens.take(np.where(in_range, ids.values, unknown_id))
        null_indices = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
        offsets = (ids.offsets - np.searchsorted(null_indices, ids.offsets)).astype(
            np.int32
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()), self._separator
        )
        return pa.array(
            [data.decode(errors="replace") for data in as_strings(joined)], pa.string()
        )


def encode(docs: DataFrame, tokenizer_path: str, and_decode: bool = False) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column using a byte-level BPE tokenizer file.

    No BOS or EOS token is added, and special token strings map to their ids. ``and_decode`` also
    adds the output of `decode`, without sending the ids to Python a second time.

    Null or empty text yields no ids, and text is never truncated. Rows are encoded independently
    within their partitions, so duplicates are preserved. Other columns pass through unless an
    output column overwrites them.
    """
    codec = broadcast(docs.sparkSession, _Codec(tokenizer_path))

    @arrow_udf("ids array<int>, decoded string" if and_decode else "ids array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in codec.value.encoded(batches):
            fields = {"ids": ids.to_arrow()}
            if and_decode:
                fields["decoded"] = codec.value.decoded(ids)
            yield pa.record_batch(fields).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not duplicate it for each field access.
    return with_fields(
        repartition_for_parsing(docs), encode_udf.asNondeterministic()(text_or_empty())
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, keeping special tokens.

    A tokenizer with a byte-level decoder restores the bytes, replacing invalid UTF-8 with U+FFFD.
    A tokenizer without a decoder joins the raw token strings with spaces. Null and unknown ids
    are skipped, and a null array is treated as empty.
    """
    codec = broadcast(encoded.sparkSession, _Codec(tokenizer_path))

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids = Lists.from_arrow(batch, null=-1)
            for row_slice in ids.slices(_DECODE_BATCH_SIZE):
                yield codec.value.decoded(ids.part(row_slice))

    return encoded.withColumn("decoded", decode_udf("ids"))
