"""Tokenizer fertility metrics for public vocabularies, and the thresholds expected of prose.

Each word is encoded with a single leading space, so whitespace does not affect the metrics.
"""

import base64
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import sentencepiece
import tiktoken

from meterlake.llm.support.lists import Lists, TokenCache, count_pairs

# Pre-tokenization regex for byte-level BPE rank files.
_RANK_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Fertility(NamedTuple):
    """Metrics for one text and vocabulary, all 0 if it has no words. Entropy is in bits per token."""

    n_tokens: int
    tokens_per_word: float
    chars_per_token: float
    fallback_share: float
    entropy: float


@dataclass(frozen=True)
class FertilityThresholds:
    """Accepted metric ranges. ``min_entropy`` applies to long texts and is relaxed for short ones."""

    chars_per_token: tuple[float, float] = (0.0, math.inf)
    max_tokens_per_word: float = math.inf
    max_fallback_share: float = 1.0
    min_entropy: float = 3.0

    def breaches(self, metrics: Fertility) -> list[str]:
        """Return the names of the metrics that violate their thresholds."""
        min_chars, max_chars = self.chars_per_token
        # A sample of n tokens from v equally likely ones has about -log2(1/n + 1/v) bits of entropy.
        # Small samples also have higher variance, so allow them a third more repetition.
        entropy_threshold = -math.log2(
            4 / 3 / max(metrics.n_tokens, 1) + 2**-self.min_entropy
        )
        checks = {
            "chars_per_token": min_chars <= metrics.chars_per_token <= max_chars,
            "tokens_per_word": metrics.tokens_per_word <= self.max_tokens_per_word,
            "fallback_share": metrics.fallback_share <= self.max_fallback_share,
            "entropy": metrics.entropy >= entropy_threshold,
        }
        return [name for name, passed in checks.items() if not passed]


ThresholdsByVocabulary = Mapping[str, Mapping[str, FertilityThresholds]]

# Thresholds per vocabulary file, looked up by "script/language" and then by script.
# Other texts fall back to `FertilityThresholds()`.
_LATIN_THRESHOLDS = FertilityThresholds(
    (1.2, 6.5), max_tokens_per_word=5.5, max_fallback_share=0.3, min_entropy=5.5
)
_WESTERN_THRESHOLDS = FertilityThresholds(
    (1.5, 6.5), max_tokens_per_word=3.4, max_fallback_share=0.1, min_entropy=6.2
)
_ALPHABET_THRESHOLDS = FertilityThresholds(
    (0.6, 6.0), max_tokens_per_word=9.0, max_fallback_share=0.3, min_entropy=4.0
)
_THRESHOLDS_BY_SCRIPT = {
    "latin": _LATIN_THRESHOLDS,
    "cyrillic": replace(_LATIN_THRESHOLDS, max_tokens_per_word=6.5),
    "greek": _ALPHABET_THRESHOLDS,
    "hebrew": _ALPHABET_THRESHOLDS,
    "arabic": _ALPHABET_THRESHOLDS,
    "cjk": FertilityThresholds((0.35, 3.0), max_fallback_share=0.85, min_entropy=5.0),
}
DEFAULT_THRESHOLDS: ThresholdsByVocabulary = {
    "piece_bpe_32k.model": _THRESHOLDS_BY_SCRIPT
    | {
        "latin/en": _WESTERN_THRESHOLDS,
        "latin/de": replace(_WESTERN_THRESHOLDS, max_tokens_per_word=3.5),
        "latin/es": replace(_WESTERN_THRESHOLDS, max_tokens_per_word=3.6),
        "latin/fr": replace(_WESTERN_THRESHOLDS, max_tokens_per_word=3.6),
    },
    "byte_bpe_multi_50k.tiktoken": _THRESHOLDS_BY_SCRIPT,
}

_Encoder = Callable[[list[str]], Iterator[list[int]] | list[list[int]]]


def _load_sentencepiece(data: bytes) -> tuple[_Encoder, list[bool]]:
    model = sentencepiece.SentencePieceProcessor(model_proto=data)
    is_fallback = [
        model.is_byte(token_id) or model.is_unknown(token_id)
        for token_id in range(len(model))
    ]
    return lambda words: model.encode(words, num_threads=1), is_fallback


def _load_tiktoken(data: bytes) -> tuple[_Encoder, list[bool]]:
    """Load a rank file, marking tokens that are not valid UTF-8 on their own as fallbacks."""
    lines = map(bytes.split, data.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    model = tiktoken.Encoding(
        "", pat_str=_RANK_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    is_fallback = [
        token.decode(errors="ignore").encode() != token
        for token in sorted(ranks, key=ranks.get)
    ]
    return (
        lambda words: (model.encode_ordinary(" " + word) for word in words),
        is_fallback,
    )


class FertilityMeter:
    """Computes fertility metrics with a SentencePiece ``.model`` or a ``.tiktoken`` rank file."""

    def __init__(self, file_name: str, data: bytes) -> None:
        encode, is_fallback = (
            _load_sentencepiece if file_name.endswith(".model") else _load_tiktoken
        )(data)
        self._ids_of = TokenCache(encode)
        self._is_fallback = np.array(is_fallback)

    def __call__(
        self, words: Lists, unique_words: list[str], char_counts: list[int]
    ) -> list[Fertility]:
        """Compute each text's metrics from its ``unique_words`` indices and word character count."""
        token_ids = words.expanded(self._ids_of(unique_words))
        text_idx, token_id, counts = count_pairs(token_ids.owners(), token_ids.values)
        total_tokens = np.maximum(token_ids.lengths(), 1)
        token_probs = counts / total_tokens[text_idx]
        columns = (
            token_ids.lengths(),
            token_ids.lengths() / np.maximum(words.lengths(), 1),
            char_counts / total_tokens,
            np.bincount(
                text_idx, token_probs * self._is_fallback[token_id], len(words)
            ),
            np.bincount(text_idx, token_probs * -np.log2(token_probs), len(words)),
        )
        return list(map(Fertility, *(column.tolist() for column in columns)))
