"""Split texts into byte-level BPE pre-tokens. Merges never cross a pre-token boundary."""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meterlake.llm.support.lists import Lists, lengths_to_offsets
from meterlake.llm.support.texts import Units, as_strings, as_utf8_bytes

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}

# The two supported pre-tokenizers: one keeps a word's leading space, the other drops spaces.
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_WORD_SPLIT_CONFIG = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL_CONFIG | {"use_regex": False},
]
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_UNICODE_SPACE_LEAD_BYTES = (
    0xC2,
    0xE1,
    0xE2,
    0xE3,
)  # UTF-8 lead bytes of non-ASCII whitespace


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def to_byte_level(text: str) -> str:
    """Map a text's UTF-8 bytes to the byte-level BPE alphabet."""
    return text.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)


def unspelled(token: str) -> bytes:
    """Decode a byte-level token to its raw bytes."""
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _split_into_chunks(texts: pa.Array) -> Units:
    """Split texts at positions that are pre-token boundaries in any context.

    These are the last whitespace before a word, and a full stop or comma after a Latin-1 letter.
    """
    data = as_utf8_bytes(texts)
    padded = np.pad(data.values, (2, 1))
    prev2 = padded[:-3]
    prev = padded[1:-2]
    current = padded[2:-1]
    next_byte = padded[3:]
    before_word = next_byte > 32
    for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
        before_word &= next_byte != lead_byte
    before_word[data.offsets[data.offsets > 0] - 1] = False
    line_break = before_word & (current >= 9) & (current <= 13)
    after_letter = ((prev | 32) - 97 < 26) | ((prev2 == 0xC3) & (prev | 32 != 0xB7))

    is_boundary = np.zeros(len(current) + 1, bool)
    is_boundary[:-1] = (
        (before_word & (current == 32))
        | line_break
        | (after_letter & ((current == 44) | (current == 46)))
    )
    is_boundary[1:] |= line_break
    is_boundary[data.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [
        None,
        pa.py_buffer(boundaries.astype(np.int32)),
        pa.py_buffer(data.values),
    ]
    encoded = pa.Array.from_buffers(
        pa.string(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    codes = Lists(encoded.indices.to_numpy(), np.searchsorted(boundaries, data.offsets))
    return Units(codes, encoded.dictionary)


class PreTokenizer:
    """Applies the normalization and pre-tokenization steps of a ``tokenizers`` JSON file.

    Plain words are already single pre-tokens. Every other distinct chunk goes through the file's
    own normalizer and pre-tokenizer to avoid mismatches between Unicode tables.
    """

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_bytes())
        config["model"] |= {"vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(json.dumps(config))
        normalizer_config = config["normalizer"] or {}
        splitter_config = config["pre_tokenizer"] or {}
        steps = normalizer_config.get("normalizers"), splitter_config.get(
            "pretokenizers"
        )
        self._words_only = steps == (_LOWERCASE_NORMALIZERS, _WORD_SPLIT_CONFIG)
        if not self._words_only and (
            normalizer_config or splitter_config != _BYTE_LEVEL_CONFIG
        ):
            raise ValueError(
                f"{path} has a normalizer or pre-tokenizer that is not supported"
            )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self.special_ids, key=len, reverse=True))
        )
        self._specials = re.compile(f"({special_pattern or '(?!)'})")

    def _of_chunk(self, chunk: str) -> list[str]:
        pre_tokens = []
        for part in self._specials.split(chunk):
            if part in self.special_ids:
                pre_tokens.append(part)
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                tokens_with_offsets = self._splitter.pre_tokenize_str(normalized)
                pre_tokens += [
                    unspelled(token).decode() for token, _ in tokens_with_offsets
                ]
        return pre_tokens

    def split(self, texts: pa.Array) -> Units:
        """Split each text into normalized pre-tokens, keeping special tokens intact."""
        chunks = _split_into_chunks(texts)
        is_plain = pc.match_substring_regex(chunks.distinct, _PLAIN_WORD)
        plain_words = chunks.distinct.filter(is_plain)
        if self._words_only:
            plain_words = pc.utf8_lower(pc.ascii_ltrim(plain_words, " "))
        fallback_tokens = list(
            map(self._of_chunk, as_strings(chunks.distinct.filter(pc.invert(is_plain))))
        )
        flattened = pa.array(
            [token for tokens in fallback_tokens for token in tokens], pa.string()
        )
        encoded = pa.concat_arrays([plain_words, flattened]).dictionary_encode()

        lengths = [1] * len(plain_words) + [len(tokens) for tokens in fallback_tokens]
        chunk_codes = Lists(encoded.indices.to_numpy(), lengths_to_offsets(lengths))
        mask = is_plain.to_numpy(zero_copy_only=False)
        indices = (
            np.where(mask, np.cumsum(mask), len(plain_words) + np.cumsum(~mask)) - 1
        )
        return Units(
            chunks.codes.expanded(chunk_codes.take(indices)), encoded.dictionary
        )
