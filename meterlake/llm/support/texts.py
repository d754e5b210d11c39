"""Executor-side helpers for text batches: byte access, word splitting and n-gram hashing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterlake.llm.support.lists import Lists, lengths_to_offsets, ranges

BLOCK_BYTES = 2 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio


def as_utf8_bytes(texts: pa.Array) -> Lists:
    """Return a zero-copy view of the bytes of each string or binary value."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return Lists(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def block_slices(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most ``max_bytes``; a longer text gets its own."""
    if len(texts):
        yield from as_utf8_bytes(texts).slices(max_bytes)


def blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``text`` to bound the memory used by derived arrays."""
    for batch in batches:
        for row_slice in block_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def as_strings(texts: pa.Array) -> list:
    """Convert the values to Python objects; several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


@dataclass(frozen=True)
class Units:
    """Dictionary-encoded words or pre-tokens: per text, ``codes`` indexes into ``distinct``."""

    codes: Lists
    distinct: pa.Array


def split_words(texts: pa.Array) -> Units:
    """Split texts into words on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(parts.value_lengths().to_numpy())
    # Leading or trailing whitespace produces an empty part.
    is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
    if not is_word.all():
        empty_code = np.argmin(is_word)
        empty_indices = np.flatnonzero(codes == empty_code)
        codes = np.delete(codes, empty_indices)
        offsets = offsets - np.searchsorted(empty_indices, offsets)
        codes -= codes > empty_code
    return Units(
        Lists(codes, offsets), encoded.dictionary.filter(is_word).cast(pa.string())
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on all input bits."""
    mixed = values.astype(np.uint64) + HASH_MULTIPLIER
    for shift in (32, 29, 32):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= HASH_MULTIPLIER
    return mixed


def hash_windows(word_hashes: Lists, width: int) -> Lists:
    """Compute a 64-bit hash of every sliding window of ``width`` words in each text.

    A shorter text produces one window of all its words, and a text without words produces none.
    """
    lengths = word_hashes.lengths()
    padding = width - 1
    starts = word_hashes.offsets[:-1] + padding * np.arange(len(word_hashes))
    size = len(word_hashes.values) + padding * len(word_hashes)
    padded = np.zeros(size + padding, np.uint64)
    padded[ranges(starts, lengths)] = word_hashes.values
    hashes = padded[:size].copy()
    for step in range(1, width):
        hashes *= HASH_MULTIPLIER
        hashes += padded[step : step + size]
    counts = np.maximum(lengths - padding, lengths > 0)
    return Lists(hashes[ranges(starts, counts)], lengths_to_offsets(counts))
