"""Word-shingle sets, their MinHash signatures, and an inverted index over signature coordinates."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from meterlake.llm.support.lists import (
    Lists,
    run_start_mask,
    lengths_to_offsets,
    ranges,
)
from meterlake.llm.support.texts import as_strings, mix64, split_words, hash_windows

_LISTS_PER_SKIP = 32


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate settings. ``percent`` is the minimum Jaccard similarity of word-shingle sets.

    ``miss_chance`` is the false negative probability for a pair exactly at that threshold.
    ``tile_weight`` bounds the bytes of text compared in one task and does not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_chance: float = 1e-9
    tile_weight: int = 1 << 20

    @property
    def match_threshold(self) -> int:
        """Minimum number of matching coordinates for a pair to be verified on its full sets."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(probability <= self.miss_chance for probability in cdf))


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Lists:
    """Return the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = as_strings(words.distinct.cast(pa.binary()))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    windows = hash_windows(
        Lists(hashes[words.codes.values], words.codes.offsets), shingle_size
    )
    shingles = Lists(mix64(windows.values), windows.offsets)
    for i in range(len(shingles)):
        shingles[i].sort()
    is_first = run_start_mask(shingles.values) | run_start_mask(shingles.owners())
    return Lists(shingles.values[is_first], lengths_to_offsets(shingles.sums(is_first)))


def compute_minhashes(sets: Lists, num_perm: int) -> Lists:
    """Compute each set's MinHash signature. An empty set gets an empty signature."""
    non_empty = sets.lengths() > 0
    starts = sets.offsets[:-1][non_empty]
    permuted = np.empty_like(sets.values)
    minima = [
        np.minimum.reduceat(np.multiply(sets.values, factor, out=permuted), starts)
        for factor in mix64(np.arange(num_perm)) | np.uint64(1)
    ]
    return Lists(
        np.column_stack(minima).ravel().view(np.int64),
        lengths_to_offsets(non_empty * num_perm),
    )


class CoordinateIndex:
    """Inverted index from each (coordinate, value) pair to a sorted posting list of signatures."""

    def __init__(self, signatures: np.ndarray) -> None:
        self._size, num_coordinates = signatures.shape
        self._tags = mix64(np.arange(num_coordinates)).view(np.int64)
        terms = (signatures ^ self._tags).ravel()
        order = np.argsort(terms, kind="stable")
        self._terms = terms[order]
        self._members = order // num_coordinates
        list_starts = np.searchsorted(self._terms, self._terms)
        self._postings = np.append(
            list_starts * self._size + self._members, np.iinfo(np.int64).max
        )

    def matches(
        self, signature: np.ndarray, threshold: int, eligible: np.ndarray
    ) -> np.ndarray:
        """Return the eligible members that match ``signature`` on ``threshold`` or more coordinates.

        Every match must appear in one of the shortest posting lists (the prefix), so only those are
        merged. The ``threshold - 1`` longest lists are probed by binary search for each candidate
        that can still reach the threshold (Li, Lu and Lu, 2008).
        """
        terms = signature ^ self._tags
        starts = np.searchsorted(self._terms, terms)
        lengths = np.searchsorted(self._terms, terms, "right") - starts
        prefix, remaining = np.split(np.argsort(lengths), [len(terms) - threshold + 1])

        merged = self._members[ranges(starts[prefix], lengths[prefix])]
        counts = np.bincount(merged, minlength=self._size) * eligible
        candidates = np.flatnonzero(counts)
        counts = counts[candidates]
        while len(remaining) and len(candidates):
            batch = remaining[:_LISTS_PER_SKIP]
            remaining = remaining[_LISTS_PER_SKIP:]
            keys = starts[batch, None] * self._size + candidates
            counts += (
                self._postings[np.searchsorted(self._postings, keys)] == keys
            ).sum(0)
            can_match = counts + len(remaining) >= threshold
            candidates = candidates[can_match]
            counts = counts[can_match]
        return candidates
