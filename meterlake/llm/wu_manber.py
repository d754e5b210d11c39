"""Multi-pattern byte string search (Wu and Manber, 1994), vectorized over many cursors."""

from collections.abc import Iterator

import numpy as np

from meterlake.llm.support.lists import Lists, ranges
from meterlake.llm.support.texts import HASH_MULTIPLIER

_STRIPE_SIZE = 1024  # positions scanned by each cursor
# A short pattern would limit the shifts of all others, so each length class has its own tables.
_LENGTH_CLASSES = (8, 16)


def _pack_8_byte_windows(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


class _PatternTables:
    """The shift table and hash buckets for the first ``span`` bytes of a subset of patterns."""

    def __init__(self, patterns: Lists, members: np.ndarray) -> None:
        self.span = min(int(patterns.lengths()[members].min()), 255)
        block_size = min(8, (self.span + 1) // 2)
        self._last_block = self.span - block_size
        self._mask = np.uint64((1 << 8 * block_size) - 1)
        self._bits = min(max((len(members) * self.span).bit_length() + 2, 12), 25)

        data = _pack_8_byte_windows(patterns.values.tobytes())
        starts = patterns.offsets[members]
        self._shifts = np.full(1 << self._bits, self._last_block + 1, np.uint8)
        for offset in range(self._last_block + 1):
            self._shifts[self._hashes(data, starts + offset)] = (
                self._last_block - offset
            )
        buckets = self._buckets(data, starts)
        order = np.argsort(buckets)
        self._sorted_buckets = buckets[order]
        self._members = members[order]

    def _hashes(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        mixed = (data[positions] & self._mask) * HASH_MULTIPLIER
        return (mixed >> np.uint64(64 - self._bits)).view(np.int64)

    def _buckets(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Combine the hashes of each span's last and first blocks into a bucket key."""
        return self._hashes(data, starts + self._last_block) << 32 | self._hashes(
            data, starts
        )

    def candidates(self, data: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (position, pattern id) for each pattern in the bucket of a zero-shift position."""
        end = len(data) - self.span + 1
        cursors = np.arange(0, end, _STRIPE_SIZE)
        limits = np.minimum(cursors + _STRIPE_SIZE, end)
        while len(cursors):
            shifts = self._shifts[self._hashes(data, cursors + self._last_block)]
            if len(positions := cursors[shifts == 0]):
                buckets = self._buckets(data, positions)
                starts = np.searchsorted(self._sorted_buckets, buckets)
                sizes = np.searchsorted(self._sorted_buckets, buckets, "right") - starts
                pattern_ids = self._members[ranges(starts, sizes)]
                yield from zip(
                    np.repeat(positions, sizes).tolist(), pattern_ids.tolist()
                )
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]


class WuManber:
    """Finds all matches, including overlapping ones, of a set of non-empty byte strings."""

    def __init__(self, patterns: Lists) -> None:
        self._patterns = patterns
        classes = np.searchsorted(_LENGTH_CLASSES, patterns.lengths(), "right")
        self._tables = [
            _PatternTables(patterns, np.flatnonzero(classes == c))
            for c in np.unique(classes)
        ]

    def find(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and pattern ids of all matches, in no particular order."""
        data = _pack_8_byte_windows(text)
        matches = (
            (start, pattern_id)
            for tables in self._tables
            for start, pattern_id in tables.candidates(data)
            if text.startswith(self._patterns[pattern_id], start)
        )
        starts, pattern_ids = np.fromiter(matches, (np.int64, 2)).T
        return starts, pattern_ids
