"""Ragged arrays stored as flat values and offsets, for vectorized text processing within a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


@dataclass(frozen=True)
class Lists:
    """A ragged array in which list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(lists: Sequence[Sequence[int]]) -> "Lists":
        """Build from Python lists."""
        values = np.fromiter(chain.from_iterable(lists), np.int32)
        return Lists(values, lengths_to_offsets([len(sublist) for sublist in lists]))

    @staticmethod
    def from_arrow(lists: pa.ListArray, null: int = 0) -> "Lists":
        """Build from an Arrow array. Null lists become empty and null values become ``null``."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return Lists(
            lists.flatten().fill_null(null).to_numpy(), lengths_to_offsets(lengths)
        )

    @staticmethod
    def grouped(
        values: np.ndarray, parent_indices: np.ndarray, num_lists: int
    ) -> "Lists":
        """Build ``num_lists`` lists from values already sorted by parent list index."""
        return Lists(
            values, lengths_to_offsets(np.bincount(parent_indices, minlength=num_lists))
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def lengths(self) -> np.ndarray:
        """Return the length of each list."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum integer ``weights``, one per value, within each list."""
        return np.diff(lengths_to_offsets(weights)[self.offsets])

    def slices(self, max_values: int) -> Iterator[slice]:
        """Yield slices of whole lists with up to ``max_values`` values in total.

        A list that exceeds the limit gets its own slice.
        """
        start = 0
        while start < len(self):
            max_stop = (
                np.searchsorted(self.offsets, self.offsets[start] + max_values, "right")
                - 1
            )
            stop = max(start + 1, int(max_stop))
            yield slice(start, stop)
            start = stop

    def part(self, rows: slice) -> "Lists":
        """Return a contiguous slice of the lists without copying their values."""
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Lists(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, indices: np.ndarray) -> "Lists":
        """Return the lists at ``indices``."""
        lengths = self.lengths()[indices]
        return Lists(
            self.values[ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def expanded(self, lookup: "Lists") -> "Lists":
        """Return new lists with every value ``v`` replaced by the values of ``lookup[v]``."""
        expansions = lookup.take(self.values)
        return Lists(expansions.values, expansions.offsets[self.offsets])

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def build_struct_lists(
    parent_indices: np.ndarray, num_lists: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build ``num_lists`` Arrow lists of structs from fields sorted by parent list index."""
    offsets = lengths_to_offsets(
        np.bincount(parent_indices, minlength=num_lists)
    ).astype(np.int32)
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, structs)


def count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct pairs and their counts. Values must be below 2**31."""
    pairs = first.astype(np.int64) << 32
    pairs |= second
    pairs.sort()
    starts = np.flatnonzero(run_start_mask(pairs))
    distinct = pairs[starts]
    return distinct >> 32, distinct.astype(np.int32), np.diff(starts, append=len(pairs))


class TokenCache:
    """A fixed-capacity cache of token ids for short strings.

    Frequent strings appear early in any text, so a full cache stops adding entries and never evicts.
    """

    _ENTRIES, _LONGEST = 340_000, 64

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]]) -> None:
        self._encode = encode
        self._known: dict[str, bytes] = {}

    def __call__(self, strings: list[str]) -> Lists:
        encoded = list(map(self._known.get, strings))
        misses = [index for index, ids in enumerate(encoded) if ids is None]
        for index, ids in zip(
            misses, self._encode([strings[index] for index in misses])
        ):
            encoded[index] = pack(f"{len(ids)}i", *ids)
        for index in misses[: self._ENTRIES - len(self._known)]:
            if len(strings[index]) <= self._LONGEST:
                self._known[strings[index]] = encoded[index]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return Lists(
            np.frombuffer(b"".join(encoded), np.int32), lengths_to_offsets(sizes // 4)
        )
