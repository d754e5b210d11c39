"""Suffix array and longest common prefix (LCP) construction by external-memory induced sorting.

Based on Bingmann, Fischer and Osipov (2013). A suffix is *L-type* if it is greater than the next
one in the text and *S-type* otherwise; an *LMS* (leftmost S-type) suffix is an S-type suffix that
follows an L-type one. Given the sorted LMS suffixes, one pass over a priority queue induces the
order of the L-type suffixes, and a reverse pass induces that of the S-type suffixes. To sort the
LMS suffixes, two more passes assign lexicographic names to the LMS substrings, and the algorithm
recurses on the text of those names until it fits in memory.

Each suffix is a tuple of its key, its position, a few preceding symbols, and a name or LCP value.
The text, queues and results all spill to disk, so memory usage is independent of the text length,
which may be up to 2**31 symbols.
"""

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import Protocol

import numpy as np

from meterlake.llm.spill import SpillConfig, PriorityQueue, Tape
from meterlake.llm.support.lists import run_start_mask

TERMINATOR = 1  # end-of-text sentinel, smaller than every other symbol
MAX_TEXT_LENGTH = 2**31

_KEY, _POSITION, _BEFORE, _VALUE = range(4)
# A key packs the first symbol, a bit that sorts seeds after induced suffixes, and a timestamp.
_SYMBOL_SHIFT, _SEED_SHIFT = 33, 32
_LEAST_BULK, _MOST_BULK = 256, 16384


def _shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    """Shift the values right by one, inserting ``fill_value`` at the start."""
    return np.concatenate([[fill_value], values[:-1]])


class _Text:
    """The text at one recursion level. All symbols are less than ``alphabet_size``."""

    def __init__(self, symbols: Tape, alphabet_size: int) -> None:
        self.symbols = symbols
        self.alphabet = alphabet_size
        self.bits = alphabet_size.bit_length()
        self.last = len(symbols) - 1
        self._distances = np.arange(1, 63 // self.bits + 1)[:, None]

    def before(self, positions: np.ndarray) -> np.ndarray:
        """Pack as many preceding symbols as fit in an int64, with the nearest in the lowest bits."""
        indices = positions - self._distances
        preceding = self.symbols.take(np.maximum(indices, 0).ravel()).reshape(
            indices.shape
        )
        return ((preceding * (indices >= 0)) << (self._distances - 1) * self.bits).sum(
            0
        )

    def tuples(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Build the seed tuples of an ascending pass for the suffixes at ``positions``."""
        first_symbols = self.symbols.take(positions).astype(np.int64)
        keys = first_symbols << _SYMBOL_SHIFT | 1 << _SEED_SHIFT | positions
        return np.column_stack([keys, positions, self.before(positions), values])

    def valleys(self) -> Iterator[np.ndarray]:
        """Yield LMS positions in order: where the symbol decreases and next changes by increasing."""
        offset = 0
        prev_symbol = 0
        pending_descent = np.empty(0, np.int64)
        for page in self.symbols.forwards():
            diffs = np.diff(page.astype(np.int64), prepend=prev_symbol)
            changes = np.flatnonzero(diffs)
            positions = np.concatenate([pending_descent, offset + changes])
            is_descent = np.concatenate([pending_descent >= 0, diffs[changes] < 0])
            yield positions[:-1][is_descent[:-1] & ~is_descent[1:]]
            offset = offset + len(page)
            prev_symbol = page[-1]
            pending_descent = positions[-1:][is_descent[-1:]]
        yield pending_descent

    def extended(
        self,
        left_starts: np.ndarray,
        right_starts: np.ndarray,
        known_lcp: np.ndarray,
        max_lcp: int,
    ) -> np.ndarray:
        """Compute the LCP of each suffix pair, starting at ``known_lcp`` and capped at ``max_lcp``."""
        lcp, stride = np.minimum(known_lcp, max_lcp), 4
        active_pairs = np.flatnonzero(lcp < max_lcp)
        while len(active_pairs):
            offsets = lcp[active_pairs, None] + np.arange(stride)
            left, right = (
                self.symbols.take(
                    np.minimum(starts[active_pairs, None] + offsets, self.last).ravel()
                )
                for starts in (left_starts, right_starts)
            )
            mismatches = (left != right).reshape(offsets.shape)
            has_mismatch = mismatches.any(1)
            lcp[active_pairs] += np.where(has_mismatch, mismatches.argmax(1), stride)
            active_pairs, stride = (
                active_pairs[~has_mismatch & (lcp[active_pairs] < max_lcp)],
                32,
            )
        return np.minimum(lcp, max_lcp)


class _SuffixValues(Protocol):
    """Computes the value stored with each suffix during an induction pass."""

    def settle(self, rows: np.ndarray) -> None:
        """Finalize the values of the next batch of sorted suffixes in place."""

    def inherit(
        self, rows: np.ndarray, parents: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Return the values of the suffixes induced by ``rows[parents]``, given their sorted keys."""


class _LmsNames:
    """Assigns the same integer name to suffixes that are equal up to the next LMS position."""

    def __init__(self) -> None:
        self._name = 0
        self._bucket = -1
        self._inherited = -1

    def settle(self, rows: np.ndarray) -> None:
        buckets = rows[:, _KEY] >> _SEED_SHIFT
        parent_names = rows[:, _VALUE]
        is_new_name = run_start_mask(buckets) | run_start_mask(parent_names)
        is_new_name[0] = (buckets[0], parent_names[0]) != (
            self._bucket,
            self._inherited,
        )
        self._bucket, self._inherited = buckets[-1], parent_names[-1]
        rows[:, _VALUE] = self._name + is_new_name.cumsum()
        self._name = rows[-1, _VALUE]

    def inherit(
        self, rows: np.ndarray, parents: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        return rows[:, _VALUE][parents]


class _LcpValues:
    """Computes the LCP of each suffix with the previous one in the pass, capped at ``max_lcp``.

    The LCP of adjacent suffixes in a bucket is one more than that of their parents, which is the
    range minimum of the LCP values between the parents. Unless ``exact`` is set, a value may be an
    underestimate at a bucket's first seed, or where a large alphabet causes collisions in the table
    that tracks each bucket's latest suffix.
    """

    def __init__(
        self, text: _Text, max_lcp: int, exact: bool, spill_config: SpillConfig
    ) -> None:
        self._text = text
        self._cap = max_lcp
        self._exact = exact
        n_slots = (
            text.alphabet if exact else min(text.alphabet, spill_config.memory_rows)
        )
        self._latest_keys = np.zeros(n_slots, np.int64)
        self._latest_at_most = np.full(
            max_lcp + 1, -1
        )  # entry v is the last timestamp with LCP <= v
        self._time, self._symbol, self._position = 0, 0, 0

    def settle(self, rows: np.ndarray) -> None:
        if self._exact:
            symbols = rows[:, _KEY] >> _SYMBOL_SHIFT
            positions = rows[:, _POSITION]
            is_boundary = (rows[:, _VALUE] == 0) & (
                symbols == _shift_right(symbols, self._symbol)
            )
            if is_boundary.any():
                pair = (
                    positions[is_boundary],
                    _shift_right(positions, self._position)[is_boundary],
                )
                rows[is_boundary, _VALUE] = self._text.extended(
                    *pair, rows[is_boundary, _VALUE], self._cap
                )
            self._symbol, self._position = symbols[-1], positions[-1]

    def inherit(
        self, rows: np.ndarray, parents: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        lcp = np.zeros(len(rows) + 1, np.int32)
        lcp[:-1] = rows[:, _VALUE]
        parent_lcp = np.empty(len(parents), np.int64)
        if len(parents):
            parent_lcp[1:] = np.minimum.reduceat(lcp, parents + 1)[:-1]
            bucket_starts = run_start_mask(keys >> _SYMBOL_SHIFT).nonzero()[0]
            symbols = keys[bucket_starts] >> _SYMBOL_SHIFT
            slots = symbols % len(self._latest_keys)
            prev_keys = self._latest_keys[slots]
            range_min = self._latest_at_most.searchsorted(
                prev_keys & (1 << _SEED_SHIFT) - 1, "right"
            )
            range_min = np.minimum(
                range_min, np.minimum.accumulate(lcp)[parents[bucket_starts]]
            )
            parent_lcp[bucket_starts] = np.where(
                prev_keys >> _SYMBOL_SHIFT == symbols, range_min, -1
            )
            self._latest_keys[slots] = np.maximum.reduceat(keys, bucket_starts)

        np.maximum.at(
            self._latest_at_most, rows[:, _VALUE], self._time + np.arange(len(rows))
        )
        np.maximum.accumulate(self._latest_at_most, out=self._latest_at_most)
        self._time += len(rows)
        return np.minimum(parent_lcp + 1, self._cap)


def _induce_suffixes(
    text: _Text, queue: PriorityQueue, values: _SuffixValues, descending: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Drain a seeded queue, pushing each suffix's text predecessor if it sorts later in the pass.

    Yields batches of sorted suffixes, with a mask of those that induced another. A batch holds only
    suffixes that sort before every suffix it induces. A descending pass inverts the symbol order.
    """
    timestamp = 0
    batch_size = _LEAST_BULK
    int64_max = np.iinfo(np.int64).max
    while len(rows := queue.peek(batch_size)):
        buckets = rows[:, _KEY] >> _SEED_SHIFT
        symbols = rows[:, _BEFORE] & (1 << text.bits) - 1
        if descending:
            symbols = (text.alphabet - symbols) * (symbols > 0)
        induces = 2 * symbols >= buckets
        sorts_after_induced = buckets > 2 * np.minimum.accumulate(
            np.where(induces, symbols, int64_max // 2)
        )
        n_ready = int(sorts_after_induced.argmax()) or len(rows)
        batch_size = min(
            max(
                2 * n_ready if n_ready < len(rows) else batch_size + n_ready,
                _LEAST_BULK,
            ),
            _MOST_BULK,
        )
        queue.drop(n_ready)
        rows = rows[:n_ready].copy()
        induces = induces[:n_ready]
        values.settle(rows)

        parents = induces.nonzero()[0]
        keys = symbols[parents] << _SYMBOL_SHIFT | parents
        keys.sort()
        parents = keys & (1 << _SEED_SHIFT) - 1
        keys += timestamp
        children = rows.take(parents, axis=0)
        children[:, _KEY] = keys
        children[:, _POSITION] -= 1
        children[:, _BEFORE] >>= text.bits
        children[:, _VALUE] = values.inherit(rows, parents, keys)
        if len(refill_idx := (children[:, _BEFORE] == 0).nonzero()[0]):
            children[refill_idx, _BEFORE] = text.before(children[refill_idx, _POSITION])
        queue.push(children)
        timestamp += n_ready
        yield rows, induces


def _is_induced(rows: np.ndarray) -> np.ndarray:
    return rows[:, _KEY] & 1 << _SEED_SHIFT == 0


def _as_seeds(
    pages: Iterable[np.ndarray], complement_base: int = 0
) -> Iterator[np.ndarray]:
    """Rekey suffixes as seeds in input order, subtracting symbols from ``complement_base`` if set."""
    timestamp = 0
    for page in pages:
        rows = page.copy()
        symbols = abs(complement_base - (page[:, _KEY] >> _SYMBOL_SHIFT))
        rows[:, _KEY] = (
            symbols << _SYMBOL_SHIFT
            | 1 << _SEED_SHIFT
            | timestamp + np.arange(len(rows))
        )
        timestamp += len(rows)
        yield rows


def _read_reversed(tape: Tape) -> Iterator[np.ndarray]:
    """Read in reverse, shifting the last (LCP) column so it still refers to the previous row."""
    prev_lcp = 0
    for page in tape.backwards():
        rows = page.copy()
        rows[:, -1], prev_lcp = _shift_right(page[:, -1], prev_lcp), page[-1, -1]
        yield rows


def _reduce_text(text: _Text, spill_config: SpillConfig) -> tuple[Tape, _Text]:
    """Return the LMS positions and the reduced text of LMS substring names."""

    def induce_chain_ends(
        queue: PriorityQueue, descending: bool
    ) -> Iterator[np.ndarray]:
        for rows, induces in _induce_suffixes(text, queue, _LmsNames(), descending):
            yield rows.compress(
                _is_induced(rows) & ~induces & (rows[:, _POSITION] > 0), axis=0
            )

    lms_seeds = PriorityQueue(spill_config)
    for positions in text.valleys():
        lms_seeds.push(text.tuples(positions, np.zeros_like(positions)))
    leftmost_l_seeds = _as_seeds(
        Tape(spill_config, induce_chain_ends(lms_seeds, False)).backwards(),
        text.alphabet,
    )

    ranks_by_position = PriorityQueue(spill_config)
    n_names = 0
    prev_name = -1
    for rows in Tape(
        spill_config,
        induce_chain_ends(PriorityQueue(spill_config, leftmost_l_seeds), True),
    ).forwards():
        ranks = (
            n_names
            + (rows[:, _VALUE] != _shift_right(rows[:, _VALUE], prev_name)).cumsum()
        )
        ranks_by_position.push(np.column_stack([rows[:, _POSITION], ranks]))
        n_names = int(ranks[-1])
        prev_name = rows[-1, _VALUE]
    ranks_by_position.push(np.array([[text.last, n_names + 1]]))

    positions = Tape(spill_config)
    symbols = Tape(spill_config)
    alphabet_size = n_names + 1 + TERMINATOR
    for rows in ranks_by_position.drain():
        positions.append(rows[:, 0].astype(np.uint32))
        symbols.append((alphabet_size - rows[:, 1]).astype(np.uint32))
    return positions, _Text(symbols, alphabet_size)


def _sort_lms_suffixes(
    text: _Text, max_lcp: int, spill_config: SpillConfig
) -> Iterator[np.ndarray]:
    """Yield the LMS suffixes in ascending order, with their LCP values."""
    positions, reduced_text = _reduce_text(text, spill_config)
    sorted_pages = _read_reversed(
        Tape(spill_config, _sort_suffixes(reduced_text, max_lcp, False, spill_config))
    )
    prev_start = text.last
    yield text.tuples(np.array([prev_start]), np.array([0]))
    for rows in sorted_pages:
        # The reduced LCP counts whole matching LMS substrings, so only compare the symbols after them.
        starts = positions.take(rows[:, 0]).astype(np.int64)
        known_lcp = positions.take(rows[:, 0] + rows[:, 1]) - starts
        yield text.tuples(
            starts,
            text.extended(starts, _shift_right(starts, prev_start), known_lcp, max_lcp),
        )
        prev_start = starts[-1]


def _sort_in_memory(text: _Text, max_lcp: int) -> Iterator[np.ndarray]:
    """Sort suffixes by prefix doubling. Base case for a text of dense ranks that fits in memory."""
    ranks = np.concatenate(list(text.symbols.forwards())).astype(np.int64)
    order = np.argsort(ranks)
    step = 1
    rank_history = []
    while ranks.max() < len(ranks):
        if step <= max_lcp:
            rank_history.append((step, ranks.astype(np.uint32)))
        rank_pairs = ranks << 32
        rank_pairs[:-step] |= ranks[step:]
        order, step = np.argsort(rank_pairs), 2 * step
        ranks[order] = run_start_mask(rank_pairs[order]).cumsum()
    if len(order := order[:0:-1]):
        prev_starts = _shift_right(order, text.last)
        lcp = np.zeros_like(order)
        for step, ranks in reversed(rank_history):
            lcp += step * (ranks[order + lcp] == ranks[prev_starts + lcp])
        yield np.column_stack([order, lcp])


def _sort_suffixes(
    text: _Text, max_lcp: int, exact: bool, spill_config: SpillConfig
) -> Iterator[np.ndarray]:
    if not exact and len(text.symbols) <= spill_config.memory_rows // 2 + 1:
        return _sort_in_memory(text, max_lcp)

    def run_pass(seeds: Iterator[np.ndarray], descending: bool) -> Iterator[np.ndarray]:
        lcp_values = _LcpValues(text, max_lcp, exact, spill_config)
        return (
            rows
            for rows, _ in _induce_suffixes(
                text, PriorityQueue(spill_config, seeds), lcp_values, descending
            )
        )

    ascending = run_pass(
        _as_seeds(_sort_lms_suffixes(text, max_lcp, spill_config)), False
    )
    l_suffixes = Tape(
        spill_config, (rows.compress(_is_induced(rows), axis=0) for rows in ascending)
    )
    descending = run_pass(_as_seeds(_read_reversed(l_suffixes), text.alphabet), True)
    return (rows[:, _POSITION :: _VALUE - _POSITION] for rows in descending)


def build_suffix_array(
    pages: Iterable[np.ndarray],
    alphabet_size: int,
    max_lcp: int,
    spill_config: SpillConfig,
) -> Iterator[np.ndarray]:
    """Sort the suffixes of a text with symbols strictly between `TERMINATOR` and ``alphabet_size``.

    Returns pages of (position, LCP) pairs in descending suffix order. Each LCP is measured against
    the previous suffix in the output and is capped at ``max_lcp``.
    """
    symbols = Tape(spill_config, chain(pages, [np.array([TERMINATOR])]))
    if len(symbols) > MAX_TEXT_LENGTH:
        raise ValueError(f"cannot sort more than {MAX_TEXT_LENGTH} suffixes at once")
    if len(symbols) == 1:
        return iter(())
    return _sort_suffixes(_Text(symbols, alphabet_size), max_lcp, True, spill_config)
