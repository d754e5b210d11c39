"""Minimizer-based text segmentation that gives identical byte windows the same anchor.

Each window contains ``num_kmers`` substrings of equal length (k-mers). Its minimizer, or *core*, is
the leftmost k-mer with the lowest hash, and that hash is its *anchor* (Roberts et al., 2004). Both
depend only on the window's content. A *segment* is a run of consecutive windows whose minimizer is
at the same position in the text.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from meterlake.llm.support.lists import Lists, run_start_mask
from meterlake.llm.support.texts import mix64

_STRIPE_SIZE = 1 << 15  # Windows per batch, sized so the arrays fit in the CPU cache
_BYTE_HASHES = mix64(np.arange(256))
_FACTORS = mix64(np.arange(256, 320)) | np.uint64(1)


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, start offset, length and anchor.

    ``core`` is the offset of the minimizer within the segment.
    """

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    core: np.ndarray


def _reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining possibly overlapping halves."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], covered.bit_length())
        covered += step
    return values


def _find_core_changes(
    data: np.ndarray, window_size: int, num_kmers: int
) -> tuple[np.ndarray, ...]:
    """Return the window offset, minimizer position and anchor wherever the minimizer changes."""
    stripe_results = []
    position_mask = np.uint64((1 << (_STRIPE_SIZE + num_kmers).bit_length()) - 1)
    indices = np.arange(_STRIPE_SIZE + num_kmers, dtype=np.uint64)
    for offset in range(0, len(data) - window_size + 1, _STRIPE_SIZE):
        stripe = _BYTE_HASHES.take(
            data[offset : offset + _STRIPE_SIZE + window_size - 1]
        )
        hashes = _reduce_sliding_windows(
            stripe,
            window_size - num_kmers + 1,
            lambda a, b, level: a * _FACTORS[level] + b,
        )
        packed = hashes & ~position_mask | indices[: len(hashes)]
        minimizers = _reduce_sliding_windows(
            packed, num_kmers, lambda a, b, _: np.minimum(a, b)
        )
        window_starts = np.flatnonzero(run_start_mask(minimizers))
        positions = (minimizers[window_starts] & position_mask).view(np.int64)
        stripe_results.append(
            (
                offset + window_starts,
                offset + positions,
                hashes[positions].view(np.int64),
            )
        )
    window_starts, positions, anchors = map(np.concatenate, zip(*stripe_results))
    changed = run_start_mask(positions)
    return window_starts[changed], positions[changed], anchors[changed]


def split_into_segments(texts: Lists, window_size: int, num_kmers: int) -> Segments:
    """Split texts into segments so that each window belongs to exactly one segment.

    At least one text must be long enough to contain a full window.
    """
    change_points, core_positions, anchors = _find_core_changes(
        texts.values, window_size, num_kmers
    )
    window_ends = np.maximum(texts.offsets[1:] - window_size + 1, texts.offsets[:-1])
    boundaries = np.sort(np.concatenate([change_points, texts.offsets, window_ends]))
    boundaries = boundaries[run_start_mask(boundaries)]
    text_idx = np.searchsorted(texts.offsets, boundaries[:-1], "right") - 1

    in_bounds = boundaries[:-1] < window_ends[text_idx]
    text_idx = text_idx[in_bounds]
    starts = boundaries[:-1][in_bounds]
    stops = boundaries[1:][in_bounds]
    run_idx = np.searchsorted(change_points, starts, "right") - 1
    lengths = stops - starts + window_size - 1
    return Segments(
        text_idx,
        starts - texts.offsets[text_idx],
        lengths,
        anchors[run_idx],
        core_positions[run_idx] - starts,
    )
