"""Sequences and priority queues that keep a bounded number of rows in memory and spill the rest.

Rows are integers in NumPy arrays and are processed in batches. Spill files are write-once and
uniquely named, so any file system works and task retries never collide with earlier attempts.
"""

import math
import uuid
import weakref
from bisect import bisect
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyarrow import fs

from meterlake.llm.support.lists import run_start_mask

_MOST_RUNS_IN_MEMORY, _RUNS_PER_MERGE = 8, 6
_PAGES, _WIDEST_ROW = 32, 32


@dataclass(frozen=True)
class SpillConfig:
    """URI of an existing spill directory and the memory budget per tape or queue in 32-byte rows."""

    folder: str
    memory_rows: int = 1 << 20

    @property
    def page_rows(self) -> int:
        """Number of rows read per page."""
        return max(self.memory_rows // _PAGES, 1)


class _SpillFile:
    """A temporary file of rows, deleted when this object is garbage collected."""

    def __init__(self, config: SpillConfig, rows: np.ndarray) -> None:
        self._system, spill_dir = fs.FileSystem.from_uri(config.folder)
        self._path = f"{spill_dir}/spill-{uuid.uuid4().hex}"
        self._row_type = np.dtype((rows.dtype, rows.shape[1:]))
        self.count = len(rows)
        with self._system.open_output_stream(self._path) as stream:
            weakref.finalize(self, self._system.delete_file, self._path)
            stream.write(rows.ravel())

    def read(self, offset: int, count: int) -> np.ndarray:
        """Read up to ``count`` rows starting at row ``offset``."""
        row_bytes = self._row_type.itemsize
        count = min(count, self.count - offset)
        with self._system.open_input_file(self._path) as stream:
            return np.frombuffer(
                stream.read_at(count * row_bytes, offset * row_bytes), self._row_type
            )


class Tape:
    """An append-only sequence that, once written, is read in either direction or by position."""

    def __init__(self, config: SpillConfig, pages: Iterable[np.ndarray] = ()) -> None:
        self._disk, self._file_rows = config, 0
        self._files: list[_SpillFile] = []
        self._tail, self._filled = np.empty(0), 0
        for rows in pages:
            self.append(rows)

    def __len__(self) -> int:
        return len(self._files) * self._file_rows + self._filled

    def append(self, rows: np.ndarray) -> None:
        """Append rows, which must match the dtype and width of the first batch."""
        if not self._file_rows:
            row_bytes = rows.itemsize * math.prod(rows.shape[1:])
            self._file_rows = self._disk.page_rows * (_PAGES * _WIDEST_ROW // row_bytes)
            self._tail = rows[:0]
        while len(rows):
            free_rows = self._file_rows - self._filled
            chunk, rows = rows[:free_rows], rows[free_rows:]
            if self._filled + len(chunk) > len(self._tail):
                self._grow(min(2 * (self._filled + len(chunk)), self._file_rows))
            self._tail[self._filled : self._filled + len(chunk)] = chunk
            self._filled += len(chunk)
            if self._filled == self._file_rows:
                self._files.append(_SpillFile(self._disk, self._tail))
                self._filled = 0

    def _grow(self, rows: int) -> None:
        resized = np.empty((rows, *self._tail.shape[1:]), self._tail.dtype)
        resized[: self._filled] = self._tail[: self._filled]
        self._tail = resized

    def _page(self, offset: int) -> np.ndarray:
        file_index, start = divmod(offset, self._file_rows)
        if file_index < len(self._files):
            return self._files[file_index].read(start, self._disk.page_rows)
        return self._tail[start : min(start + self._disk.page_rows, self._filled)]

    def forwards(self) -> Iterator[np.ndarray]:
        """Iterate over all rows in order, one page at a time."""
        return map(self._page, range(0, len(self), self._disk.page_rows))

    def backwards(self) -> Iterator[np.ndarray]:
        """Iterate over all rows in reverse order, one page at a time."""
        for offset in reversed(range(0, len(self), self._disk.page_rows)):
            yield self._page(offset)[::-1]

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the rows at ``positions``, reading each page at most once."""
        if not self._files:
            return self._tail.take(positions, axis=0)
        result = np.empty((len(positions), *self._tail.shape[1:]), self._tail.dtype)
        order = np.argsort(positions)
        page_offsets = positions[order] - positions[order] % self._disk.page_rows
        splits = np.flatnonzero(run_start_mask(page_offsets))
        for offset, indices in zip(
            page_offsets[splits].tolist(), np.split(order, splits[1:])
        ):
            result[indices] = self._page(offset)[positions[indices] - offset]
        return result


def _merge_sorted(chunks: list[np.ndarray]) -> np.ndarray:
    rows = np.concatenate(chunks)
    return rows.take(rows[:, 0].argsort(kind="stable"), axis=0)


@dataclass
class _SortedRun:
    """A sorted run: the in-memory ``head`` and, if spilled, the remaining pages in ``rest``."""

    head: np.ndarray
    rest: Iterator[np.ndarray] | None = None

    def has_rows(self) -> bool:
        if not len(self.head) and self.rest:
            self.head = next(filter(len, self.rest), self.head)
        return len(self.head) > 0


class PriorityQueue:
    """A min-priority queue keyed on the first column, built as a sequence heap with bulk operations.

    The smallest rows are held in a small sorted front buffer, and all others in sorted runs. Short
    runs are merged, and are spilled to disk when they exceed the memory budget.
    """

    def __init__(
        self, config: SpillConfig, sorted_pages: Iterable[np.ndarray] = ()
    ) -> None:
        self._disk = config
        self._front = self._buffer = np.empty(
            0
        )  # The front is the unconsumed part of the buffer.
        self._unsorted: list[np.ndarray] = []
        self._unsorted_rows = 0
        self._runs = [_SortedRun(self._front, iter(sorted_pages))]

    def push(self, rows: np.ndarray) -> None:
        """Add rows in any order."""
        if len(self._front):
            belongs_in_front = rows[:, 0] < self._front[-1, 0]
            if belongs_in_front.any():
                self._insert(rows.compress(belongs_in_front, axis=0))
                rows = rows.compress(~belongs_in_front, axis=0)
            if len(self._front) > self._disk.memory_rows:
                rows, self._front = np.concatenate([rows, self._front]), np.empty(0)
        self._unsorted.append(rows)
        self._unsorted_rows += len(rows)
        if self._unsorted_rows > 4 * self._disk.page_rows:
            self._form_run()

    def peek(self, max_rows: int) -> np.ndarray:
        """Return up to ``max_rows`` of the smallest rows, or no rows if the queue is empty.

        The result is only valid until the next push.
        """
        if not len(self._front):
            self._refill(max_rows)
        return self._front[:max_rows]

    def drop(self, count: int) -> None:
        """Remove the first ``count`` rows returned by `peek`."""
        self._front = self._front[count:]

    def drain(self) -> Iterator[np.ndarray]:
        """Remove and yield all rows in key order, one page at a time."""
        while len(rows := self.peek(self._disk.page_rows)):
            self.drop(len(rows))
            yield rows

    def _insert(self, rows: np.ndarray) -> None:
        """Merge rows into the front. If dropped rows freed enough space, only a prefix is moved."""
        start = len(self._buffer) - len(self._front) - len(rows)
        if start < 0:
            self._front = self._buffer = _merge_sorted([self._front, rows])
            return
        prefix_len = bisect(self._front[:, 0], rows[:, 0].max())
        self._buffer[start : start + prefix_len + len(rows)] = _merge_sorted(
            [self._front[:prefix_len], rows]
        )
        self._front = self._buffer[start:]

    def _form_run(self) -> None:
        in_memory = [run.head for run in self._runs if not run.rest] + [
            _merge_sorted(self._unsorted)
        ]
        self._runs = [run for run in self._runs if run.rest]
        self._unsorted, self._unsorted_rows = [], 0
        if sum(map(len, in_memory)) > self._disk.memory_rows:
            self._runs.append(
                _SortedRun(
                    np.empty(0),
                    self._pages(_SpillFile(self._disk, _merge_sorted(in_memory))),
                )
            )
            return
        if len(in_memory) > _MOST_RUNS_IN_MEMORY:
            in_memory.sort(key=len)
            in_memory[:_RUNS_PER_MERGE] = [_merge_sorted(in_memory[:_RUNS_PER_MERGE])]
        self._runs += map(_SortedRun, in_memory)

    def _pages(self, file: _SpillFile) -> Iterator[np.ndarray]:
        """Read a spill file in pages, shrinking the page size as the number of runs grows."""
        offset = 0
        while offset < file.count:
            rows_per_run = max(self._disk.memory_rows // len(self._runs), 1)
            rows = file.read(offset, min(rows_per_run, self._disk.page_rows))
            offset += len(rows)
            yield rows

    def _refill(self, max_rows: int) -> None:
        if self._unsorted:
            self._form_run()
        self._runs = [run for run in self._runs if run.has_rows()]
        if self._runs:
            max_key = min(
                run.head[min(max_rows, len(run.head)) - 1, 0] for run in self._runs
            )
            chunks = []
            for run in self._runs:
                split = run.head[:max_rows, 0].searchsorted(max_key, "right")
                chunks.append(run.head[:split])
                run.head = run.head[split:]
            self._front = self._buffer = _merge_sorted(chunks)
