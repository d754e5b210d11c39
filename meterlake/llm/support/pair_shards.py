"""Counts of pairs of integers below 2**31, packed many per row to reduce shuffle overhead."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterlake.llm.support.lists import run_start_mask

PAIRS_PER_SHARD = 1 << 19
SHARD_SCHEMA = "shard long, size long, counts binary"
_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int64(), "size": pa.int64(), "counts": pa.binary()}
)
_PAIR_DTYPE = np.dtype([("step", np.int32), ("second", np.int32), ("n", np.int64)])


def _compressed(first: np.ndarray, second: np.ndarray, n: np.ndarray) -> bytes:
    """Delta-encode ``first``, byte-shuffle the records and compress them with zstd.

    Pairs are mostly sorted and counts are small, so most byte planes become runs of zeros.
    """
    pairs = np.empty(len(n), _PAIR_DTYPE)
    pairs["step"], pairs["second"], pairs["n"] = first, second, n
    pairs["step"][1:] -= first[:-1]
    planes = pairs.view(np.uint8).reshape(len(n), -1).T.ravel()
    return pa.compress(planes, "zstd", asbytes=True)


def _decompress_pairs(counts: pa.Buffer, size: int) -> tuple[np.ndarray, ...]:
    data = pa.decompress(counts, size * _PAIR_DTYPE.itemsize, "zstd")
    planes = iter(np.frombuffer(data, np.uint8).reshape(-1, size))
    deltas, second, n = columns = [
        np.empty(size, _PAIR_DTYPE[name]) for name in _PAIR_DTYPE.names
    ]
    for column in columns:
        for plane in column.view(np.uint8).reshape(size, -1).T:
            plane[:] = next(planes)
    return np.cumsum(deltas, dtype=np.int32, out=deltas), second, n


def pack_pairs(
    shard: np.ndarray, first: np.ndarray, second: np.ndarray, n: np.ndarray
) -> pa.RecordBatch:
    """Pack pairs and their counts ``n`` into one row per ``shard``."""
    order = np.argsort(
        shard.astype(np.min_scalar_type(shard.max(initial=0))), kind="stable"
    )
    groups = np.split(order, np.flatnonzero(run_start_mask(shard[order])))[1:]
    counts = [_compressed(first[group], second[group], n[group]) for group in groups]
    shard_ids = [shard[group[0]] for group in groups]
    return pa.record_batch(
        [shard_ids, list(map(len, groups)), counts], schema=_ARROW_SCHEMA
    )


def unpack_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the ``(first, second, n)`` arrays for each row produced by `pack_pairs`."""
    for batch in batches:
        for size, counts in zip(batch["size"].to_pylist(), batch["counts"]):
            yield _decompress_pairs(counts.as_buffer(), size)


def pack_rows(rows: DataFrame) -> DataFrame:
    """Pack a DataFrame whose four columns match the arguments of `pack_pairs`, in order."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffered, size = [batch], len(batch)
            while (
                size < PAIRS_PER_SHARD
                and (next_batch := next(batches, None)) is not None
            ):
                buffered.append(next_batch)
                size += len(next_batch)
            yield pack_pairs(
                *(
                    column.to_numpy()
                    for column in pa.Table.from_batches(buffered).columns
                )
            )

    return rows.toDF("shard", "first", "second", "n").mapInArrow(
        pack_batches, SHARD_SCHEMA
    )


def sum_pair_counts(
    first: np.ndarray, second: np.ndarray, n: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct pairs and their summed counts."""
    pairs = first.astype(np.int64) << 32 | second
    order = np.argsort(pairs)
    starts = np.flatnonzero(run_start_mask(pairs[order]))
    return (
        first[order[starts]],
        second[order[starts]],
        np.add.reduceat(n[order], starts),
    )


def aggregate_shards(partial_counts: DataFrame) -> DataFrame:
    """Sum partial counts into one packed row of sorted, distinct pairs per shard."""

    def merge_shard(rows: pa.Table) -> pa.Table:
        first, second, n = sum_pair_counts(
            *map(np.concatenate, zip(*unpack_pairs(rows.to_batches())))
        )
        return pa.table(
            pack_pairs(np.full(len(n), rows["shard"][0].as_py()), first, second, n)
        )

    return partial_counts.groupBy("shard").applyInArrow(merge_shard, SHARD_SCHEMA)
