"""Exact substring deduplication of a corpus using sharded suffix arrays.

Texts are split into overlapping segments so that all occurrences of a substring share an anchor;
see `minimizers`. A segment with a unique anchor cannot contain a repeat. Identical segments are
marked as repeated in full and deduplicated, which prevents task skew from boilerplate. Distinct
segments with the same anchor go to the same shard, whose suffix array is built by external induced
sorting. A substring repeats if its suffix has a long enough common prefix with an adjacent suffix.
Within a shard, the eight-byte anchor replaces the core shared by all of that anchor's segments.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline_outer,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from meterlake.llm import minimizers
from meterlake.llm.induced_sorting import TERMINATOR, build_suffix_array
from meterlake.llm.spill import SpillConfig, PriorityQueue
from meterlake.llm.support.lists import run_start_mask
from meterlake.llm.support.rows import (
    left_join_sparse,
    document_key,
    key_field_ddl,
    let,
    inner_join_sparse,
    text_or_empty,
)
from meterlake.llm.support.scratch import ScratchDir, stored
from meterlake.llm.support.texts import blocks, as_utf8_bytes
from meterlake.operators.sizing import repartition_for_parsing

_SEPARATOR = TERMINATOR + 1
_FIRST_BYTE = _SEPARATOR + 1
_ANCHOR_BYTES = 8


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for finding repeated substrings of at least ``min_bytes`` bytes.

    The other settings affect performance only. More anchor ``choices`` produce fewer segments, but
    more of them must be sorted. ``shard_bytes`` is the target shard size, and ``memory_rows`` is
    the in-memory row limit for each of a shard's queues and tapes.
    """

    min_bytes: int = 400
    choices: int = 145
    shard_bytes: int = 4 << 20
    memory_rows: int = 1 << 20

    def __post_init__(self) -> None:
        if not 1 <= self.choices <= self.min_bytes:
            raise ValueError("choices must lie between 1 and min_bytes")

    @property
    def core_bytes(self) -> int:
        """Length of the core, the bytes common to all windows of a segment."""
        return self.min_bytes - self.choices + 1


def _extract_segments(texts: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Return the position, anchor and digest of every segment, without its content."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data = as_utf8_bytes(block["text"])
            if data.lengths().max() < config.min_bytes:
                continue
            segments = minimizers.split_into_segments(
                data, config.min_bytes, config.choices
            )
            starts, raw = (
                data.offsets[segments.text] + segments.start,
                data.values.tobytes(),
            )
            spans = zip(starts.tolist(), (starts + segments.length).tolist())
            digests = [xxhash.xxh3_64_intdigest(raw[start:end]) for start, end in spans]
            yield pa.record_batch(
                {
                    "doc": block["doc"].take(segments.text),
                    "start": segments.start.astype(np.int32),
                    "length": segments.length.astype(np.int32),
                    "anchor": segments.anchor,
                    "digest": np.array(digests, np.uint64).view(np.int64),
                    "core": segments.core.astype(np.int32),
                }
            )

    fields = "start int, length int, anchor long, digest long, core int"
    return texts.mapInArrow(split_batches, f"{key_field_ddl(texts)}, {fields}")


def _sort_shard(
    batches: Iterator[pa.RecordBatch], min_bytes: int, spill_config: SpillConfig
) -> Iterator[pa.RecordBatch]:
    """Yield spans covering the repeated substrings in a shard's numbered segments.

    The ``events`` queue sorts segments (even keys) and repeats (odd keys) back into text order.
    """
    events = PriorityQueue(spill_config)

    def encode_shard() -> Iterator[np.ndarray]:
        offset = 0
        for block in blocks(batches):
            data = as_utf8_bytes(block["text"])
            starts = offset + data.offsets[:-1] + np.arange(len(data))
            events.push(
                np.column_stack([2 * starts, block["doc"].to_numpy(), data.lengths()])
            )
            offset += len(data.values) + len(data)
            yield np.insert(
                data.values + np.uint16(_FIRST_BYTE), data.offsets[1:], _SEPARATOR
            )

    prev_position = 0
    for page in build_suffix_array(
        encode_shard(), _FIRST_BYTE + 256, min_bytes, spill_config
    ):
        positions = np.append(prev_position, page[:, 0])
        is_match = page[:, 1] >= min_bytes
        repeats = positions[np.append(is_match, False) | np.append(False, is_match)]
        events.push(np.outer(2 * repeats + 1, [1, 0, 0]))
        prev_position = positions[-1]

    segments = np.empty((0, 3), np.int64)
    for page in events.drain():
        is_repeat = page[:, 0] % 2 == 1
        segments = np.concatenate([segments[-1:], page[~is_repeat]])
        repeats = page[is_repeat, 0]
        keys, ids, lengths = segments[np.searchsorted(segments[:, 0], repeats) - 1].T
        starts = (repeats - keys) // 2
        in_bounds = starts + min_bytes <= lengths
        ids, starts = ids[in_bounds], starts[in_bounds].astype(np.int32)
        # All windows of a segment overlap, so its repeats merge into a single span.
        first_idx = np.flatnonzero(run_start_mask(ids))
        ends = np.maximum.reduceat(starts, first_idx) + min_bytes
        yield pa.record_batch(
            {"doc": ids[first_idx], "start": starts[first_idx], "end": ends}
        )


def _find_spans_by_shard(
    segments: DataFrame, total_bytes: int, config: RepeatSearchConfig, spill_dir: str
) -> DataFrame:
    """Partition ``total_bytes`` of segments into shards by anchor and find the repeats in each."""
    parallelism = segments.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(total_bytes / config.shard_bytes), parallelism)
    spill_config = SpillConfig(spill_dir, config.memory_rows)
    return segments.repartition(num_shards, "anchor").mapInArrow(
        lambda batches: _sort_shard(batches, config.min_bytes, spill_config),
        "doc long, start int, end int",
    )


def _extract_segment_text(segments_col: str, core_bytes: int) -> Column:
    """Add a ``text`` field to each of a document's segments, replacing the core with the anchor."""

    def with_text(data: Column, segment: Column) -> Column:
        core_end = segment.core + core_bytes
        parts = (
            substring(data, segment.start + 1, segment.core),
            unhex(lpad(F.hex(segment.anchor), 2 * _ANCHOR_BYTES, "0")),
            substring(data, segment.start + core_end + 1, segment.length - core_end),
        )
        return segment.withField("text", concat(*parts))

    return let(
        col("text"), lambda data: transform(segments_col, lambda x: with_text(data, x))
    )


def _find_shared_spans(
    texts: DataFrame,
    variants: DataFrame,
    config: RepeatSearchConfig,
    scratch: ScratchDir,
) -> Iterator[DataFrame]:
    """Yield spans of substrings shared by an anchor's distinct segments, keyed by variant number.

    A passage embedded in many documents can skew one anchor beyond the shard size. Its segments
    are searched recursively as a separate corpus, with longer anchors that distinguish them.
    """
    fits_shard = F.sum("length") <= (
        config.shard_bytes // 4 if config.choices > 1 else math.inf
    )
    anchor_sizes = variants.groupBy("anchor").agg(
        F.sum("length").alias("bytes"), fits_shard.alias("fits")
    )
    anchor_sizes = scratch.table(anchor_sizes, variants)
    bytes_by_fit = dict(anchor_sizes.groupBy("fits").sum("bytes").collect())
    if not bytes_by_fit:
        return

    segment_list = collect_list(
        struct("number", "anchor", "fits", "start", "length", "core")
    )
    by_doc = (
        variants.join(anchor_sizes, "anchor")
        .groupBy("doc")
        .agg(segment_list.alias("wanted"))
    )
    exploded = inline_outer(_extract_segment_text("wanted", config.core_bytes))
    segments = inner_join_sparse(texts, scratch.table(by_doc, variants)).select(
        exploded
    )
    segments = scratch.table(
        segments.select(col("number").alias("doc"), "anchor", "fits", "text")
    )
    shard_config = replace(
        config, min_bytes=config.min_bytes - config.core_bytes + _ANCHOR_BYTES
    )
    if True in bytes_by_fit:
        yield _find_spans_by_shard(
            segments.filter("fits"), bytes_by_fit[True], shard_config, scratch.uri
        )
    if False in bytes_by_fit:
        skew_config = replace(shard_config, choices=math.ceil(config.choices / 12))
        yield _find_repeated_spans(
            segments.filter("NOT fits").select("doc", "text"), skew_config, scratch
        )


def _find_repeated_spans(
    texts: DataFrame, config: RepeatSearchConfig, scratch: ScratchDir
) -> DataFrame:
    """Return ``(doc, start, end)`` spans that cover exactly the repeated bytes and may overlap."""
    segments = scratch.table(_extract_segments(texts, config))
    has_variants = F.min("digest") < F.max("digest")
    anchors = segments.groupBy("anchor").agg(
        has_variants.alias("mixed"), count("*").alias("n")
    )
    anchors = scratch.table(anchors.filter("n > 1").drop("n"))
    candidates = scratch.table(inner_join_sparse(segments, anchors))
    variants = scratch.table(
        candidates.filter("mixed")
        .groupBy("anchor", "digest", "length", "core")
        .agg(count("*").alias("copies"), F.min(struct("doc", "start")).alias("first"))
        .withColumn("number", monotonically_increasing_id())
        .select("number", "anchor", "digest", "length", "core", "copies", "first.*")
    )

    repeated_variants = variants.filter("copies > 1")
    duplicates = candidates.filter("mixed").join(
        repeated_variants, ["anchor", "digest"], "left_semi"
    )
    duplicates = duplicates.unionByName(candidates.filter("NOT mixed"))
    spans = duplicates.selectExpr("doc", "start", "start + length AS end")
    for variant_spans in _find_shared_spans(texts, variants, config, scratch):
        joined = scratch.table(variant_spans.toDF("number", "low", "high")).join(
            variants, "number"
        )
        end_expr = f"start + high + {config.core_bytes} - {_ANCHOR_BYTES}"
        spans = spans.union(joined.selectExpr("doc", "start + low", end_expr))
    return spans


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``removed_spans`` array per ``doc``."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > coalesce(prev_max_end, lit(-1)))
        .withColumn("run", count_if("opens").over(doc_window))
        .groupBy("doc", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc")
        .agg(sort_array(collect_list("span")).alias("removed_spans"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans. The string cast is only for ``array_join``."""
    starts = array_prepend(spans.end, 0)
    ends = array_append(spans.start, length(data))
    gaps = zip_with(
        starts, ends, lambda start, end: substring(data, start + 1, end - start)
    )
    return array_join(gaps.cast("array<string>"), "").cast("binary")


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Add ``removed_spans`` (each text's repeated byte ranges) and ``kept_bytes`` (the remainder).

    A byte of the UTF-8 text is removed if it is part of a substring of length ``min_bytes`` that
    also starts elsewhere, in the same document or another, so every occurrence is removed. Spans
    are zero-based, end-exclusive byte offsets. They may split a multi-byte character, which is why
    the remainder is returned as binary.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows count as
    separate occurrences, and ids are ignored, even if null or duplicated. All rows and columns are
    preserved, except that existing ``removed_spans`` and ``kept_bytes`` columns are overwritten.
    """
    data = text_or_empty().cast("binary")
    texts = repartition_for_parsing(docs).select(document_key(), data.alias("text"))
    with ScratchDir(docs.sparkSession, "repeats") as scratch:
        spans = stored(
            _merge_spans(_find_repeated_spans(texts, config, scratch)), "repeated-spans"
        )
    removed = col("removed_spans")
    kept_bytes = when(removed.isNull(), data).otherwise(
        let(data, lambda raw: _remove_spans(raw, removed))
    )
    return left_join_sparse(docs, document_key(), spans).withColumns(
        {"removed_spans": coalesce(removed, array()), "kept_bytes": kept_bytes}
    )
