"""Corpus-wide exact and near-duplicate line removal using only built-in Spark functions.

Each distinct line gets a MinHash signature over its character shingles. Lines that share an LSH
band become candidate pairs, which are verified by exact Jaccard similarity and merged into
connected components with union-find. Only the first line occurrence in each component is kept.
"""

import random
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_repeat,
    array_union,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    encode,
    explode,
    explode_outer,
    expr,
    first,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from meterlake.llm.support.buckets import find_shared_buckets
from meterlake.llm.support.linking import replicate_to_cells, find_connected_components
from meterlake.llm.support.rows import (
    left_join_sparse,
    document_key,
    let,
    inner_join_sparse,
    filter_possible_matches,
)
from meterlake.llm.support.scratch import ScratchDir, stored
from meterlake.llm.support.settings import session_settings
from meterlake.operators.joins import get_unique_column_name
from meterlake.operators.sizing import get_shuffle_partitions, repartition_for_parsing

_NON_WHITESPACE = r"\S"
_LINE_WEIGHT = 100  # Fixed per-line overhead in a tile, added to the shingle count
_FAST_PATH_ATTEMPTS = 8
_SLOT_BITS = 3
_SHINGLES_PER_ROW = 1 << _SLOT_BITS
_BLOCK_BITS = 3
_WORDS_PER_BLOCK = 1 << _BLOCK_BITS
_DIGEST_COLUMNS = ["a", "b"]
_SPARK_CONF = {
    # Dictionary encoding is wasted work on high-cardinality hashes and lines.
    "parquet.enable.dictionary": "false",
    # Use a shuffled hash join to avoid sorting when all partitions on one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
}


@dataclass(frozen=True)
class LineSimilarity:
    """Line matching settings. ``percent`` is the minimum Jaccard similarity of lowercase shingles.

    The default bands give over 99.5% candidate recall at exactly 80% similarity, and higher recall
    above that. ``tile_weight`` limits the shingles per row and does not affect results.
    """

    percent: int = 80
    shingle_chars: int = 8
    bands: int = 12
    band_rows: int = 4
    tile_weight: int = 64_000


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return ``doc``, ``line_no``, ``line`` and ``digest`` for each non-blank line."""
    digest = struct(xxhash64("line").alias("a"), xxhash64(lit(1), "line").alias("b"))
    return (
        docs.select(document_key(), "text")
        .select("doc", posexplode(split("text", "\n")).alias("line_no", "line"))
        # Checking the first character usually short-circuits, avoiding decoding for the regex.
        .filter((F.ascii("line") > ord(" ")) | col("line").rlike(_NON_WHITESPACE))
        .withColumn("digest", digest)
    )


def _code_points(line: Column) -> Column:
    """Normalize a line and encode it as fixed-width UTF-32, so slicing needs no linear scan."""
    return encode(lower(trim(line)), "UTF-32")


def _last_shingle_start(code_points: Column, like: LineSimilarity) -> Column:
    """Return the last shingle's byte position. A line shorter than a shingle counts as one."""
    return greatest(length(code_points) - 4 * like.shingle_chars + 1, lit(1))


def _starts(code_points: Column, like: LineSimilarity) -> Column:
    return sequence(lit(1), _last_shingle_start(code_points, like), lit(4))


def _hash_shingle(code_points: Column, start: Column, like: LineSimilarity) -> Column:
    return xxhash64(substring(code_points, start, 4 * like.shingle_chars))


def _shingles(line: Column, like: LineSimilarity) -> Column:
    def hash_shingles(code_points: Column) -> Column:
        return transform(
            _starts(code_points, like),
            lambda start: _hash_shingle(code_points, start, like),
        )

    return let(_code_points(line), hash_shingles)


def _densify_bins(num_bins: int) -> list[Column]:
    """Densify ``minima``: each empty bin copies the first non-empty bin in its own random order."""
    rng = random.Random(0)

    def first_non_empty(order: list[int]) -> Column:
        fast_path = ", ".join(
            f"minima[{bin_idx}]" for bin_idx in order[:_FAST_PATH_ATTEMPTS]
        )
        non_empty_bins = f"filter(array({', '.join(map(str, order))}), one -> minima[one] IS NOT NULL)"
        return expr(f"coalesce({fast_path}, minima[{non_empty_bins}[0]])")

    return [
        first_non_empty([bin_idx, *rng.sample(range(num_bins), num_bins)])
        for bin_idx in range(num_bins)
    ]


def _index_shingles_by_bin(rows: DataFrame, num_bins: int) -> DataFrame:
    """Index each row's shingle hashes ``h0``, ``h1``, ... for direct lookup of a bin's minimum.

    Each group of 64 bins has a ``mask`` marking its non-empty bins. The corresponding bits in the
    ``digit`` columns encode the index of each bin's minimum in ``hashes``.
    """
    slots = range(_SHINGLES_PER_ROW)
    bin_exprs = {
        f"bin{n}": f"shiftright(int(h{n} & 65535) * {num_bins}, 16)" for n in slots
    }
    bit_exprs = {}
    index_exprs = {"hashes": f"array({', '.join(f'h{n}' for n in slots)})"}

    def is_not_bin_minimum(n: int) -> str:
        # Equality is written two ways to avoid subexpression elimination; re-evaluating is cheaper.
        earlier = [f"bin{m} = bin{n} AND h{m} <= h{n}" for m in slots[:n]]
        later = [f"(bin{m} ^ bin{n}) = 0 AND h{m} < h{n}" for m in slots[n + 1 :]]
        return " OR ".join(earlier + later)

    for word in range((num_bins + 63) // 64):
        for n in slots:
            is_excluded = f"shiftright(bin{n}, 6) != {word} OR {is_not_bin_minimum(n)}"
            bit_exprs[f"bit{word}_{n}"] = (
                f"if({is_excluded}, 0L, shiftleft(1L, bin{n} & 63))"
            )
        index_exprs[f"mask{word}"] = " | ".join(f"bit{word}_{n}" for n in slots)
        for digit in range(_SLOT_BITS):
            index_exprs[f"digit{word}_{digit}"] = " | ".join(
                f"bit{word}_{n}" for n in slots if n >> digit & 1
            )
    for exprs in (bin_exprs, bit_exprs, index_exprs):
        rows = rows.withColumns({name: expr(sql) for name, sql in exprs.items()})
    return rows


def _bin_minimum(place: int) -> Column:
    """Aggregate the minimum hash of bin ``place`` over rows from `_index_shingles_by_bin`."""
    word, bit = divmod(place, 64)
    digits = (
        f"shiftleft(shiftright(digit{word}_{n}, {bit}) & 1, {n})"
        for n in range(_SLOT_BITS)
    )
    is_non_empty = f"(mask{word} & shiftleft(1L, {bit})) != 0"
    return expr(f"min(hashes[int({' | '.join(digits)})]) FILTER (WHERE {is_non_empty})")


def _compute_signatures(lines: DataFrame, like: LineSimilarity) -> DataFrame:
    """Return ``digest``, ``node``, ``copies``, ``weight`` and LSH ``bands`` per distinct line.

    Uses one-permutation hashing: the hash range is split into bins and each keeps its minimum
    (Shrivastava, 2017). Exploded shingle rows exist only within a single codegen stage, between
    the shuffle that groups identical lines and an aggregation on the same key. Each row holds
    several shingles because per-row overhead exceeds the cost of a shingle.
    """
    code_points = col("points")
    num_bins = like.bands * like.band_rows
    slots = range(_SHINGLES_PER_ROW)
    starts = (least(col("start") + 4 * n, "last") for n in slots)
    shingles = {
        f"h{n}": _hash_shingle(code_points, start, like)
        for n, start in enumerate(starts)
    }
    band_coordinates = enumerate(batched(_densify_bins(num_bins), like.band_rows))
    band_keys = [xxhash64(lit(band), *values) for band, values in band_coordinates]
    shingle_rows = (
        lines.select("digest.*", "line")
        .groupBy("a", "b")
        .agg(count("*").alias("copies"), _code_points(first("line")).alias("points"))
        .withColumn("last", _last_shingle_start(code_points, like))
        .withColumn("start", explode(sequence(lit(1), "last", lit(4 * len(slots)))))
        .withColumns(shingles)
    )
    return (
        _index_shingles_by_bin(shingle_rows, num_bins)
        .groupBy("a", "b")
        .agg(
            F.max("copies").alias("copies"),
            (count("*") * len(slots) + _LINE_WEIGHT).alias("weight"),
            array(*map(_bin_minimum, range(num_bins))).alias("minima"),
        )
        .withColumns(
            {"digest": struct("a", "b"), "node": monotonically_increasing_id()}
        )
        .select("digest", "node", "copies", "weight", array(*band_keys).alias("bands"))
    )


def _materialize_signatures(
    signatures: DataFrame, like: LineSimilarity, scratch: ScratchDir
) -> DataFrame:
    """Materialize signatures as flat columns, which Parquet handles much faster than nested ones."""
    scalar_cols = ["node", "copies", "weight"]
    band_cols = {f"band{n}": col("bands")[n] for n in range(like.bands)}
    flattened = scratch.table(
        signatures.withColumns(band_cols).select("digest.*", *scalar_cols, *band_cols)
    )
    return flattened.select(
        struct(*_DIGEST_COLUMNS).alias("digest"),
        *scalar_cols,
        array(*band_cols).alias("bands"),
    )


def _build_bitmaps(lines: DataFrame, like: LineSimilarity) -> DataFrame:
    """Return each ``node``'s shingle ``bitmap`` and ``n_shingles``, which counts duplicates.

    Bitmap size grows with line length, so ``halved`` holds a copy folded to the next smaller size.
    Bitmap words are collected in blocks because ``collect_list`` is slow per row.
    """
    code_points = col("points")
    num_words = F.pow(lit(2), least(ceil(log2(length(code_points) / 64 + 1)), lit(10)))
    word_idx = expr("shiftright(shingle, 6) & (words - 1)")
    bit_mask = expr("1L << int(shingle & 63)")
    slots = range(_WORDS_PER_BLOCK)
    block_words = array(
        *(expr(f"bit_or(if((word & {slots[-1]}) = {n}, bit, 0L))") for n in slots)
    )
    half_size = shiftright(size("bitmap"), 1)
    halves = F.slice("bitmap", 1, half_size), F.slice(
        "bitmap", half_size + 1, half_size
    )

    def to_dense_bitmap(by_block: Column) -> Column:
        block_ids = sequence(lit(0), shiftright(col("words") - 1, _BLOCK_BITS))
        empty_block = array_repeat(lit(0).cast("long"), _WORDS_PER_BLOCK)
        blocks = transform(
            block_ids, lambda block_id: coalesce(by_block[block_id], empty_block)
        )
        return F.slice(flatten(blocks), 1, col("words").cast("int"))

    return (
        lines.select("node", _code_points(col("line")).alias("points"))
        .withColumn("words", num_words.cast("long"))
        .withColumn("start", explode(_starts(code_points, like)))
        .withColumn("shingle", _hash_shingle(code_points, col("start"), like))
        .withColumns({"word": word_idx, "bit": bit_mask})
        .groupBy("node", "words", shiftright("word", _BLOCK_BITS).alias("block"))
        .agg(block_words.alias("bits"), count("*").alias("n"))
        .groupBy("node", "words")
        .agg(
            map_from_entries(collect_list(struct("block", "bits"))).alias("by_block"),
            F.sum("n").alias("n_shingles"),
        )
        .select(
            "node", "n_shingles", let(col("by_block"), to_dense_bitmap).alias("bitmap")
        )
        .withColumn("halved", zip_with(*halves, lambda low, high: low.bitwiseOR(high)))
    )


def _should_compare(probe: Column, member: Column, like: LineSimilarity) -> Column:
    """Check whether a pair is eligible for comparison and shares an LSH band.

    Keys are band-specific, so they are compared by position without building a set per pair.
    """
    is_eligible = (member.root != probe.root) & (member.turn > probe.node)
    band_matches = (
        get(probe.bands, n) == get(member.bands, n) for n in range(like.bands)
    )
    return is_eligible & reduce(or_, band_matches).eqNullSafe(True)


def _passes_bitmap_filter(probe: Column, other: Column, like: LineSimilarity) -> Column:
    """Check whether a pair can still reach the similarity threshold given its bitmaps.

    Each differing bit in two equal-length bitmaps implies a shingle found in only one line.
    """

    def align_bitmap(line: Column, target: Column) -> Column:
        return when(size(line.bitmap) > size(target.bitmap), line.halved).otherwise(
            line.bitmap
        )

    probe_bitmap = align_bitmap(probe, other)
    other_bitmap = align_bitmap(other, probe)
    bit_counts = zip_with(
        probe_bitmap,
        other_bitmap,
        lambda left, right: bit_count(left.bitwiseXOR(right)),
    )
    hamming_distance = aggregate(bit_counts, lit(0), lambda total, n: total + n)
    total_shingles = probe.n_shingles + other.n_shingles
    return (size(probe_bitmap) != size(other_bitmap)) | (
        (100 + like.percent) * hamming_distance <= (100 - like.percent) * total_shingles
    )


def _find_edges_by_pair(tiles: DataFrame, like: LineSimilarity) -> DataFrame:
    """Find edges in cells with few probes, using one row per pair so set unions run in codegen.

    Most non-matching pairs fail even when duplicate shingles are counted. That check runs first
    because it builds one set instead of three.
    """
    probe, member = col("probe"), col("member")

    def meets_threshold(shingles: Column | str, other: Column | str) -> Column:
        total_size = size(shingles).cast("long") + size(other)
        return 100 * total_size >= (100 + like.percent) * col("either").cast("long")

    probe_shingles = when(size("members") > 0, _shingles(probe.line, like))
    return (
        tiles.select(explode_outer("probes").alias("probe"), "members")
        .withColumn(
            "members",
            F.filter("members", lambda entry: _should_compare(probe, entry, like)),
        )
        .select("probe.root", probe_shingles.alias("own"), "members")
        .select("root", "own", explode_outer("members").alias("member"))
        .filter(member.isNotNull())
        .withColumns({"other": member.root, "theirs": _shingles(member.line, like)})
        # Wrap the union in a generator so the optimizer does not inline it at every reference.
        .withColumn("either", explode_outer(array(size(array_union("own", "theirs")))))
        .filter(meets_threshold("own", "theirs"))
        .filter(meets_threshold(array_distinct("own"), array_distinct("theirs")))
        .select("root", "other")
    )


def _are_similar(shingles: Column, other: Column, like: LineSimilarity) -> Column:
    """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
    overlap = size(array_intersect(shingles, other))
    total_size = size(shingles).cast("long") + size(other)
    return (100 + like.percent) * overlap.cast("long") >= like.percent * total_size


def _find_edges_by_tile(tiles: DataFrame, like: LineSimilarity) -> DataFrame:
    """Find edges in dense (``crowded``) cells, using one row per probe.

    ``places`` holds the indices of the members that pass the bitmap filter. Only lines in those
    pairs are shingled, once per cell.
    """
    probe, members = col("probe"), col("members")

    def add_candidate_indices(entry: Column) -> Column:
        def index_if_candidate(member: Column, place: Column) -> Column:
            return when(
                _should_compare(entry, member, like)
                & _passes_bitmap_filter(entry, member, like),
                place,
            )

        return entry.withField(
            "places", array_compact(transform(members, index_if_candidate))
        )

    def build_shingle_set(entry: Column) -> Column:
        return array_distinct(_shingles(entry.line, like))

    def build_member_sets(indices: Column) -> Column:
        return transform(
            members,
            lambda entry, n: when(array_contains(indices, n), build_shingle_set(entry)),
        )

    def find_matching_roots(probe_set: Column) -> Column:
        matches = F.filter(
            probe.places,
            lambda place: _are_similar(probe_set, col("sets")[place], like),
        )
        return array_distinct(transform(matches, lambda place: col("roots")[place]))

    probes = F.filter(
        transform("probes", add_candidate_indices), lambda entry: size(entry.places) > 0
    )
    candidate_indices = array_distinct(flatten("probes.places"))
    matching_roots = when(
        probe.isNotNull(), let(build_shingle_set(probe), find_matching_roots)
    )
    return (
        tiles.withColumn("probes", probes)
        .withColumns(
            {"sets": let(candidate_indices, build_member_sets), "roots": members.root}
        )
        .select(explode_outer("probes").alias("probe"), "sets", "roots")
        .select("probe.root", matching_roots.alias("others"))
        .select("root", explode_outer("others").alias("other"))
        .filter(col("other").isNotNull())
    )


def _tiles(entries: DataFrame) -> DataFrame:
    """Group entries into one row per cell, with ``probes`` and ``members`` arrays."""
    replicated = replicate_to_cells(entries)
    entry = struct(*replicated.drop("cell", "is_probe", "crowded").columns)
    sides = {"probes": col("is_probe"), "members": ~col("is_probe")}
    # Cells are compute-heavy for their size, so fix the partition count to prevent AQE coalescing.
    cells = replicated.repartition(
        get_shuffle_partitions(entries.sparkSession), "cell"
    ).groupBy("cell")
    return cells.agg(
        *(
            collect_list(when(condition, entry)).alias(name)
            for name, condition in sides.items()
        )
    )


def _confirmed(
    entries: DataFrame, candidates: DataFrame, like: LineSimilarity
) -> DataFrame:
    """Return the pairs of roots connected by a verified probe-member match in any cell.

    Lines and bitmaps are joined to the entries before the entries are replicated to cells.
    """
    sparse_entries = entries.filter("NOT crowded")
    dense_entries = entries.filter("crowded")
    sparse_lines = filter_possible_matches(candidates, sparse_entries.select("node"))
    sparse_edges = _find_edges_by_pair(
        _tiles(sparse_entries.join(sparse_lines, "node")), like
    )
    if dense_entries.isEmpty():
        return sparse_edges
    dense_lines = filter_possible_matches(
        candidates, dense_entries.select("node")
    ).join(dense_entries, "node", "left_semi")
    with_bitmaps = dense_entries.join(dense_lines, "node").join(
        _build_bitmaps(dense_lines, like), "node"
    )
    return sparse_edges.union(_find_edges_by_tile(_tiles(with_bitmaps), like))


def _find_candidate_lines(postings: DataFrame, like: LineSimilarity) -> DataFrame:
    """Return lines that share an LSH bucket. Keys unique to a line are null in ``bands``."""
    band_keys = (
        F.max(when(col("band") == n, col("bucket"))) for n in range(like.bands)
    )
    return (
        postings.groupBy(*_DIGEST_COLUMNS, "node", "copies")
        .agg(array(*band_keys).alias("bands"))
        .select(struct(*_DIGEST_COLUMNS).alias("digest"), "node", "copies", "bands")
    )


def _collect_later_occurrences(occurrences: DataFrame) -> DataFrame:
    """Collect all but each component's first occurrence into ``removed_lines`` per ``doc``."""
    first_occurrences = occurrences.groupBy("root").agg(F.min("place").alias("place"))
    return (
        occurrences.join(first_occurrences, ["root", "place"], "left_anti")
        .groupBy("place.doc.text_hash", "place.doc.doc_id")
        .agg(sort_array(collect_set("place.line_no")).alias("removed_lines"))
        .select(struct("doc_id", "text_hash").alias("doc"), "removed_lines")
    )


def _find_redundant_lines(
    docs: DataFrame, like: LineSimilarity, scratch: ScratchDir
) -> DataFrame:
    """Return ``removed_lines`` for each ``doc`` that has lines to remove."""
    lines = _explode_lines(repartition_for_parsing(docs))
    signatures = _materialize_signatures(
        _compute_signatures(lines, like), like, scratch
    )
    band_keys = posexplode("bands").alias("band", "bucket")
    all_postings = signatures.select(band_keys, "node", "copies", "weight", "digest.*")
    postings = scratch.table(
        inner_join_sparse(
            all_postings, find_shared_buckets(signatures, like.bands, scratch)
        )
    )

    lsh_nodes = scratch.table(_find_candidate_lines(postings, like))
    exact_duplicates = signatures.filter("copies > 1").select("digest", "node")
    nodes = scratch.table(
        lsh_nodes.filter("copies = 1").select("digest", "node").union(exact_duplicates)
    )
    position = struct("doc", "line_no").alias("place")
    matched_lines = scratch.table(
        filter_possible_matches(lines, nodes).select("digest", position, "line")
    )
    # Spark sorts by numeric columns much faster than by a struct, so flatten the digest.
    texts = (
        filter_possible_matches(matched_lines, lsh_nodes)
        .select("digest.*", "line")
        .dropDuplicates(_DIGEST_COLUMNS)
    )
    candidates = texts.join(
        lsh_nodes.select("digest.*", "node", "bands"), _DIGEST_COLUMNS
    )
    candidates = scratch.table(candidates.drop(*_DIGEST_COLUMNS))

    def verify_candidates(entries: DataFrame) -> DataFrame:
        return _confirmed(scratch.table(entries), candidates, like)

    components = find_connected_components(
        postings, verify_candidates, like.tile_weight, scratch
    )
    node_roots = components.find(nodes.select("digest.*", "node"))
    occurrences = (
        matched_lines.select("digest.*", "place")
        .join(node_roots, _DIGEST_COLUMNS)
        .select("root", "place")
    )
    return _collect_later_occurrences(scratch.table(occurrences))


def _remove_lines(text: Column, removed_lines: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), removed_lines)
        return array_join(transform(line_numbers, lambda line_no: lines[line_no]), "\n")

    return when(removed_lines.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining)
    )


def dedup_lines(
    docs: DataFrame,
    like: LineSimilarity = LineSimilarity(),
    removed_col: str = "removed_lines",
) -> DataFrame:
    """Remove duplicate lines from ``text`` and list their zero-based numbers in ``removed_col``.

    Lines are split on line feeds. The first occurrence is kept, ordered by ``doc_id`` (nulls
    first), then text hash, then line number. Blank lines are never removed, so null and empty
    texts are unchanged. Lines are compared in full regardless of length.

    Rows with the same id and text are treated as one document and get the same result. No rows are
    dropped. Other columns pass through, but an existing ``removed_col`` column is overwritten.
    """
    spark = docs.sparkSession
    with ScratchDir(spark, "line-dedup") as scratch, session_settings(
        spark, _SPARK_CONF
    ):
        redundant = stored(
            _find_redundant_lines(docs, like, scratch), "redundant-lines"
        )
    joined = left_join_sparse(
        docs, document_key(), redundant.withColumnRenamed("removed_lines", removed_col)
    )
    return joined.withColumns(
        {
            "text": _remove_lines(col("text"), col(removed_col)),
            removed_col: coalesce(removed_col, array()),
        }
    )


def drop_redundant_lines(
    docs: DataFrame, like: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Apply `dedup_lines` without adding a column, and drop documents that become blank."""
    removed_col = get_unique_column_name(docs, "_removed")
    deduplicated = dedup_lines(docs, like, removed_col)
    return deduplicated.filter(
        (size(removed_col) == 0) | col("text").rlike(_NON_WHITESPACE)
    ).drop(removed_col)
