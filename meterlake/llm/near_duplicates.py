"""Near-duplicate document clustering using an inverted index on MinHash signature coordinates.

1. Collapse documents with identical shingle sets into one node.
2. Index each node by its (coordinate, value) pairs. Two nodes that match on enough coordinates must
   share one of their shortest posting lists, so only that prefix is joined (prefix filtering).
3. Count collisions with prefix and skip merging, then verify pairs that meet the match threshold
   against their full shingle sets. Texts are shuffled only for this final check.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from meterlake.llm.signatures import (
    CoordinateIndex,
    Similarity,
    compute_minhashes,
    build_shingle_sets,
)
from meterlake.llm.support.linking import replicate_to_cells, find_connected_components
from meterlake.llm.support.lists import Lists
from meterlake.llm.support.rows import (
    document_key,
    filter_by_verdicts,
    key_field_ddl,
    inner_join_sparse,
    filter_possible_matches,
    text_or_empty,
)
from meterlake.llm.support.scratch import ScratchDir, stored
from meterlake.llm.support.texts import blocks, as_utf8_bytes
from meterlake.operators.sizing import repartition_for_parsing

_DOCUMENT_WEIGHT = (
    2048  # Fixed per-document overhead in a tile, added to the size in bytes
)
_EDGE_SCHEMA = "root long, other long"


def _compute_signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each row's node id, shingle set size and digest, weight and MinHash signature."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            shingle_sets = build_shingle_sets(block["text"], similarity.shingle_words)
            yield pa.record_batch(
                {
                    "doc": block["doc"],
                    "n_shingles": shingle_sets.lengths(),
                    "digest": [
                        xxhash.xxh3_128_digest(shingle_sets[row])
                        for row in range(len(shingle_sets))
                    ],
                    "weight": as_utf8_bytes(block["text"]).lengths() + _DOCUMENT_WEIGHT,
                    "signature": compute_minhashes(
                        shingle_sets, similarity.coordinates
                    ).to_arrow(),
                }
            )

    fields_ddl = "n_shingles long, digest binary, weight long, signature array<long>"
    signatures = texts.mapInArrow(hash_batches, f"{key_field_ddl(texts)}, {fields_ddl}")
    return signatures.withColumn("node", monotonically_increasing_id())


def _build_prefix_postings(
    nodes: DataFrame, threshold: int, scratch: ScratchDir
) -> DataFrame:
    """Index each node by its shared coordinate values, except the ``threshold - 1`` most common."""
    postings = nodes.select("node", posexplode("signature")).select(
        "node", xxhash64("pos", "col").alias("bucket")
    )
    shared_buckets = scratch.table(
        postings.groupBy("bucket").count().filter("count > 1")
    )
    prefix = F.slice("lists.bucket", 1, size("lists") - threshold + 1)
    return (
        inner_join_sparse(postings, shared_buckets)
        .groupBy("node")
        .agg(sort_array(collect_list(struct("count", "bucket"))).alias("lists"))
        .filter(size("lists") >= threshold)
        .join(nodes, "node")
        .select(explode(prefix).alias("bucket"), "node", "copies", "weight")
    )


def _count_collisions(cell: pa.Table, threshold: int) -> pa.Table:
    """Return a cell's rows that belong to a pair meeting the collision threshold.

    Probe rows list their matching nodes in ``partners``.
    """
    node, root, turn, is_probe = (
        cell[name].to_numpy() for name in ("node", "root", "turn", "is_probe")
    )
    signatures = (
        cell["signature"].combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
    )
    members = np.flatnonzero(~is_probe)
    index = CoordinateIndex(signatures[members])
    partners = [node[:0]] * len(cell)
    has_match = np.zeros(len(cell), bool)
    for probe in np.flatnonzero(is_probe):
        eligible = (root[members] != root[probe]) & (turn[members] > node[probe])
        matches = members[index.matches(signatures[probe], threshold, eligible)]
        partners[probe], has_match[probe], has_match[matches] = (
            node[matches],
            len(matches) > 0,
            True,
        )
    rows = cell.select(["doc", "cell", "node", "root"])
    return rows.append_column(
        "partners", pa.array(partners, pa.list_(pa.int64()))
    ).filter(has_match)


def _verify_candidate_pairs(cell: pa.Table, similarity: Similarity) -> pa.Table:
    """Verify a cell's pairs by exact Jaccard similarity and return a spanning forest of matches.

    Pairs that are already in the same component are skipped.
    """
    nodes, first_rows = np.unique(cell["node"].to_numpy(), return_index=True)
    shingle_hashes = build_shingle_sets(
        cell["text"].take(first_rows).combine_chunks(), similarity.shingle_words
    )
    unique_hashes, codes = np.unique(shingle_hashes.values, return_inverse=True)
    shingle_sets = Lists(codes, shingle_hashes.offsets)
    in_probe = np.zeros(len(unique_hashes), bool)
    roots = cell["root"].to_numpy()[first_rows]
    merged_roots = roots.copy()

    partners = Lists.from_arrow(cell["partners"].combine_chunks())
    node_indices = np.searchsorted(nodes, cell["node"].to_numpy())
    for row in np.flatnonzero(partners.lengths()):
        probe = node_indices[row]
        candidates = np.searchsorted(nodes, partners[row])
        candidates = candidates[merged_roots[candidates] != merged_roots[probe]]
        probe_set = shingle_sets[probe]
        candidate_sets = shingle_sets.take(candidates)
        in_probe[probe_set] = True
        overlap = candidate_sets.sums(in_probe[candidate_sets.values])
        in_probe[probe_set] = False
        matches = candidates[
            100 * overlap
            >= similarity.percent
            * (len(probe_set) + candidate_sets.lengths() - overlap)
        ]
        merged_roots[np.isin(merged_roots, merged_roots[matches])] = merged_roots[probe]
    return pa.table({"root": roots, "other": merged_roots}).filter(
        roots != merged_roots
    )


def _assign_groups(
    docs: DataFrame, similarity: Similarity, scratch: ScratchDir
) -> DataFrame:
    """Return ``doc``, ``n_shingles`` and ``keeper`` for each row.

    ``keeper`` is the group's canonical document, or null if the text has no words.
    """
    texts = repartition_for_parsing(docs).select(document_key(), text_or_empty())
    threshold = similarity.match_threshold
    signatures = scratch.table(_compute_signatures(texts, similarity))
    sort_key = struct(col("doc.doc_id").isNull().alias("unnamed"), "doc")
    nodes = scratch.table(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            count("*").alias("copies"),
            F.min(sort_key).alias("first"),
        )
        .join(signatures.select("node", "doc", "weight", "signature"), "node")
    )

    def verify_candidates(cells: DataFrame) -> DataFrame:
        schema = f"{key_field_ddl(texts)}, cell long, node long, root long, partners array<long>"
        signatures_by_cell = cells.join(
            nodes.select("node", "doc", "signature"), "node"
        ).groupBy("cell")
        candidates = scratch.table(
            signatures_by_cell.applyInArrow(
                lambda cell: _count_collisions(cell, threshold), schema
            )
        )
        candidate_texts = filter_possible_matches(texts, candidates).dropDuplicates(
            ["doc"]
        )
        texts_by_cell = candidates.join(candidate_texts, "doc").groupBy("cell")
        return texts_by_cell.applyInArrow(
            lambda cell: _verify_candidate_pairs(cell, similarity), _EDGE_SCHEMA
        )

    postings = scratch.table(_build_prefix_postings(nodes, threshold, scratch))
    components = find_connected_components(
        postings,
        lambda rows: verify_candidates(replicate_to_cells(rows)),
        similarity.tile_weight,
        scratch,
    )
    node_roots = scratch.table(components.find(nodes.select("node", "digest", "first")))
    canonical_docs = scratch.table(
        node_roots.groupBy("root").agg(F.min("first")["doc"].alias("keeper"))
    )
    canonical_by_digest = node_roots.join(canonical_docs, "root").select(
        "digest", "keeper"
    )
    return signatures.join(canonical_by_digest, "digest", "left").select(
        "doc", "n_shingles", "keeper"
    )


def find_groups(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle
    yields a single shingle of all its words. ``component_id`` is the lowest id in the connected
    component, and ``kept`` is true when it equals the document's own id.

    Null and blank texts never match, and long texts are compared in full. Rows with null or
    duplicate ids are processed normally; ``component_id`` is null only if all ids in the group
    are null. Other columns are ignored.
    """
    component_id = coalesce("keeper", "doc")["doc_id"]
    with ScratchDir(docs.sparkSession, "near-duplicates") as scratch:
        groups = _assign_groups(docs, similarity, scratch).select(
            "doc.doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc.doc_id")).alias("kept"),
        )
        return stored(groups, "near-duplicate-groups")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one row per `find_groups` group, preserving all columns.

    The row with the lowest id is kept. Ties are broken by text hash, then arbitrarily.
    """
    with ScratchDir(docs.sparkSession, "near-duplicates") as scratch:
        verdicts = stored(
            _assign_groups(docs, similarity, scratch)
            .groupBy("doc", (col("doc") == col("keeper")).alias("keep_one"))
            .count()
            .filter("NOT keep_one OR keep_one AND count > 1")
            .select("doc", "keep_one"),
            "near-duplicates",
        )
    return filter_by_verdicts(docs, document_key(), verdicts)
