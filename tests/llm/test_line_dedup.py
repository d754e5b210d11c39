import random
from itertools import batched

import pytest
from pyspark.sql.functions import raise_error, transform, xxhash64

from meterlake.llm import line_dedup
from meterlake.llm.line_dedup import LineSimilarity, dedup_lines, drop_redundant_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    documents,
    replace_random_words,
    generate_text,
    with_edge_case_rows,
)


def expected_texts(rows):
    sorted_rows = sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0))
    occurrences = [
        (row, line_no, line)
        for row in sorted_rows
        for line_no, line in enumerate((row[1] or "").split("\n"))
        if line.encode().strip()
    ]
    shingle_sets = [
        set(brute_force.sliding_windows(line.strip(" ").lower(), 8))
        for *_, line in occurrences
    ]
    roots = brute_force.connected_components(shingle_sets, 80)
    removed = {
        occurrence[:2]
        for index, occurrence in enumerate(occurrences)
        if roots[index] != index
    }
    for row in rows:
        lines = list(enumerate((row[1] or "").split("\n")))
        deduped_text = "\n".join(
            line for line_no, line in lines if (row, line_no) not in removed
        )
        yield row[0], row[1] and deduped_text, [
            line_no for line_no, _ in lines if (row, line_no) in removed
        ]


def test_dedup_matches_brute_force_when_skewed_bucket_is_tiled(shuffling_spark):
    original = generate_text(1, 60)
    edit_chain = [generate_text(2, 60)]
    for seed in range(8):
        edit_chain.append(replace_random_words(edit_chain[-1], seed, 2))
    # Edits of this variant match each other but not the original, which has the most copies.
    variant = replace_random_words(original, 99, 4)
    lines = [
        *(replace_random_words(original, seed, 1 + seed % 5) for seed in range(50)),
        *(replace_random_words(variant, seed, 1) for seed in range(100, 104)),
        *edit_chain,
        *(generate_text(seed, 12) for seed in range(10, 40)),
        *[original, "", "  ", "Ok", "OK ", "Share this page"] * 4,
    ]
    random.Random(0).shuffle(lines)
    rows = with_edge_case_rows(
        "\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)
    )
    actual = dedup_lines(
        documents(shuffling_spark, rows), LineSimilarity(tile_weight=4000)
    )
    assert_same_rows(
        actual.select("doc_id", "text", "removed_lines"), expected_texts(rows)
    )


def test_drops_documents_with_only_duplicate_lines(spark):
    rows = [
        (1, "a line\nanother one"),
        (2, "A LINE\n\nanother one"),
        (3, "new\na line"),
        (4, None),
    ]
    expected = documents(spark, [rows[0], (3, "new"), (4, None)])
    assert_same_rows(drop_redundant_lines(documents(spark, rows)), expected.collect())


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_recall_is_high_at_exact_similarity_threshold(spark):
    rng, rows = random.Random(0), []
    for doc_id, num_shingles in enumerate([10, 40, 100, 400] * 500):
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=num_shingles + 7))
        rows.append((doc_id, f"{line}\n{line[num_shingles // 5 :]}"))
    false_negatives = (
        dedup_lines(documents(spark, rows)).filter("size(removed_lines) = 0").count()
    )
    assert false_negatives <= 0.005 * len(rows)


def test_lines_are_looked_up_before_skewed_bucket_is_replicated(spark, monkeypatch):
    original = generate_text(1, 60)
    lookup_counts = []
    original_tiles = line_dedup._tiles
    rows = list(
        enumerate(
            [original] * 3
            + [replace_random_words(original, seed, 5) for seed in range(80)]
        )
    )

    def tiles_spy(entries):
        lookup_counts.append(entries.count())
        return original_tiles(entries)

    monkeypatch.setattr(line_dedup, "_tiles", tiles_spy)
    totals = []
    for tile_weight in (64_000, 2000):
        actual = dedup_lines(
            documents(spark, rows), LineSimilarity(tile_weight=tile_weight)
        )
        assert_same_rows(
            actual.select("doc_id", "text", "removed_lines"), expected_texts(rows)
        )
        totals.append(sum(lookup_counts))
        lookup_counts.clear()
    assert totals[0] == totals[1] > 0


def test_lines_pruned_by_bitmap_filter_are_not_shingled(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup, "_shingles", lambda line, _: raise_error(line).cast("array<long>")
    )
    lines = [(node, generate_text(node, 60), [0]) for node in range(8)]
    candidates = spark.createDataFrame(
        lines, "node long, line string, bands array<long>"
    )
    entries = spark.createDataFrame(
        [
            (0, 1, 1, node, node, is_probe, node, True)
            for node in range(8)
            for is_probe in (True, False)
        ],
        ["pivot", "height", "width", "node", "root", "is_probe", "turn", "crowded"],
    )
    assert line_dedup._confirmed(entries, candidates, LineSimilarity()).collect() == []


@pytest.mark.parametrize(
    "like", [LineSimilarity(), LineSimilarity(bands=14, band_rows=5)]
)
def test_bands_use_minimum_shingle_hash_per_bin(spark, like):
    texts = [
        "a",
        "ab" * 40,
        "Ünë 😀 line",
        *(generate_text(num_words, num_words) for num_words in (3, 20, 400)),
    ]
    lines = line_dedup._explode_lines(documents(spark, list(enumerate(texts))))
    num_bins = like.bands * like.band_rows
    rng = random.Random(0)
    signatures = []
    probe_orders = [
        [bin_id, *rng.sample(range(num_bins), num_bins)] for bin_id in range(num_bins)
    ]
    for digest, hashes in lines.select(
        "digest", line_dedup._shingles(lines.line, like)
    ).collect():
        min_hash_by_bin = {
            (h & 65535) * num_bins >> 16: h for h in sorted(hashes, reverse=True)
        }
        values = [
            next(
                min_hash_by_bin[bin_id] for bin_id in order if bin_id in min_hash_by_bin
            )
            for order in probe_orders
        ]
        signatures.append((digest, list(batched(values, like.band_rows))))
    schema = "digest struct<a: long, b: long>, parts array<array<long>>"
    reference_df = spark.createDataFrame(signatures, schema)
    expected = reference_df.select(
        "digest", transform("parts", lambda band, i: xxhash64(i, band))
    )
    actual = line_dedup._compute_signatures(lines, like).select("digest", "bands")
    assert_same_rows(actual, expected.collect())


def test_lines_with_only_exact_duplicates_are_excluded_from_candidates(
    spark, monkeypatch
):
    original = generate_text(1, 60)
    duplicate = generate_text(2, 60)
    candidate_lines = set()
    original_confirmed = line_dedup._confirmed
    rows = list(
        enumerate(
            [
                original,
                replace_random_words(original, 0, 1),
                duplicate,
                duplicate,
                original,
            ]
        )
    )

    def confirmed_spy(entries, candidates, similarity):
        candidate_lines.update(row.line for row in candidates.collect())
        return original_confirmed(entries, candidates, similarity)

    monkeypatch.setattr(line_dedup, "_confirmed", confirmed_spy)
    actual = dedup_lines(documents(spark, rows))
    assert_same_rows(
        actual.select("doc_id", "text", "removed_lines"), expected_texts(rows)
    )
    assert candidate_lines == {original, replace_random_words(original, 0, 1)}


def test_bitmap_bits_match_shingle_hashes_exactly(spark):
    texts = [
        "a",
        "ab" * 900,
        *(generate_text(num_words, num_words) for num_words in (3, 20, 400)),
    ]
    lines = spark.createDataFrame(list(enumerate(texts)), "node long, line string")
    similarity = LineSimilarity()
    shingles = dict(
        lines.select("node", line_dedup._shingles(lines.line, similarity)).collect()
    )
    for row in line_dedup._build_bitmaps(lines, similarity).collect():
        num_bits = 64 * len(row.bitmap)
        assert {n for n in range(num_bits) if row.bitmap[n // 64] >> n % 64 & 1} == {
            shingle_hash % num_bits for shingle_hash in shingles.pop(row.node)
        }
    assert not shingles


def test_restores_original_spark_conf(spark):
    session = spark.newSession()
    session.conf.set("parquet.enable.dictionary", "true")
    original_conf = {name: session.conf.get(name) for name in line_dedup._SPARK_CONF}
    dedup_lines(documents(session, [(1, "a line\na line")]))
    assert {name: session.conf.get(name) for name in original_conf} == original_conf
