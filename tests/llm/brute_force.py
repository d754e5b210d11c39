"""Brute-force reference implementations that compute each operator's expected output."""

import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations

from tests.llm.corpora import Documents


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def sliding_windows(items: Sequence, width: int) -> list[tuple]:
    """Return all windows of ``width`` items. A shorter, non-empty sequence yields one window."""
    return [
        tuple(items[i : i + width])
        for i in range(max(len(items) - width + 1, bool(items)))
    ]


def connected_components(sets: list[set], threshold_pct: int) -> list[int]:
    """Label each set with the lowest index in its component of the Jaccard similarity graph."""
    labels = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def contamination(
    documents: Documents, benchmark_items: Documents, ngram_size: int = 10
) -> list[tuple]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in benchmark_items:
        for ngram in sliding_windows(tokenize(text), ngram_size):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    report = []
    sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in documents:
        tokens = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in sizes:
            for start in range(len(tokens) - size + 1):
                if ids := item_ids_by_ngram.get(tuple(tokens[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= ids
        report.append(
            (
                doc_id,
                len(tokens),
                sorted(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return report


def repeats(documents: Documents, window_size: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in documents]
    window_counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    report = []
    for (doc_id, _), text in zip(documents, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if window_counts[text[i : i + window_size]] > 1:
                duplicate_mask[i : i + window_size] = b"x" * window_size
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        report.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return report


def compute_base_metrics(text: str | None) -> tuple:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngram_counts = Counter(ngrams := sliding_windows(tokens, 8))
    repeated_token_count = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        repeated_token_count,
        len(tokens) < 20 or 100 * repeated_token_count > 30 * len(tokens),
    )


def near_duplicates(
    documents: Documents, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    documents = sorted(documents, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets = [
        set(sliding_windows(words(text), shingle_size)) for _, text in documents
    ]
    return [
        (
            doc_id,
            len(shingles),
            documents[canonical_index][0],
            doc_id == documents[canonical_index][0],
        )
        for (doc_id, _), shingles, canonical_index in zip(
            documents, shingle_sets, connected_components(shingle_sets, threshold_pct)
        )
    ]
