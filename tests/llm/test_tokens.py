"""Validate token counts and BPE against the ``tokenizers`` library run on full texts."""

import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterlake.llm import bpe
from meterlake.llm.support.pretokens import PreTokenizer, resolve_tokenizer_path
from meterlake.llm.token_counts import count_tokens
from tests.llm.corpora import (
    assert_same_rows,
    documents,
    generate_text,
    with_edge_case_rows,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
ROWS = with_edge_case_rows(
    [*(generate_text(seed, 200) for seed in range(50)), "a" * 5001, "=" * 999]
)
FRAGMENTS = [*" \n\t\r\x0b\x1f\x85\xa0 '.,sé×A1́", "ll", "the", "<|endoftext|>"]

edge_case_text_strategy = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2)
).map("".join)
parametrize_tokenizers = pytest.mark.parametrize("name", [BYTES, WORDS])


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@cache
def own_parts(name: str) -> tuple[PreTokenizer, bpe.PrefixEncoder]:
    pre_tokenizer = PreTokenizer(resolve_tokenizer_path(name))
    model = json.loads(Path(resolve_tokenizer_path(name)).read_bytes())["model"]
    return pre_tokenizer, bpe.PrefixEncoder(model, pre_tokenizer.special_ids)


@parametrize_tokenizers
@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(edge_case_text_strategy, min_size=1))
def test_encoding_matches_reference_for_arbitrary_text(name, texts):
    pre_tokenizer, encoder = own_parts(name)
    units = pre_tokenizer.split(pa.array(texts))
    ids = [
        encoder.encode(unit, encoder.compatible) for unit in units.distinct.to_pylist()
    ]
    for row_index, text in enumerate(texts):
        actual = [token for code in units.codes[row_index] for token in ids[code]]
        assert actual == reference_token_ids(name, text)


@pytest.mark.parametrize(
    "name, broadcast_units", [(BYTES, 0), (BYTES, 50), (WORDS, 10**6)]
)
def test_token_counts_are_independent_of_broadcast_limit(
    shuffling_spark, name, broadcast_units
):
    counts = count_tokens(
        documents(shuffling_spark, ROWS), resolve_tokenizer_path(name), broadcast_units
    )
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(name, text)))
        for doc_id, text in ROWS
    ]
    assert_same_rows(counts, expected)


@parametrize_tokenizers
def test_ids_and_decoded_texts_match_reference(shuffling_spark, name):
    path = resolve_tokenizer_path(name)
    rows = bpe.decode(
        bpe.encode(documents(shuffling_spark, ROWS), path), path
    ).collect()
    assert len(rows) == len(ROWS)
    for row in rows:
        assert row.ids == reference_token_ids(name, row.text)
        assert row.decoded == library(name).decode(row.ids, skip_special_tokens=False)
        assert name == WORDS or row.decoded == (row.text or "")


@parametrize_tokenizers
def test_decode_skips_invalid_ids_and_replaces_malformed_utf8(spark, name):
    rows = [(None,), ([],), ([64, None, -1, 10**6, 127, 65],)]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "ids array<int>"), resolve_tokenizer_path(name)
    )
    expected = ["", "", library(name).decode([64, 127, 65])]
    assert [row.decoded for row in decoded.collect()] == expected


def test_handles_empty_input(spark):
    path = resolve_tokenizer_path(BYTES)
    empty_df = documents(spark, [])
    assert count_tokens(empty_df, path).isEmpty()
    assert bpe.decode(bpe.encode(empty_df, path), path).collect() == []


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    config = json.loads(Path(resolve_tokenizer_path(BYTES)).read_bytes())
    config["pre_tokenizer"] = {"type": "Whitespace"}
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not supported"):
        PreTokenizer(str(tmp_path / "other.json"))
