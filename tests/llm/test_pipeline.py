"""Test the pipeline stages on sample corpus documents with injected test cases."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array_distinct, desc, size, split

import corpus_pipeline
from meterlake.llm.queries import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_same_rows, documents
from tests.llm.test_tokens import WORDS, reference_token_ids


@pytest.fixture(scope="module")
def planted(spark, sample_dir, tmp_path_factory):
    """Write the input tables and return their directory and the expected cleaned rows."""
    docs = corpus_pipeline.keep_prose(
        spark, read_table(spark, sample_dir, "documents"), sample_dir
    )
    source_doc = docs.orderBy(desc(size(array_distinct(split("text", " "))))).first()
    words = list(dict.fromkeys(source_doc.text.split()))
    passages = [" ".join(words[start : start + 80]) for start in range(0, 640, 80)]
    footer = "All rights reserved"
    clean_rows = [
        (1, f"{passages[0]}\n{footer}"),
        (2, passages[1]),
        (None, passages[2]),
        (9, passages[3]),
    ]
    rows = [
        *(row for row in clean_rows if row[0] != 2),
        (2, f"{passages[1]}\n{footer}"),
        (9, passages[3]),
        (3, passages[0]),
        # Same words with different line breaks, which only document-level deduplication detects.
        (4, passages[1].replace(" ", "\n")),
        (5, f"{passages[4]} {passages[5]}"),
        (6, " ".join(f"{word}%$&#@%$&#@" for word in passages[6].split())),
        *enumerate(EDGE_CASE_TEXTS, start=100),
    ]
    input_dir = tmp_path_factory.mktemp("planted")
    documents(spark, rows).write.parquet(str(input_dir / "documents.parquet"))
    pq.write_table(
        pa.table({"item_id": [1], "text": [passages[5]]}),
        input_dir / "benchmark.parquet",
    )
    return str(input_dir), clean_rows


def test_encodes_only_clean_deduplicated_text(spark, planted):
    input_dir, clean_rows = planted
    expected = [
        (doc_id, len(ids := reference_token_ids(WORDS, text)), ids)
        for doc_id, text in clean_rows
    ]
    assert_same_rows(corpus_pipeline.run(spark, input_dir), expected)


def test_stages_handle_empty_input_and_all_but_last_preserve_schema(spark, sample_dir):
    empty_df = read_table(spark, sample_dir, "documents").limit(0)
    results = [
        stage(spark, empty_df, sample_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result.collect() == [] for result in results)
    assert all(result.dtypes == empty_df.dtypes for result in results[:-1])
