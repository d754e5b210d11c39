"""Compare every query that has an exact result with an independent SQL reference implementation."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import generate_edge_case_tables
from tests.comparison import assert_matches_sql
from tests.rows import write_tables
from tests.stated_queries import REFERENCE_SQL_BY_QUERY

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)


def _comparisons(
    spark: SparkSession, data_dir: str
) -> Iterator[dict[Callable, Future]]:
    """Run the comparisons concurrently, since query planning dominates runtime on small tables."""

    def compare(query: Callable) -> None:
        assert_matches_sql(
            query(spark, data_dir), REFERENCE_SQL_BY_QUERY[query], data_dir
        )

    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(compare, query) for query in REFERENCE_SQL_BY_QUERY}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_sample(spark, sample_dir):
    yield from _comparisons(spark, sample_dir)


@pytest.fixture(scope="module")
def on_awkward_rows(large_scale_spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )
    yield from _comparisons(large_scale_spark, data_dir)


@parametrize_queries
def test_matches_sql_on_sample_fleet(on_sample, query):
    on_sample[query].result()


@parametrize_queries
def test_matches_sql_on_edge_cases_with_large_table_plans(on_awkward_rows, query):
    on_awkward_rows[query].result()
