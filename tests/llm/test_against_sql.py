"""Test that corpus queries with a SQL equivalent match their reference SQL."""

import pytest

from tabwright.llm import queries, queries_sql
from tests.helpers import assert_matches_sql

REFERENCE_SQL = {
    queries.benchmark_overlaps: queries_sql.BENCHMARK_OVERLAPS,
    queries.repeated_words: queries_sql.REPEATED_WORDS,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), REFERENCE_SQL[query], small_dir)
