"""Tests that the deduplication queries match their reference SQL."""

import pytest

from showsift.llm import queries, queries_sql
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    queries.repeated_lines: queries_sql.REPEATED_LINES,
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATES,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES,
    queries.near_duplicate_links: queries_sql.NEAR_DUPLICATE_LINKS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_reference_sql_on_edge_case_corpus(spark, corpus_dir, query):
    assert_matches_sql(query(spark, corpus_dir), REFERENCE_SQL[query], corpus_dir)
