"""Tests that each query matches its SQL definition, if it has one, and that all queries handle empty input."""

import pytest

from shoptrail.catalog import QUERIES
from shoptrail.sql_definitions import get_sql_definition
from tests.support import assert_matches_sql_definition, write_tables

pytestmark = pytest.mark.side_by_side

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]
CORE_QUERIES = [
    "category_top10",
    "category_top_sessions",
    "page_conversion",
    "page_avg_dwell",
    "ad_blacklist_feedback",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_data(spark, odd_shop, name):
    query = QUERIES[name]
    assert assert_matches_sql_definition(
        query(spark, odd_shop), query, odd_shop
    ), "the tables do not exercise the query"


@pytest.mark.parametrize("name", CORE_QUERIES)
def test_query_matches_sql_on_sample_data(spark, data_dir, name):
    query = QUERIES[name]
    input_dir = str(data_dir / "sf0.001")
    assert assert_matches_sql_definition(query(spark, input_dir), query, input_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, tmp_path, name):
    query = QUERIES[name]
    input_dir = write_tables(tmp_path)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql_definition(query(spark, input_dir), query, input_dir)
    else:
        assert not query(spark, input_dir).collect()
