"""Check each query against its reference DuckDB SQL statement, where one exists."""

from importlib import import_module

import pytest

from kerbline.queries.catalog import all_queries
from tests.helpers import assert_matches_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_tables(spark, small_dir, name):
    assert_matches_sql(QUERIES[name](spark, small_dir), SQL_STATEMENTS[name], small_dir)


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_case_tables_with_small_slices(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), SQL_STATEMENTS[name], odd_dir)
