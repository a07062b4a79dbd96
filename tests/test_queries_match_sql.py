"""Tests that each query with a reference SQL statement matches DuckDB's result for that SQL."""

import inspect

import pytest

from promptframe.cli import get_available_queries
from tests.support import assert_matches_sql

CASES = [
    pytest.param(
        query, getattr(inspect.getmodule(query), f"{name.upper()}_SQL"), id=name
    )
    for name, query in get_available_queries().items()
    if hasattr(inspect.getmodule(query), f"{name.upper()}_SQL")
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(spark, any_data, query, sql):
    assert_matches_sql(query(spark, any_data), any_data, sql)
