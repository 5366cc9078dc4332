"""Run every query on edge-case rows, forcing the code paths for large and skewed tables."""

import pytest

from reelmill.plans.registry import discover_queries
from reelmill.plans.statements import get_statement, list_statement_names
from tests.support import assert_matches_sql, run_concurrently, get_selected_params

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def results(request, spark, odd_dir, as_if_large):
    return run_concurrently(
        lambda name: QUERIES[name](spark, odd_dir), get_selected_params(request)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_edge_case_rows(results, odd_dir, name):
    result = results[name].result()
    assert result.num_rows > 0
    if name in list_statement_names():
        assert_matches_sql(result, get_statement(name), odd_dir)
