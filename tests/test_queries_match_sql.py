"""Compare every query that has an exact SQL equivalent against its DuckDB reference statement."""

import pytest

from reelmill.plans.registry import discover_queries
from reelmill.plans.statements import get_statement, list_statement_names
from tests.support import assert_matches_sql, run_concurrently, get_selected_params

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_statement_names()]


@pytest.fixture(scope="module", params=["data_dir", "empty_dir"])
def results(request, spark):
    input_dir = request.getfixturevalue(request.param)
    return input_dir, run_concurrently(
        lambda name: QUERIES[name](spark, input_dir), get_selected_params(request)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, name):
    input_dir, futures = results
    assert_matches_sql(futures[name].result(), get_statement(name), input_dir)
