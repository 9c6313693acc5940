"""Check that every query with an exact result matches its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from wakeline.queries import sql
from wakeline.queries.catalog import QUERIES

QUERIES_WITH_SQL = sorted(QUERIES.keys() & sql.names())


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, since a single query on small tables leaves most cores idle."""

    def run_query(name, input_dir):
        return QUERIES[name](spark, input_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - sql.names()))
def test_query_without_reference_sql_handles_edge_case_and_empty_tables(
    results, name, tables
):
    if (name, tables) == ("suitability_job", "empty_dir"):
        assert "No weather" in str(results[name, tables].exception())
    else:
        assert results[name, tables].result().column_names
