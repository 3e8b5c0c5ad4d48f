"""Test that every query with reference SQL returns the same columns and rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from forecourt.queries import (
    incremental,
    landing,
    model,
    publishing,
    quality,
    reports,
    sql,
    studies,
)
from tests.helpers import assert_same_rows, connect, run_reference_sql

QUERIES = {
    name: query
    for module in (landing, model, reports, quality, publishing, incremental, studies)
    for name, query in vars(module).items()
    if name in sql.names() and query.__module__ == module.__name__
}

# The edge-case dataset has no landing zone; test_landing.py covers landing edge cases with its own data.
CASES = [("medium_data", name) for name in QUERIES]
CASES += [("awkward_data", name) for name in QUERIES if not hasattr(landing, name)]


@pytest.fixture(scope="module")
def running(request, spark):
    """Yield futures for the selected cases, run concurrently because query planning dominates on small data."""

    def run_query(name: str, data_dir: str) -> tuple[list, list]:
        df = QUERIES[name](spark, data_dir)
        return df.columns, df.collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "running" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["data"], case["name"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["data"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query_matches_reference_sql(request, running, data, name):
    columns, rows = running[data, name].result()
    expected = run_reference_sql(request.getfixturevalue(data), name)
    assert columns == expected.columns
    assert rows
    assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize("name", QUERIES)
def test_sql_statement_is_self_contained(medium_data, name):
    assert len(connect(medium_data).sql(sql.build_statement(name))) == len(
        run_reference_sql(medium_data, name)
    )
