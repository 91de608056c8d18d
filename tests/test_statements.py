"""Tests that queries match their reference SQL, where defined, on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from afterbell.queries.catalog import all_queries
from afterbell.queries.statements import has_statement, load_statement
from tests.comparison import assert_same_rows, run_sql

QUERIES = all_queries()


@pytest.fixture(scope="module")
def exports(sample_dir, odd_dir, empty_dir):
    return {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, exports):
    """Result futures for the selected cases, run concurrently because small jobs leave cores idle."""

    def run_query(export, name):
        return QUERIES[name](spark, exports[export]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["export"], case["name"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("export", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_reference_sql(results, exports, export, name):
    assert_same_rows(
        results[export, name].result(), run_sql(load_statement(name), exports[export])
    )


@pytest.mark.parametrize("export", ["empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if not has_statement(name)])
def test_estimates_and_models_accept_empty_tables(results, export, name):
    assert results[export, name].result().num_rows == 0
