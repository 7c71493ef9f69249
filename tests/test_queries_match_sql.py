"""Compare every query that has reference SQL against DuckDB, on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from foliowalk.plans.catalog import QUERIES
from tests.support import (
    NO_PARTITION_COALESCING,
    assert_tables_equal,
    configured,
    run_sql,
)


def get_reference_sql(query_name):
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(import_module(module_name), query_name.upper(), None)
        if find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def run_selected_queries(request, spark, data_dir):
    """Concurrently run the queries for the selected tests that use the calling fixture; return futures by name."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return run_selected_queries(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    with configured(spark, NO_PARTITION_COALESCING):
        return run_selected_queries(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_tables(on_sample, sample_dir, name):
    actual = on_sample[name].result()
    assert_tables_equal(actual, run_sql(sample_dir, get_reference_sql(name)))
    assert actual.num_rows


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_tables(on_awkward, awkward_dir, name):
    actual = on_awkward[name].result()
    assert_tables_equal(actual, run_sql(awkward_dir, get_reference_sql(name)))
    assert actual.num_rows


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(on_empty, empty_dir, name):
    actual = on_empty[name].result()
    if name in QUERIES_WITH_SQL:
        assert_tables_equal(actual, run_sql(empty_dir, get_reference_sql(name)))
    else:
        assert actual.num_rows == (8 if name == "trials_until_converged" else 0)
