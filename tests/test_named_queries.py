"""Run named queries on the sample, messy and empty captures and check their results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from epitally.plans import sql
from epitally.plans.catalog import named_queries
from tests.support import write_capture

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if sql.has_statement(name)]


@pytest.fixture(scope="module")
def captures(data_root, messy_capture, tmp_path_factory):
    return {
        "sample": str(data_root / "sf0.001"),
        "messy": messy_capture,
        "empty": write_capture(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def result_of(request, spark, captures):
    """Run the selected tests' queries concurrently, since query planning dominates the runtime."""

    def run_query(name, capture):
        return QUERIES[name](spark, captures[capture]).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.parent is request.node
    ]
    pool = ThreadPoolExecutor(4)
    futures = {
        (case["name"], case["capture"]): pool.submit(run_query, **case)
        for case in cases
    }
    yield lambda name, capture: futures[name, capture].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITH_SQL))
@pytest.mark.parametrize("capture", ["sample", "messy"])
def test_queries_without_reference_sql_return_rows(result_of, name, capture):
    assert result_of(name, capture).num_rows > 0


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("capture", ["empty"])
def test_queries_return_no_rows_for_empty_capture(result_of, name, capture):
    assert result_of(name, capture).num_rows == 0
