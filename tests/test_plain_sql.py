"""Test that every query with a reference SQL statement returns the same rows as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from kickstand import plain_sql
from kickstand.catalog import QUERIES
from tests.comparison import assert_same_rows, run_reference_sql

# Query name -> SQL statement name. Queries that publish JSON share a statement with their downstream jobs.
STATEMENTS = {
    **{name: name for name in QUERIES if plain_sql.has_statement(name)},
    "outbox_relay": "relayed_events",
    "status_change_feed": "change_messages",
}
# Streaming jobs and the batch pipeline cover edge-case data in their own tests, across batches and restarts.
_MULTI_STEP_MODULES = ("kickstand.streaming", "kickstand.plans.batch")
CASES = [
    *(("sample", name) for name in STATEMENTS),
    *(
        ("awkward", name)
        for name in STATEMENTS
        if not QUERIES[name].__module__.startswith(_MULTI_STEP_MODULES)
    ),
]


@pytest.fixture(scope="module")
def results(
    request, spark, as_if_large, sample_dir, awkward_dir
) -> Iterator[dict[tuple, Future]]:
    """Yield a future of the (Spark, reference SQL) results for each selected case.

    Cases run concurrently because small jobs leave cores idle.
    """
    datasets = {"sample": (spark, sample_dir), "awkward": (as_if_large, awkward_dir)}

    def run_case(dataset: str, query_name: str) -> tuple:
        session, data_dir = datasets[dataset]
        return QUERIES[query_name](session, data_dir).toArrow(), run_reference_sql(
            STATEMENTS[query_name], data_dir
        )

    tests = [test for test in request.session.items if test.module is request.module]
    selected_cases = [test.callspec.params["case"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_case, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(results, case):
    assert_same_rows(*results[case].result())
