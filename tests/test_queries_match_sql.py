"""Check that every deterministic query matches its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import (
    QUERIES,
    TINY_LIMITS,
    assert_same_rows,
    query_duckdb,
    collect_rows,
    sample_dir,
    get_reference_sql,
)

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

# Queries that switch execution strategy when a lookup table or group is too large for a single task.
SIZE_DEPENDENT = [
    "binarize_labels",
    "describe_numeric_features",
    "detect_rollbacks",
    "entry_co_occurrence",
    "stream_request_validation",
    "stream_trigger_cooldown",
]

CASES = [
    (name, inputs) for inputs in ("sample", "awkward") for name in QUERIES_WITH_SQL
]
CASES += [(name, "awkward as if large") for name in SIZE_DEPENDENT]


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir):
    """Yield a future of (Spark rows, DuckDB rows) per selected case. Cases run concurrently because the jobs are tiny and mostly idle."""
    low_limit_session = spark.newSession()
    for name, value in TINY_LIMITS.items():
        low_limit_session.conf.set(name, value)
    query_args = {
        "sample": (spark, sample_dir("sf0.001")),
        "awkward": (spark, awkward_dir),
        "awkward as if large": (low_limit_session, awkward_dir),
    }

    def run_case(name, inputs):
        session, data_dir = query_args[inputs]
        return collect_rows(QUERIES[name](session, data_dir)), query_duckdb(
            data_dir, get_reference_sql(QUERIES[name])
        )

    selected_cases = [
        tuple(item.callspec.params.values())
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(run_case, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "inputs"), CASES)
def test_query_matches_reference_sql(results, name, inputs):
    assert_same_rows(*results[name, inputs].result())
