"""Check that every query with a fully specified result exactly matches its reference SQL."""

import inspect
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import SETTINGS_BY_DATASET, assert_matches_sql, settings

PACKAGES = ("sources", "ingest", "marts", "quality", "reports", "models", "plans")

# Queries whose results are not fully specified or depend on a sequence of loads. Each is tested separately.
QUERIES_WITHOUT_SQL = {
    *("load_employment", "load_bureau", "load_installments"),
    "merge_marts",
    *("sample_fraction", "sample_by_borrower", "due_vs_paid_sample"),
    *("approx_sample_rates", "approx_income_cutpoints", "approx_lateness_percentiles"),
    *("approx_distinct_loans", "approx_heavy_keys"),
    *(
        "default_logistic_fit",
        "default_scores",
        "default_score_deciles",
        "borrower_segments",
    ),
}


def discover_queries() -> dict[str, tuple[Callable, str | None]]:
    """Map each public ``queries`` function's name to the function and its ``sql`` constant, if any."""
    queries_by_name = {}
    for package in PACKAGES:
        queries_module, sql_module = (
            import_module(f"loanloom.{package}.{name}") for name in ("queries", "sql")
        )
        for name, query in inspect.getmembers(queries_module, inspect.isfunction):
            if query.__module__ == queries_module.__name__ and not name.startswith("_"):
                queries_by_name[name] = query, getattr(sql_module, name.upper(), None)
    return queries_by_name


QUERIES = discover_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dirs) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare_with_sql(data_set: str, name: str) -> None:
        (query, sql), session = QUERIES[name], spark.newSession()
        assert sql, "A query needs either SQL or a test of its own."
        with settings(session, SETTINGS_BY_DATASET[data_set]):
            assert_matches_sql(
                query(session, data_dirs[data_set]), sql, data_dirs[data_set]
            )

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            test.name: pool.submit(compare_with_sql, **test.callspec.params)
            for test in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
@pytest.mark.parametrize("data_set", SETTINGS_BY_DATASET)
def test_query_matches_sql(request, comparisons, data_set, name):
    comparisons[request.node.name].result()
