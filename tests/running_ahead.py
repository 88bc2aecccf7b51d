"""Pytest plugin that runs independent Spark tests concurrently.

On small tables, query planning dominates Spark's runtime. Tests that need only the session, the edge-case tables and
their own temporary directory are therefore ordered first and run in a thread pool; each still reports its own outcome.
Tests that patch code or capture output use other fixtures and run sequentially afterwards.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from cardsieve.storage.warehouse import Warehouse

_SUPPORTED_FIXTURES = {"spark", "awkward", "warehouse", "tmp_path"}
_MAX_CONCURRENT_TESTS = 5


def _get_parameters(test: pytest.Function) -> dict:
    return test.callspec.params if hasattr(test, "callspec") else {}


def _get_fixture_names(test: pytest.Function) -> set[str]:
    return inspect.signature(test.obj).parameters.keys() - _get_parameters(test).keys()


def _is_independent(test: pytest.Function) -> bool:
    uses_spark = not _get_fixture_names(test).isdisjoint({"spark", "warehouse"})
    return (
        uses_spark
        and _get_fixture_names(test) <= _SUPPORTED_FIXTURES
        and not hasattr(test.obj, "hypothesis")
    )


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    items.sort(key=lambda test: not _is_independent(test))
    for test in filter(_is_independent, items):
        test.fixturenames.append("started_tests")


@pytest.fixture(scope="session")
def started_tests(request, spark, awkward, tmp_path_factory):
    def submit_test(test: pytest.Function):
        tmp_dir = tmp_path_factory.mktemp("test")
        warehouse = Warehouse(spark, str(tmp_dir / "warehouse"))
        fixtures = {
            "spark": spark,
            "awkward": awkward,
            "warehouse": warehouse,
            "tmp_path": tmp_dir,
        }
        return pool.submit(
            test.obj,
            **{name: fixtures[name] for name in _get_fixture_names(test)},
            **_get_parameters(test)
        )

    pool = ThreadPoolExecutor(_MAX_CONCURRENT_TESTS)
    yield {
        test: submit_test(test)
        for test in filter(_is_independent, request.session.items)
    }
    pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    if not _is_independent(pyfuncitem):
        return None
    pyfuncitem.funcargs["started_tests"][pyfuncitem].result()
    return True
