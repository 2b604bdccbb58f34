"""Run slow test cases concurrently, since small inputs leave most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.support.sessions import SKEW_PLAN_SETTINGS, create_isolated_session

THREADS = 5

# Fixtures that can be passed to a test running on a worker thread.
_DATA_DIR_FIXTURES = {
    "small_dir",
    "sample_dir",
    "large_dir",
    "awkward_dir",
    "empty_dir",
}
_CONCURRENT_FIXTURES = {"spark", "tmp_path", "hot_plans", *_DATA_DIR_FIXTURES}

_FUTURES_KEY = pytest.StashKey[dict[str, Future]]()


class QueryOutcome(NamedTuple):
    """A query's ``result`` DataFrame and collected ``rows`` for the tables in ``data_dir``."""

    result: DataFrame
    rows: pa.Table
    data_dir: str


def parametrize_queries(
    *names: str, on=("sample", "awkward", "empty")
) -> pytest.MarkDecorator:
    """Parametrize a test to receive the ``outcome`` of each named query on each dataset."""
    return pytest.mark.parametrize(
        ("tables", "name"), [(dataset, name) for dataset in on for name in names]
    )


def submit_test_runs(request, run_case: Callable) -> Iterator[dict[str, Future]]:
    """Submit ``run_case`` with the parameters of each test in the module that uses the calling fixture.

    Yields the futures keyed by test name.
    """
    pool = ThreadPoolExecutor(THREADS)
    yield {
        item.name: pool.submit(run_case, **item.callspec.params)
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    }
    pool.shutdown(cancel_futures=True)


def get_concurrent_outcome(test: pytest.Function) -> Future | None:
    """Return the future for a test marked ``side_by_side``, or None if it should run serially.

    The first call for an eligible test runs all eligible tests, each in an isolated Spark session.
    Marked tests that need unsupported fixtures, for example to patch a module, still run serially.
    """
    if not _can_run_concurrently(test):
        return None
    stash = test.session.stash
    if _FUTURES_KEY not in stash:
        with ThreadPoolExecutor(THREADS) as pool:
            stash[_FUTURES_KEY] = {
                item.nodeid: pool.submit(
                    item.obj, **_resolve_test_arguments(item, test._request)
                )
                for item in filter(_can_run_concurrently, test.session.items)
            }
    return stash[_FUTURES_KEY][test.nodeid]


def _get_test_params(test: pytest.Function) -> dict:
    return test.callspec.params if hasattr(test, "callspec") else {}


def _can_run_concurrently(test: pytest.Function) -> bool:
    fixtures = signature(test.obj).parameters.keys() - _get_test_params(test).keys()
    return (
        bool(test.get_closest_marker("side_by_side"))
        and {"spark"} <= fixtures <= _CONCURRENT_FIXTURES
    )


def _resolve_test_arguments(
    test: pytest.Function, request: pytest.FixtureRequest
) -> dict:
    parameters, arguments = signature(test.obj).parameters, dict(_get_test_params(test))
    use_skew_plans = "hot_plans" in parameters or arguments.get("both_plans") == "hot"
    arguments |= {
        name: request.getfixturevalue(name)
        for name in _DATA_DIR_FIXTURES & parameters.keys()
    }
    arguments["spark"] = create_isolated_session(
        request.getfixturevalue("spark"), SKEW_PLAN_SETTINGS if use_skew_plans else {}
    )
    arguments["tmp_path"] = request.getfixturevalue("tmp_path_factory").mktemp("side")
    return {name: arguments.get(name) for name in parameters}
