import os

import pytest

from tallyworks.registry import all_queries
from tallyworks.session import build_session, overridden
from tests.support.awkward import make_edge_case_tables
from tests.support.head_start import (
    QueryOutcome,
    submit_test_runs,
    get_concurrent_outcome,
)
from tests.support.sessions import SKEW_PLAN_SETTINGS, create_isolated_session
from tests.support.tables import write_tables


def pytest_pyfunc_call(pyfuncitem):
    if (future := get_concurrent_outcome(pyfuncitem)) is None:
        return None
    future.result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Disable the C2 JIT compiler, which does not benefit thousands of tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "10000",
            # Results must not depend on the time zone, so test with one that observes DST.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def hot_plans(spark):
    with overridden(spark, SKEW_PLAN_SETTINGS):
        yield


@pytest.fixture(params=["ordinary", "hot"])
def both_plans(request):
    if request.param == "hot":
        request.getfixturevalue("hot_plans")


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize over the sample, edge-case (with skew plans enabled) and empty datasets."""
    if request.param == "awkward":
        request.getfixturevalue("hot_plans")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def running_queries(request, spark, sample_dir, large_dir, awkward_dir, empty_dir):
    data_dirs = {
        "sample": sample_dir,
        "large": large_dir,
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    queries = all_queries()

    def run_query(name: str, tables: str) -> QueryOutcome:
        session = create_isolated_session(
            spark, SKEW_PLAN_SETTINGS if tables == "awkward" else {}
        )
        result = queries[name](session, data_dirs[tables])
        return QueryOutcome(result, result.toArrow(), data_dirs[tables])

    yield from submit_test_runs(request, run_query)


@pytest.fixture
def outcome(request, running_queries, name, tables):
    return running_queries[request.node.name].result()
