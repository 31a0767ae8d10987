"""Shared fixtures and concurrent execution of tests marked `side_by_side`.

Small Spark jobs are dominated by scheduling overhead, so running tests serially leaves cores idle.
"""

import inspect
import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cartilha.session import build_session
from tests.tables import make_edge_case_tables, write_tables

# On a few hundred rows, the JVM's optimising compiler costs more than it saves.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

OUTCOME_KEY = pytest.StashKey[Future]()


class TableFolders(dict):
    """Map dataset names to directories. Other keys resolve to sample data scales, if available."""

    def __missing__(self, scale: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
        return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def application(tmp_path_factory) -> SparkSession:
    session = build_session(
        "cartilha tests",
        {
            "spark.master": "local[*]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "2",
            # DST starts here during the collection period, exposing any time zone dependence.
            "spark.sql.session.timeZone": "Australia/Sydney",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spark(application) -> SparkSession:
    """Return an isolated session whose config the test can safely change."""
    return application.newSession()


@pytest.fixture
def lake_dir(tmp_path) -> str:
    return str(tmp_path / "lake")


@pytest.fixture(scope="session")
def raw_dir_with(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new raw directory, with the rest empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("raw"), tables)


@pytest.fixture(scope="session")
def odd_dir(raw_dir_with) -> str:
    return raw_dir_with(**make_edge_case_tables())


@pytest.fixture(scope="session")
def raw_dirs(raw_dir_with, odd_dir) -> dict[str, str]:
    """Return raw directories by sample scale, plus the `odd` (edge case) and `empty` datasets."""
    return TableFolders(odd=odd_dir, empty=raw_dir_with())


@pytest.fixture(scope="module", autouse=True)
def run_side_by_side(request, tmp_path_factory) -> None:
    """Run a module's `side_by_side` tests in a thread pool, except those that use `monkeypatch`.

    Apart from `spark`, `tmp_path` and `lake_dir`, their fixtures must be module- or session-scoped.
    """

    def resolve_arguments(test: pytest.Function) -> list:
        test_dir = tmp_path_factory.mktemp("test")
        test_args = {"tmp_path": test_dir, "lake_dir": str(test_dir / "lake")}
        test_args["spark"] = request.getfixturevalue("application").newSession()
        test_args |= test.callspec.params if hasattr(test, "callspec") else {}
        param_names = inspect.signature(test.function).parameters
        return [
            test_args[name] if name in test_args else request.getfixturevalue(name)
            for name in param_names
        ]

    with ThreadPoolExecutor(min(8, os.cpu_count())) as pool:
        for test in request.session.items:
            is_marked = test.module is request.module and test.get_closest_marker(
                "side_by_side"
            )
            if is_marked and "monkeypatch" not in test.fixturenames:
                test.stash[OUTCOME_KEY] = pool.submit(
                    test.function, *resolve_arguments(test)
                )


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Report the outcome of a test that already ran in the thread pool instead of rerunning it."""
    if OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True
