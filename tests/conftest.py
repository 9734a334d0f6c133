import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shoptrail.operators import skew
from shoptrail.session import build_session
from shoptrail.sinks import layout
from tests.odd_shop import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "shoptrail tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tables are tiny, so full JIT optimization costs more time than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
                f"-XX:+UseTransparentHugePages -Dderby.system.home={tmp_dir}"
            ),
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.shuffle.partitions": "8",
            # Results must be in UTC even when the session is not.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the sample datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    """Return a folder of small input tables containing edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd-shop"), **odd_tables())


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the large-table code paths: disable broadcasts, prune lookups and lower the hot-key threshold."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "MIN_SHARD_ROWS", 5)
    monkeypatch.setattr(layout, "UNPRUNED_BYTES", -1)


@pytest.fixture(scope="module", autouse=True)
def started_tests(request, tmp_path_factory):
    """Run a module's ``side_by_side`` tests concurrently, since single-threaded planning dominates on tiny tables.

    These tests may use parameters, ``tmp_path``, and fixtures with module scope or wider.
    """

    def resolve_argument(item, name: str):
        parameters = item.callspec.params if hasattr(item, "callspec") else {}
        if name in parameters:
            return parameters[name]
        return (
            tmp_path_factory.mktemp("test")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    pool = ThreadPoolExecutor(5)
    yield {
        item: pool.submit(
            item.obj,
            *(
                resolve_argument(item, name)
                for name in inspect.signature(item.obj).parameters
            ),
        )
        for item in request.session.items
        if item.module is request.module and item.get_closest_marker("side_by_side")
    }
    pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Wait for a test already submitted to the thread pool instead of running it again."""
    if future := pyfuncitem.funcargs["started_tests"].get(pyfuncitem):
        future.result()
        return True
    return None
