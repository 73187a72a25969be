import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from segue.plans import limits
from segue.session import build_session
from tests import made_up
from tests.brute_force import BruteForce


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[8]",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dirs():
    """Return the sample data directories, keyed by scale factor."""
    return {
        scale: f"{os.environ['TEST_DATA_DIR']}/sf{scale}" for scale in ("0.001", "0.01")
    }


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a small dataset of edge-case rows and return its directory."""
    return made_up.write_data_folder(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def expected(odd_dir):
    return BruteForce(odd_dir)


@pytest.fixture
def set_limits(spark):
    """Lower size limits for one test, so that small inputs exercise the large-data query plans."""
    overridden_keys = []

    def apply_overrides(**overrides):
        for name, value in overrides.items():
            overridden_keys.append(getattr(limits, name.upper()).setting)
            spark.conf.set(overridden_keys[-1], value)

    yield apply_overrides
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def as_if_large(spark):
    """Return a session with broadcast joins disabled and low hot-key and catalog block limits."""
    session = spark.newSession()
    session.conf.set(limits.BROADCAST_BYTES.setting, 0)
    session.conf.set(limits.GROUP_ROWS.setting, 40)
    session.conf.set(limits.BLOCK_BYTES.setting, 16_000)
    return session


@pytest.fixture(scope="session")
def running_cases():
    pool = ThreadPoolExecutor(5)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def together(request, running_cases):
    """Run a function concurrently for each selected case of a parametrized test.

    The first case submits all of them to the thread pool. Spark jobs on tiny inputs spend most of
    their time waiting, so running the cases concurrently is much faster.
    """
    pool, futures = running_cases

    def run(test_fn):
        if request.node not in futures:
            for item in request.session.items:
                if item.function is request.function:
                    futures[item] = pool.submit(test_fn, **item.callspec.params)
        futures[request.node].result()

    return run
