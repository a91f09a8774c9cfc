import os
import tempfile

import pytest

from pricewise.session import build_session

TABLE_NAMES = ["commodities", "markets", "accounts", "price_entries", "forecasts", "submissions", "vote_events",
               "admin_actions", "signups", "gov_prices", "wfp_prices"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="pricewise-test-ckpt-")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
