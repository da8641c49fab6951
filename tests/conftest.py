import os

import pytest

from ridgemill.session import build_session
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("ridgemill tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.make_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def long_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("long"), **awkward.make_long_text_tables()
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
