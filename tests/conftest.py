import os

import pytest

from stepfree.session import local_session
from tests.support import awkward
from tests.support.tables import write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = local_session(settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, small_data_dir, tmp_path_factory) -> str:
    return awkward.build_data_dir(tmp_path_factory.mktemp("awkward"), small_data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["data_dir", "awkward_dir", "empty_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the regular, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
