import os
import tempfile

import pytest

from strata.session import build_session


def data_dir(scale: str) -> str:
    """Folder of one scale of the raw tables; the root comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app="strata-tests",
        master="local[4]",
        shuffle_partitions=4,
        conf={"spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    # Use the cluster's shared folder when one is configured; only an unset
    # one is replaced by a scratch folder for the test run.
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture()
def tmp_store(spark, tmp_path):
    from strata.sources.store import TableStore

    return TableStore(spark, str(tmp_path / "store"), namespace=f"x{abs(hash(str(tmp_path))) % 10**8}_")
