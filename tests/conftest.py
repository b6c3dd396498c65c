import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from barflow.session import build_session

    s = build_session("local[8]", app="barflow-tests", conf={"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    # Tests name their own checkpoint folder only when the session has none.
    if not s.sparkContext.getCheckpointDir():
        named = s.sparkContext.getConf().get("spark.checkpoint.dir", None)
        s.sparkContext.setCheckpointDir(named or tempfile.mkdtemp(prefix="barflow-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="barflow-test-")
