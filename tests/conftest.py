import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from sparkwright.session import build_session

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[*]", app_name="sparkwright-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g", "spark.checkpoint.dir": work})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def lines(spark):
    """Build a landing-table frame from ``[(line, file_name?)...]`` with ids in order."""

    def make(texts, file_name="f/a.txt"):
        rows = [(i + 1, file_name, i + 1, t) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")

    return make
