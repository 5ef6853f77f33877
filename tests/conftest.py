import os

import pytest

from stationcast import Store, build_session
from stationcast.models.learners import Persistence
from stationcast.models.registry import ModelCard, SavedModel


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional UTC offset with daylight saving time exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return get_sample_folder("sf0.01")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def served(spark):
    """Return a persistence model that predicts the count in each request, making results easy to verify."""
    return SavedModel(
        Persistence().fit(spark.range(0), (), 0), ModelCard("run-1", "naive")
    )
