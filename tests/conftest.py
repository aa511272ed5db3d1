import os

import pytest

from spokehouse.session import MAX_GROUP_ROWS_SETTING, build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Results must not depend on the time zone, so use one with DST and a large, fractional UTC offset.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def crowded_spark(spark):
    """Return a session with a low group size limit, so small inputs trigger skew handling."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["ordinary", "crowded"])
def either_spark(request, spark, crowded_spark):
    return spark if request.param == "ordinary" else crowded_spark


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_sample(samples):
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def sample(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def odd_rows(tmp_path_factory):
    return odd_tables.write(
        odd_tables.generate_tables(seed=7), tmp_path_factory.mktemp("odd")
    )
