import pytest

from tests.support import setting
from yearbook.operators.skew import GROUP_LIMIT_SETTING
from yearbook.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Use an unusual UTC offset to catch results that depend on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.liveUpdate.period": "0",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tiny_tasks(spark):
    """Treat groups of more than three rows as skewed and disable AQE partition coalescing."""
    with setting(spark, GROUP_LIMIT_SETTING, 3), setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", False
    ):
        yield


@pytest.fixture
def data(spark, tmp_path):
    """Create an empty data directory."""
    data_dir = tmp_path / "data"
    data_dir.mkdir()
    return data_dir


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
