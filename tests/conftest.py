import os
from pathlib import Path

import pytest

from orderstrata.operators.skew import MIN_SLICE_ROWS_SETTING
from orderstrata.session import build_session, get_shared_folder
from orderstrata.sources import files
from tests.helpers import publish_or_crash, setting


@pytest.fixture(scope="session", autouse=True)
def crashable_writes():
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(files, "publish", publish_or_crash)
        yield


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Tests plan many small queries, which run fastest with the C1 JIT compiler and a large code cache.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        # Use a time zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    get_shared_folder(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tiny_slices(spark):
    """Lower the skew threshold to a few rows so that small tests exercise the hot-key code paths."""
    with setting(spark, MIN_SLICE_ROWS_SETTING, "3"):
        yield
