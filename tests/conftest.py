"""Shared fixtures for the Spark session and source data directories."""

import os
from pathlib import Path

import pytest

from orderlens.operators.joins import BROADCAST_LIMIT_SETTING
from orderlens.session import build_session
from orderlens.sources.folders import Folder
from tests.shops import make_messy_tables, make_clean_tables
from tests.support import temporary_settings, write_source_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "3",
        # Use a time zone with DST to expose timestamp arithmetic that depends on the zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "1500m",
        "spark.ui.showConsoleProgress": "false",
    }
    # Use four cores and allow one retry per task, to mimic a cluster.
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def tidy_dir(spark, tmp_path_factory) -> str:
    return write_source_tables(tmp_path_factory.mktemp("tidy"), **make_clean_tables())


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    return write_source_tables(tmp_path_factory.mktemp("messy"), **make_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_source_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request) -> str:
    """Return the data directory selected by an indirect parameter, such as 'messy'."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins to simulate tables at production scale."""
    settings = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a function that makes a table's nth upcoming commit fail after writing its files."""
    original_rename = Folder.rename

    def inject_failure(name: str, nth: int = 1) -> None:
        attempts = []

        def failing_rename(folder, *args):
            if folder.path.endswith(name):
                attempts.append(args)
                if len(attempts) == nth:
                    raise OSError("stopped before the commit")
            original_rename(folder, *args)

        monkeypatch.setattr(Folder, "rename", failing_rename)

    return inject_failure
