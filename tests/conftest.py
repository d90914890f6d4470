import os
from pathlib import Path

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import create_df, write_tables
from tillstream.operators import scan
from tillstream.schemas import MESSAGES
from tillstream.session import build_session
from tillstream.sources.topics import FolderTopic
from tillstream.storage import Folder
from tillstream.streaming.config import JobConfig


@pytest.fixture(scope="session")
def console_file(tmp_path_factory) -> Path:
    """Return the path of the file that captures executor stdout."""
    return tmp_path_factory.getbasetemp() / "console"


@pytest.fixture
def console(console_file, spark):
    """Yield a function that returns the executor stdout lines printed in this test since its last call."""
    with console_file.open(encoding="utf-8") as captured_stdout:
        captured_stdout.seek(0, os.SEEK_END)
        yield lambda: captured_stdout.read().splitlines()


@pytest.fixture(scope="session")
def spark(console_file):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Use a half-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    with console_file.open("a") as capture_file, os.fdopen(
        os.dup(1), "w"
    ) as original_stdout:
        os.dup2(capture_file.fileno(), 1)
        session = build_session("local[*]", spark_conf)
        os.dup2(original_stdout.fileno(), 1)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the stored tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the stored tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def stored_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["stored_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the stored, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def config(folder) -> JobConfig:
    """Return the config for a job that reads raw messages from an initially empty ``FolderTopic``."""
    return JobConfig(
        FolderTopic(folder / "topic"),
        folder / "output",
        folder / "checkpoint",
        trigger_ms=0,
    )


@pytest.fixture
def send(spark, config):
    """Return a function that appends messages to the configured topic as a single batch."""
    return lambda *messages: config.topic.append(create_df(spark, messages, MESSAGES))


@pytest.fixture
def tiny_slices(monkeypatch):
    """Lower the minimum slice size so that small inputs exercise the slicing used for large groups."""
    monkeypatch.setattr(scan, "MIN_SLICE_ROWS", 2)
