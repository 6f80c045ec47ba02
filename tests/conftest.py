import os

import pytest

from tests.awkward_shop import write_edge_case_dataset, write_empty_dataset
from tests.builders import FakeTopic
from tillstream.session import build_session
from tillstream.sources.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A large UTC offset and a 30-minute DST shift expose any dependence on the session time zone.
    spark_conf = {
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # On a local filesystem, the default manager spawns several shell processes per rename.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing."
            "FileSystemBasedCheckpointFileManager"
        ),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def workspace(spark):
    return Workspace.scratch(spark)


@pytest.fixture
def feed(spark, tmp_path):
    return FakeTopic(spark, tmp_path)


@pytest.fixture(scope="session")
def sample_shop(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward_shop")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_shop")
    write_empty_dataset(data_dir)
    return str(data_dir)
