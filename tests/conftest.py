import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from patronage import build_session
from tests.builders import edge_case_tables, trainable_tables, write_parquet

settings.register_profile(
    "spark", deadline=None, max_examples=5, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session with a large UTC offset and daylight saving, to catch results that depend on the time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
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


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, table in edge_case_tables().items():
        write_parquet(data_dir, name, table)
    return str(data_dir)


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("learnable")
    for name, table in trainable_tables().items():
        write_parquet(data_dir, name, table)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a data directory where every table is empty except `tier_playbook` and `run_configs`."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name, table in edge_case_tables().items():
        write_parquet(
            data_dir,
            name,
            table if name in ("tier_playbook", "run_configs") else table.slice(0, 0),
        )
    return str(data_dir)
