from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cabstand.session import build_session
from cabstand.sources import warehouse
from tests.awkward import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.checkpoint.dir": str(base_dir / "scratch"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Test runs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": (
            f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Duser.timezone=UTC -Dderby.system.home={base_dir}"
        ),
    }
    with build_session("cabstand tests", conf) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(
    test_data: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return the directories of the standard, edge-case and empty datasets."""
    tables = generate_edge_case_tables()
    return {
        "ordinary": str(test_data / "sf0.001"),
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), tables),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), dict.fromkeys(tables, [])
        ),
    }


@pytest.fixture(params=["ordinary", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest, data_dirs: dict[str, str]) -> str:
    return data_dirs[request.param]


@pytest.fixture
def dataset(spark: SparkSession) -> str:
    return warehouse.create_scratch_dataset(spark, "test")


@pytest.fixture
def landing(tmp_path: Path) -> str:
    (tmp_path / "landing").mkdir()
    return str(tmp_path / "landing")


@pytest.fixture
def lake(tmp_path: Path) -> str:
    return str(tmp_path / "lake")
