from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from custlens.session import build_session
from custlens.sources.tables import read_lines
from tests import sample_data
from tests.support import lines_from_text


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "custlens-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # A time zone with DST exposes any conversion that shifts a timezone-naive timestamp.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Set Spark config options for one test. Teardown unsets them; prior values are not restored."""
    changed_keys = []

    def set_option(key: str, value: object) -> None:
        changed_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_option
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_partitions(configure: Callable[[str, object], None]) -> None:
    """Disable AQE coalescing so that small shuffles span multiple partitions, as large ones do."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return sample_data.write_data_dir(
        tmp_path_factory.mktemp("awkward"), sample_data.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return sample_data.write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def awkward_lines(spark: SparkSession, awkward_dir: str) -> DataFrame:
    return read_lines(spark, awkward_dir)


@pytest.fixture(scope="session")
def shop(spark: SparkSession) -> DataFrame:
    """Invoice lines for five customers: 14 valid, and 4 dropped by at least one cleaning recipe."""
    return lines_from_text(
        spark,
        """
        1001,A,mug,2,2011-01-10 09:00,5,1,UK
        1001,B,plate,1,2011-01-10 09:00,10,1,UK
        1001,D,lamp,1,2011-01-10 09:00,20,1,UK
        1002,A,mug,4,2011-01-31 23:30,5,2,DE
        1002,B,plate,2,2011-01-31 23:30,10,2,DE
        1002,D,lamp,1,2011-01-31 23:30,20,2,DE
        1003,A,mug,1,2011-02-01 00:10,5,2,DE
        1003,A,mug,1,2011-02-01 00:10,5,2,DE
        1004,B,plate,3,2011-02-14 12:00,10,3,UK
        1005,A,mug,2,2011-03-01 18:00,5,4,FR
        1005,B,plate,1,2011-03-01 18:00,10,4,FR
        1006,D,lamp,2,2011-03-05 08:00,20,1,UK
        1007,POST,postage,1,2011-03-15 15:00,15,5,DE
        1008,A,mug,5,2011-03-20 10:00,5,1,UK
        C1009,B,plate,-1,2011-03-02 10:00,10,3,UK
        1010,A,mug,1,2011-03-03 10:00,5,,UK
        1011,A,mug,0,2011-03-04 10:00,5,4,FR
        1012,B,,1,2011-03-06 10:00,10,5,DE
        """,
    )


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")
