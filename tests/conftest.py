import os
import sys
from pathlib import Path

import pytest

from indicator_mart.mart.store import Mart
from indicator_mart.operators import skew
from indicator_mart.session import start_session
from indicator_mart.sources.tables import TableFolder
from indicator_mart.storage import make_unique_name
from tests.builders import make_star_schema_rows, write_tables
from tests.odd_tables import make_edge_case_tables

ON_LINUX = sys.platform == "linux"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Hadoop spawns a process for each local file it writes; vfork reduces that overhead.
            "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=vfork"
            * ON_LINUX,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def star_of(spark, tmp_path_factory):
    """Return a factory that builds a star schema from (month, group, service, indicator, value) rows."""

    def build_star_schema(records) -> TableFolder:
        return TableFolder(
            spark,
            write_tables(
                tmp_path_factory.mktemp("star"), make_star_schema_rows(records)
            ),
        )

    return build_star_schema


@pytest.fixture
def mart(spark, tmp_path) -> Mart:
    return Mart.open(spark, make_unique_name("test"), str(tmp_path / "mart"))


@pytest.fixture
def large_cluster(spark, monkeypatch):
    """Simulate large inputs by disabling size-based broadcasts and lowering the hot key threshold."""
    monkeypatch.setattr(skew, "MIN_ROWS_TO_SPLIT", 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
