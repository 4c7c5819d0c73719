import os
from pathlib import Path

import pytest

from keycadence.session import build_session
from keycadence.sources.outputs import report_folders
from keycadence.sources.store import Store
from keycadence.sources.tables import Tables
from tests.awkward import make_overflow_tables, make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.keycadence.shards": "4",
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical(spark, data_dir) -> Tables:
    return Tables(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="session")
def large(spark, data_dir) -> Tables:
    return Tables(spark, str(data_dir / "sf0.1"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Tables:
    return Tables(
        spark,
        write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()),
    )


@pytest.fixture(scope="session")
def absurd(spark, tmp_path_factory) -> Tables:
    return Tables(
        spark, write_tables(tmp_path_factory.mktemp("absurd"), **make_overflow_tables())
    )


@pytest.fixture(scope="session")
def blank(spark, tmp_path_factory) -> Tables:
    return Tables(spark, write_tables(tmp_path_factory.mktemp("blank")))


@pytest.fixture
def store(spark, blank, tmp_path) -> Store:
    """Return an empty store."""
    path = str(tmp_path / "store")
    return Store(spark, path).clone_from(
        blank.path("lessons_raw"), blank.path("keystats_raw")
    )


@pytest.fixture
def folders(spark, tmp_path):
    return report_folders(spark, str(tmp_path / "reports"))
