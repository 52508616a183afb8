import os
from pathlib import Path

import pytest

from tests import rough_data
from tests.support import write_dataset
from wickline.session import build_session
from wickline.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    # Use a zone with a half-hour offset and DST to catch results that depend on the time zone.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        # Tests run many tiny plans, which are fastest with the JVM's C1 compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "3g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def datasets(data_root, tmp_path_factory):
    """Return the directories of the typical, edge-case and empty datasets, keyed by name."""
    return {
        "typical": str(data_root / "sf0.001"),
        "rough": write_dataset(tmp_path_factory.mktemp("rough"), **rough_data.tables()),
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
