import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("weighline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(spark):
    """A fresh folder below the shared checkpoint folder for one test."""
    from weighline.session import fresh_dir

    return fresh_dir(spark, "test")


@pytest.fixture(scope="session")
def odd(spark, data_dir):
    """Readings and export records of the small tables with nulls and repeated rows."""
    from weighline.sources.tables import carcass_exports, weighings

    folder = os.path.join(data_dir, "odd")
    return weighings(spark, folder), carcass_exports(spark, folder)
