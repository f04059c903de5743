import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ.get("TEST_DATA_DIR")


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]").appName("cdcflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getConf().get("spark.checkpoint.dir", None)):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="cdcflow-test-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    if not DATA_DIR:
        pytest.skip("TEST_DATA_DIR is not set")
    return DATA_DIR


@pytest.fixture()
def scratch(spark):
    from cdcflow.session import work_path
    return work_path(spark, "test")
