import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

UTC = dt.timezone.utc
BILLING_DDL = "project struct<id:string>, sku struct<description:string>, usage_start_time timestamp, cost double"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("costlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def billing_frame(spark, rows):
    """Billing lines from (project_id, sku, 'yyyy-mm-dd hh:mm:ss', cost) tuples."""
    data = [((p,) if p is not None else None, (s,), ts(t), c) for p, s, t, c in rows]
    return spark.createDataFrame(data, BILLING_DDL)
