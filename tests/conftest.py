import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from jsoncells.operators import joins
from tests.support import odd_data
from tests.support.data import Dataset, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Disable local checksum files, which take longer to write than the tiny data files themselves.
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config(
            "spark.hadoop.fs.AbstractFileSystem.file.impl",
            "org.apache.hadoop.fs.local.RawLocalFs",
        )
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # A zone with a DST transition in March exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """A small, handwritten dataset of edge cases."""
    return write_dataset(tmp_path_factory.mktemp("odd"), **odd_data.tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """A dataset whose tables have no rows."""
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample():
    """A generated dataset of a few thousand records."""
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(params=["odd", "empty", "sample"])
def data(request):
    """Parametrize a test over all datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force small inputs through the large-input code paths: many partitions, hot keys and no broadcasts."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
