"""Storage for intermediate results that must survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from jsoncells.sources import filesystem

_SETTINGS_LOCK = threading.RLock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="jsoncells-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory and truncate the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like ``checkpoint``, but as Parquet for compression and column pruning."""
    path = Workspace(rows.sparkSession).path("rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session config defaults without overriding values that the user has set."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    with ExitStack() as stack:
        for key, value in settings.items():
            previous_value = spark.conf.get(key, None)
            if previous_value == value:
                continue
            spark.conf.set(key, value)
            if previous_value is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    # Let AQE coalesce the cached partitions; otherwise a small job writes many tiny files.
    with session_defaults(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


class Workspace:
    """A unique subdirectory of the checkpoint directory for one run's tables and files.

    This is the only place where the library moves or deletes files.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = filesystem.qualify_path(
            spark, f"{get_checkpoint_dir(spark)}/jsoncells-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Return the workspace path for the named table or directory."""
        return f"{self.root}/{name}"

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory within the workspace."""
        fs, hadoop_path = self._own(name)
        if not fs.rename(hadoop_path, self._own(new_name)[1]):
            raise OSError(f"cannot move {self.path(name)} to {self.path(new_name)}")

    def discard(self, names: Iterable[str]) -> None:
        """Delete the named files from the workspace."""
        for name in names:
            fs, hadoop_path = self._own(name)
            if not fs.delete(hadoop_path, False):
                raise OSError(f"cannot remove {self.path(name)}")

    def _own(self, name: str):
        fs, hadoop_path = filesystem.resolve_path(self.spark, self.path(name))
        if not hadoop_path.toString().startswith(f"{self.root}/"):
            raise ValueError(f"{name} lies outside the workspace")
        return fs, hadoop_path
