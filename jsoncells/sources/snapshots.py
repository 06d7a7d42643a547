"""Full-refresh outputs stored as immutable snapshots, so that no run overwrites or deletes data."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from jsoncells.sources import filesystem

_SNAPSHOT_NAME_PATTERN = re.compile(r"-?[0-9]+_\w+")


class Snapshots:
    """A directory of numbered Parquet snapshots, where the highest-numbered complete one is current.

    Readers never see a partially written snapshot, and an interrupted run needs no cleanup before the next.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def publish(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Write ``df`` as snapshot ``number`` (by default the next number) and read it back."""
        if number is None:
            number = (self.number() or 0) + 1
        snapshot_dir = f"{self.path}/{number}_{uuid.uuid4().hex}"
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(snapshot_dir)
        return self.spark.read.schema(df.schema).parquet(snapshot_dir)

    def number(self) -> int | None:
        """Return the current snapshot's number, or ``None`` if no snapshot is complete."""
        name = self._newest()
        return None if name is None else _parse_snapshot_number(name)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        name = self._newest()
        if name is None:
            raise FileNotFoundError(f"no complete snapshot in {self.path}")
        return self.spark.read.parquet(f"{self.path}/{name}")

    def _newest(self) -> str | None:
        names = filter(
            _SNAPSHOT_NAME_PATTERN.fullmatch,
            filesystem.list_names(self.spark, self.path),
        )
        for name in sorted(names, key=_parse_snapshot_number, reverse=True):
            if filesystem.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                return name
        return None


def _parse_snapshot_number(name: str) -> int:
    return int(name.partition("_")[0])
