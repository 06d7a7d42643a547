"""Caching of parsed records across jobs."""

from contextlib import ExitStack

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from jsoncells.sources.tables import CellTable, open_cell_table
from jsoncells.workspace import cached


class SharedRecords:
    """Context manager that lets flatten and route jobs share a single scan and parse of a column.

    Spark rereads the column after this session writes to its table. Other sessions must not
    write to that table while the context is open.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._sources: dict[str, CellTable] = {}
        self._cache = ExitStack()

    def __enter__(self) -> "SharedRecords":
        return self

    def __exit__(self, *error) -> None:
        self._cache.close()

    def source(self, table: str) -> CellTable:
        """Return the table, opening it only once because opening a catalog table invalidates its cache."""
        if table not in self._sources:
            self._sources[table] = open_cell_table(self.spark, table)
        return self._sources[table]

    def keep(self, validated_df: DataFrame) -> None:
        """Cache ``validated_df`` in place of the previous DataFrame, unless its plan is already cached."""
        if validated_df.storageLevel == StorageLevel.NONE:
            self._cache.close()
            self._cache.enter_context(cached(validated_df))
