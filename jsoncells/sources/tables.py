"""Merge-on-read keyed tables stored as plain Parquet directories.

Writes are append-only, and reads select the latest row per key. An interrupted job can therefore
be rerun safely, and a write reads at most the footers of existing files.
Each table supports one writer at a time.
"""

import json
import math
import time
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jsoncells.operators import versions
from jsoncells.sources import filesystem

CELL_SCHEMA = (
    "row_key binary, family string, qualifier string, value string, version bigint"
)
CATALOG_PREFIX = "table:"
# Flattening expands a bucket's records to several times this size, and one task must still sort them in memory.
BUCKET_BYTES = 32 * 2**20
_CELL_OVERHEAD_BYTES = 64


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows to be empty."""
    fields = StructType.fromDDL(schema)
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in fields
    ]
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file scan with few splits across all cores before parsing. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate the buckets needed to store one cell per ``value``, with at least one per shuffle partition or core."""
    spark = df.sparkSession
    total_bytes = (
        df.selectExpr(
            f"sum(coalesce(octet_length(value), 0) + {_CELL_OVERHEAD_BYTES}L)"
        ).first()[0]
        or 0
    )
    min_buckets = int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    return max(min_buckets, math.ceil(total_bytes / BUCKET_BYTES))


class KeyedTable:
    """A table whose current row for each ``key`` is the one with the highest ``order`` values.

    If that row fails the ``present`` condition, it is a tombstone that marks the key as deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        order: Sequence[str] = ("version",),
        present: str = "true",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self.order = order
        self.present = present

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return filesystem.exists(self.spark, self.path)

    def writes(self, missing_ok: bool = False) -> DataFrame:
        """Read all stored rows, including superseded ones. A missing table is an error unless ``missing_ok`` is set."""
        if missing_ok and not self.exists():
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def resolve(self, writes: DataFrame) -> DataFrame:
        """Return the latest row per key in ``writes``, excluding deleted keys."""
        return versions.get_latest_by_key(writes, self.key, self.order).where(
            self.present
        )

    def current(self) -> DataFrame:
        """Return the current row per key, or an empty DataFrame before the first write."""
        return self.resolve(self.writes(missing_ok=True))

    def append(self, rows: DataFrame) -> None:
        """Append rows that already include the ``order`` columns."""
        _appending(self._conformed(rows)).parquet(self.path)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert rows with unique keys at one version, by default higher than any stored version."""
        version = next_version(self) if version is None else version
        self.append(rows.withColumn("version", F.expr(f"{version:d}L")))

    def compact(self) -> list[str]:
        """Rewrite the current rows into new files and return the names of the files they supersede.

        The new rows are copies of stored ones, so readers see the same table before, during and
        after compaction. The table's owner may then delete the superseded files in any order;
        tombstones are retained to keep that safe.
        """
        superseded_files = filesystem.list_names(self.spark, self.path)
        latest_rows = versions.get_latest_by_key(self.writes(), self.key, self.order)
        self.append(latest_rows.sortWithinPartitions(*self._clustering()))
        return superseded_files

    def _clustering(self) -> Sequence[str]:
        return self.key

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.to(StructType.fromDDL(self.schema))


class CellTable(KeyedTable):
    """A sparse table of text cells, each addressed by row key, family and qualifier."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, CELL_SCHEMA, versions.CELL_KEY, present="value IS NOT NULL"
        )

    def column(self, family: str, qualifier: str) -> DataFrame:
        """Return all writes to one column. The table must exist."""
        return versions.get_column_writes(self.writes(), family, qualifier)

    def scan(self, family: str, qualifier: str) -> DataFrame:
        """Return the current cells of one column. The table must exist."""
        return versions.scan_column(self.writes(), family, qualifier)

    def lay_out(self, rows: DataFrame) -> DataFrame:
        """Partition rows to match the table's layout, so that writing them needs no further shuffle."""
        return rows

    def _clustering(self) -> Sequence[str]:
        # Cluster cells by column so that a scan can use Parquet statistics to skip the other columns.
        return ("family", "qualifier", "row_key")


class BucketedCellTable(CellTable):
    """A cell table in the session catalog, bucketed by row key into a fixed number of buckets.

    All versions of a row are in the same bucket. Scanning the table therefore needs no shuffle, and
    neither does flattening or routing it into tables with the same number of buckets.
    """

    def __init__(self, spark: SparkSession, name: str):
        spark.catalog.refreshTable(name)
        metadata = json.loads(
            spark.sql(
                "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
            ).first()[0]
        )
        if metadata.get("bucket_columns") != ["row_key"]:
            raise ValueError(f"{name} is not bucketed by row_key")
        super().__init__(spark, metadata["location"])
        self.name = name
        self.buckets = metadata["num_buckets"]

    @classmethod
    def create(
        cls, spark: SparkSession, name: str, buckets: int, path: str | None = None
    ) -> "BucketedCellTable":
        """Create an empty catalog table, either in the warehouse or at a new ``path``.

        One task sorts a whole bucket on every read; use ``estimate_bucket_count`` to avoid spilling to disk.
        """
        if path and filesystem.exists(spark, path):
            raise FileExistsError(path)
        writer = (
            create_empty_df(spark, CELL_SCHEMA)
            .write.bucketBy(buckets, "row_key")
            .option("compression", "zstd")
        )
        (writer.option("path", path) if path else writer).saveAsTable(
            name, format="parquet"
        )
        return cls(spark, name)

    def writes(self, missing_ok: bool = False) -> DataFrame:
        return self.spark.table(self.name)

    def lay_out(self, rows: DataFrame) -> DataFrame:
        # Write one file per bucket. Spark skips the shuffle if the rows are already partitioned this way.
        return rows.repartition(self.buckets, "row_key")

    def append(self, rows: DataFrame) -> None:
        _appending(self.lay_out(self._conformed(rows))).insertInto(self.name)


def open_cell_table(spark: SparkSession, location: str) -> CellTable:
    """Open the cell table at a path or, for ``table:NAME``, the bucketed catalog table of that name."""
    if location.startswith(CATALOG_PREFIX):
        return BucketedCellTable(spark, location.removeprefix(CATALOG_PREFIX))
    return CellTable(spark, location)


class RoutedTables(KeyedTable):
    """A set of cell tables under one directory, populated by a single write partitioned by route.

    Each table is a ``route=NAME.cells`` partition. The suffix prevents Spark from treating a name as null.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"route string, {CELL_SCHEMA}"
        super().__init__(
            spark,
            path,
            schema,
            ("route", *versions.CELL_KEY),
            present="value IS NOT NULL",
        )

    def writes(self, missing_ok: bool = False) -> DataFrame:
        route_expr = "left(route, length(route) - length('.cells')) AS route"
        return (
            super()
            .writes(missing_ok)
            .selectExpr(route_expr, *versions.CELL_KEY, "value", "version")
        )

    def append(self, rows: DataFrame) -> None:
        suffixed_rows = rows.withColumn("route", F.expr("concat(route, '.cells')"))
        _appending(self._conformed(suffixed_rows)).partitionBy("route").parquet(
            self.path
        )

    def compact(self) -> list[str]:
        return [
            f"{partition_dir}/{name}"
            for partition_dir in filesystem.list_names(self.spark, self.path)
            for name in CellTable(self.spark, f"{self.path}/{partition_dir}").compact()
        ]


def next_version(*tables: KeyedTable) -> int:
    """Return the current time in microseconds, or the tables' highest version plus one if that is greater."""
    now_micros = time.time_ns() // 1000
    version_dfs = [
        table.writes().selectExpr("version") for table in tables if table.exists()
    ]
    if not version_dfs:
        return now_micros
    # With predicate pushdown this reads only Parquet footers, unless clock skew produced a future version.
    latest_row = (
        reduce(DataFrame.union, version_dfs)
        .where(f"version >= {now_micros}")
        .orderBy(F.desc("version"))
        .first()
    )
    if latest_row and latest_row.version == 2**63 - 1:
        raise OverflowError("a stored version leaves no room for a newer one")
    return latest_row.version + 1 if latest_row else now_micros


def _appending(rows: DataFrame) -> DataFrameWriter:
    # With the default attempt ID, a write would also commit the uncommitted files left by a killed job.
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
    )
