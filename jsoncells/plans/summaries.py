"""Jobs that persist sketches and Bloom filters so later queries can avoid rescanning the data."""

from pyspark.sql import DataFrame, SparkSession

from jsoncells.operators import sketches
from jsoncells.operators.keys import LINE_KEY_EXPR
from jsoncells.sources.snapshots import Snapshots
from jsoncells.sources.tables import open_cell_table


def add_daily_authors(lines_df: DataFrame, sketches_path: str) -> DataFrame:
    """Merge incoming lines into the stored daily author sketches and return all sketches.

    This is idempotent: adding the same lines again has no effect.
    """
    snapshots = Snapshots(lines_df.sparkSession, sketches_path)
    sketches_df = sketches.build_daily_author_sketches(lines_df)
    if snapshots.number() is not None:
        sketches_df = sketches.merge_daily_sketches(
            sketches_df.unionByName(snapshots.read())
        )
    return snapshots.publish(sketches_df)


def store_bloom_filter(
    spark: SparkSession, table: str, family: str, qualifier: str, filter_path: str
) -> None:
    """Store a Bloom filter (about four bytes per key) of the row keys that have the given column."""
    column_df = open_cell_table(spark, table).column(family, qualifier)
    Snapshots(spark, filter_path).publish(sketches.build_bloom_filter(column_df))


def probe_stored_bloom_filter(lines_df: DataFrame, filter_path: str) -> DataFrame:
    """Return ``row_key, maybe_stored`` for each distinct line, using only the stored Bloom filter."""
    bloom_filter_df = Snapshots(lines_df.sparkSession, filter_path).read()
    return sketches.probe_bloom_filter(
        lines_df.selectExpr(LINE_KEY_EXPR), bloom_filter_df
    )
