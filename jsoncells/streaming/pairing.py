"""Stream-stream join of the writes to the info and link tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jsoncells.operators.versions import get_column_writes
from jsoncells.sources import filesystem
from jsoncells.sources.snapshots import Snapshots
from jsoncells.sources.tables import KeyedTable
from jsoncells.streaming.runtime import start

_AUTHOR_WRITE_KEY = ["row_key", "info_version"]


def stream_pairs(
    info_df: DataFrame,
    link_df: DataFrame,
    column_family: str,
    table_path: str,
    checkpoint_location: str,
    trigger_interval: str | None = None,
    max_lag_micros: int = 60_000_000,
    busy_rows: Mapping[int, int] | None = None,
) -> StreamingQuery:
    """Join each author write to the link writes with the same row key that follow within ``max_lag_micros``.

    A stream-stream outer join would require a watermark. Instead, one state entry holds the distinct writes
    for a row key and time bucket. Its pairs and unmatched author writes are upserted whenever a micro-batch
    updates it, and ``read_paired_writes`` reconciles them. The skewed keys in ``busy_rows``, as returned by
    ``find_skewed_keys``, are salted across a grid of state entries. Salting determines the state layout, so
    the value from the first run is reused on restart.
    """
    grid_size_expr = _salt_grid_size_expr(
        info_df.sparkSession, checkpoint_location, busy_rows
    )
    bucket_width = 4 * max_lag_micros
    hashed_salt_expr = f"array(pmod(xxhash64(version), {grid_size_expr}))"
    all_salts_expr = f"sequence(0L, {grid_size_expr} - 1)"

    def bucket_and_salt(
        writes_df: DataFrame,
        column: str,
        buckets_expr: str,
        x_salts_expr: str,
        y_salts_expr: str,
    ) -> DataFrame:
        key_exprs = {"slot": buckets_expr, "across": x_salts_expr, "down": y_salts_expr}
        df = get_column_writes(writes_df, column_family, column).withColumn(
            column, F.struct("version", "value")
        )
        for key_col, array_expr in key_exprs.items():
            df = df.withColumn(key_col, F.explode(F.expr(array_expr)))
        return df.select("row_key", *key_exprs, column)

    link_buckets_expr = f"array_distinct(array(version div {bucket_width:d}, try_subtract(version, {max_lag_micros:d}) div {bucket_width:d}))"
    lag_predicate = f"link -> try_subtract(link.version, info_version) BETWEEN 0 AND {max_lag_micros:d}"
    pairs_df = (
        bucket_and_salt(
            info_df,
            "author",
            f"array(version div {bucket_width:d})",
            hashed_salt_expr,
            all_salts_expr,
        )
        .unionByName(
            bucket_and_salt(
                link_df, "link", link_buckets_expr, all_salts_expr, hashed_salt_expr
            ),
            allowMissingColumns=True,
        )
        .groupBy("row_key", "slot", "across", "down")
        .agg(
            F.expr("collect_set(author) AS authors"),
            F.expr("collect_set(link) AS links"),
        )
        .selectExpr("row_key", "links", "inline(authors) AS (info_version, author)")
        .selectExpr(
            "*", f"inline_outer(filter(links, {lag_predicate})) AS (link_version, link)"
        )
        .drop("links")
    )
    return start(
        pairs_df,
        _pair_table(info_df.sparkSession, table_path).upsert,
        checkpoint_location,
        trigger_interval,
        "update",
    )


def read_paired_writes(spark: SparkSession, table_path: str) -> DataFrame:
    """Return all stored pairs, plus a row with null link columns for each author write still unmatched."""
    stored_df = _pair_table(spark, table_path).current().drop("version")
    pairs_df = stored_df.where("link_version IS NOT NULL")
    matched_keys_df = pairs_df.select(*_AUTHOR_WRITE_KEY).distinct()
    return pairs_df.unionByName(
        stored_df.where("link_version IS NULL").join(
            matched_keys_df, _AUTHOR_WRITE_KEY, "left_anti"
        )
    )


def _salt_grid_size_expr(
    spark: SparkSession, checkpoint_location: str, busy_rows: Mapping[int, int] | None
) -> str:
    skew_snapshots = Snapshots(spark, f"{checkpoint_location}/busy_rows")
    if busy_rows and not filesystem.list_names(spark, f"{checkpoint_location}/offsets"):
        skew_snapshots.publish(
            spark.createDataFrame(
                busy_rows.items(), "key_hash long, n_tasks long"
            ).coalesce(1)
        )
    if skew_snapshots.number() is None:
        return "1"
    map_entries = ", ".join(
        f"{key_hash}L, {n_tasks}"
        for key_hash, n_tasks in skew_snapshots.read().collect()
    )
    return f"ceil(sqrt(coalesce(map({map_entries})[xxhash64(row_key)], 1)))"


def _pair_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "row_key binary, info_version bigint, author string, link_version bigint, link string, version bigint"
    return KeyedTable(spark, path, schema, [*_AUTHOR_WRITE_KEY, "link_version"])
