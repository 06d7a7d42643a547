"""Machine learning queries on the records. Model metrics are logged where available."""

import logging

from pyspark.sql import DataFrame, SparkSession

from jsoncells.learning import attribution, families, recommendation, unusual_files
from jsoncells.operators.schemas import get_current_key_sets
from jsoncells.queries.common import (
    read_lines_for_parsing,
    hex_encode_keys,
    read_records_for_parsing,
)

log = logging.getLogger(__name__)


def infer_missing_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an author for each stored record that lacks one, and for the held-out records."""
    predictions_df, accuracy = attribution.infer_missing_authors(
        read_records_for_parsing(spark, data_dir)
    )
    log.info("held-out authors named correctly: %s", accuracy)
    return hex_encode_keys(predictions_df)


def recommend_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new links per author, ranked best first, based on authors who post similar links."""
    recommendations_df, recall = recommendation.recommend_links(
        read_records_for_parsing(spark, data_dir)
    )
    log.info("held-out links suggested: %s", recall)
    return recommendations_df


def cluster_record_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored record to one of eight clusters by field similarity, to help choose routes."""
    labeled_df, clusters_df = families.cluster_shapes(
        get_current_key_sets(read_records_for_parsing(spark, data_dir))
    )
    for cluster in sorted(clusters_df.collect()):
        log.info("family %d: %d records, usually with %s", *cluster)
    return hex_encode_keys(labeled_df)


def flag_unusual_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each incoming file relative to its feed's baseline."""
    return unusual_files.flag_anomalous_files(read_lines_for_parsing(spark, data_dir))
