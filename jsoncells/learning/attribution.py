"""Predict the author of records that have none.

Authors tend to reuse the same links, hosts and tags. Each such feature (the ``clue`` column) yields a
rule that predicts its most frequent author, with a confidence that grows with that author's share of
its occurrences. A record's prediction is a confidence-weighted vote of its matching rules. The model
is a table with one row per feature, trained with aggregations and applied with a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsoncells.functions import json_text
from jsoncells.functions.text import extract_host
from jsoncells.learning.holdout import Evaluation, mark_held_out
from jsoncells.operators.counts import count_by_key
from jsoncells.operators.joins import salted_join
from jsoncells.operators.records import parse_fields, filter_valid_rows
from jsoncells.operators.versions import get_latest_by_key
from jsoncells.workspace import checkpoint


def extract_record_features(cells_df: DataFrame) -> DataFrame:
    """Return ``row_key, author, clues`` for the latest records. ``clues`` has feature hashes; author is nullable."""
    parsed_df = parse_fields(
        cells_df, {name: name for name in ("author", "link", "tags")}
    )
    fields_df = filter_valid_rows(
        get_latest_by_key(parsed_df.drop("value"), ["row_key"])
    ).selectExpr(
        "row_key",
        f"{json_text.as_string('author')} AS author",
        f"{json_text.as_string('link')} AS link",
        f"{extract_host(json_text.as_string('link'))} AS host",
        f"array_distinct(array_compact(coalesce({json_text.array_elements('tags')}, array()))) AS tags",
    )
    feature_hashes = """array_compact(concat(
        array(nvl2(link, xxhash64('link', link), NULL), nvl2(host, xxhash64('host', host), NULL)),
        transform(tags, tag -> xxhash64('tag', tag)),
        transform(tags, tag -> nvl2(host, xxhash64('host', host, tag), NULL))))"""
    return fields_df.selectExpr("row_key", "author", f"{feature_hashes} AS clues")


def learn_rules(train_df: DataFrame) -> DataFrame:
    """Return ``clue, candidate, confidence`` rules. Confidence is in thousandths; a feature seen once scores 500."""
    counts_df = count_by_key(
        train_df.selectExpr("explode(clues) AS clue", "author"), "clue", "author"
    )
    return counts_df.groupBy("clue").agg(
        F.expr("min(struct(-n, author)).author AS candidate"),
        F.expr("1000 * max(n) div (sum(n) + 1) AS confidence"),
    )


def apply_rules(features_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return ``row_key, candidate`` with the top-scoring author for each record that matches a rule."""
    votes_df = salted_join(
        features_df.selectExpr("row_key", "explode(clues) AS clue"), rules_df, ["clue"]
    )
    scores_df = votes_df.groupBy("row_key", "candidate").agg(
        F.expr("sum(confidence) AS support")
    )
    return scores_df.groupBy("row_key").agg(
        F.expr("min(struct(-support, candidate)).candidate AS candidate")
    )


def infer_missing_authors(cells_df: DataFrame) -> tuple[DataFrame, Evaluation]:
    """Return ``row_key, held_out, predicted_author`` for unlabeled and held-out records, plus holdout accuracy.

    The baseline always predicts the most frequent author, which is also the fallback when no rule matches.
    """
    split_df = mark_held_out(extract_record_features(cells_df))
    features_df = checkpoint(
        split_df.withColumn("held_out", F.expr("held_out AND author IS NOT NULL"))
    )
    train_df = features_df.where("author IS NOT NULL AND NOT held_out")
    inference_df = features_df.where("author IS NULL OR held_out")

    top_author_df = count_by_key(train_df, "author").selectExpr(
        "min(struct(-n, author)).author"
    )
    predictions_df = checkpoint(
        inference_df.join(
            apply_rules(inference_df.drop("author"), learn_rules(train_df)),
            "row_key",
            "left",
        )
        .withColumn("guess", top_author_df.scalar())
        .selectExpr(
            "row_key",
            "held_out",
            "coalesce(candidate, guess) AS predicted_author",
            "author",
            "guess",
        )
    )
    accuracy_df = predictions_df.where("held_out").selectExpr(
        "count(*)",
        "avg(int(predicted_author <=> author))",
        "avg(int(guess <=> author))",
    )
    return predictions_df.drop("author", "guess"), Evaluation(*accuracy_df.first())
