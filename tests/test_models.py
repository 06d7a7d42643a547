"""Models produce valid output, outperform their baselines and do not leak holdout data."""

import json
import random
from collections import Counter
from datetime import datetime

import pytest

from jsoncells.learning import attribution, families, recommendation
from jsoncells.queries import models
from jsoncells.queries.common import read_record_writes
from tests.support import brute_force as bf
from tests.support import plain_json as pj
from tests.support.data import result, write_dataset


def is_held_out(key):
    return bool(key) and key[-1] % 5 == 0


def split_authors(data):
    authors = bf.extract_authors(bf.get_record_texts(data))
    held_out = {
        key.hex(): author for key, author in authors.items() if is_held_out(key)
    }
    return (
        Counter(author for key, author in authors.items() if not is_held_out(key)),
        held_out,
    )


def split_pairs(data):
    def extract_pairs(held_out):
        texts = (
            text
            for key, text in bf.get_record_texts(data).items()
            if is_held_out(key) == held_out
        )
        return set(bf.extract_string_fields(texts, "author", "link"))

    return extract_pairs(False), extract_pairs(True)


def copy_with_modified_holdout(data, folder, **overrides):
    """Copy the stored records, overriding the given fields in valid holdout records."""

    def apply_overrides(write):
        if not is_held_out(write.row_key) or pj.count_error(write.value):
            return write
        return write._replace(
            value=f"{write.value.rstrip()[:-1]},{json.dumps(overrides)[1:]}"
        )

    return write_dataset(folder, json_cells=map(apply_overrides, data.json_cells))


def test_attribution_predicts_training_author_for_holdout_and_unlabeled_records(
    spark, data
):
    training, held_out = split_authors(data)
    unlabeled_keys = [
        key.hex()
        for key, record in bf.records(data).items()
        if type(record.get("author")) is not str
    ]
    rows = result(models.infer_missing_author, spark, data)
    assert sorted(row[:2] for row in rows) == sorted(
        [(k, True) for k in held_out] + [(k, False) for k in unlabeled_keys]
    )
    assert {row.predicted_author for row in rows} <= set(training)


def test_attribution_beats_majority_class_baseline(spark, sample):
    training, held_out = split_authors(sample)
    predictions_df, accuracy = attribution.infer_missing_authors(
        read_record_writes(spark, sample.folder)
    )
    model_hits = sum(
        held_out.get(row.row_key.hex()) == row.predicted_author
        for row in predictions_df.collect()
    )
    baseline_hits = list(held_out.values()).count(bf.rank_by_count(training)[0][0])
    assert model_hits >= 3 * baseline_hits
    assert accuracy.n_cases == len(held_out)
    assert (accuracy.model, accuracy.baseline) == pytest.approx(
        (model_hits / len(held_out), baseline_hits / len(held_out))
    )


def test_attribution_predicts_null_without_training_records(spark, tmp_path):
    data = write_dataset(
        tmp_path, json_cells=[(b"\x05", "data", "json", '{"author":"a","link":"l"}', 1)]
    )
    assert result(models.infer_missing_author, spark, data) == [("05", True, None)]


def test_holdout_labels_do_not_leak_into_attribution(spark, odd, tmp_path):
    modified_data = copy_with_modified_holdout(odd, tmp_path, author="cy")
    assert sorted(result(models.infer_missing_author, spark, modified_data)) == sorted(
        result(models.infer_missing_author, spark, odd)
    )


def check_suggestions(rows, training):
    links = {link for _, link in training}
    rows_by_author = bf.group_by_key((row.author, row) for row in sorted(rows))
    for author, seen_links in bf.group_by_key(training).items():
        recommendations = rows_by_author.pop(author, [])
        assert [row.position for row in recommendations] == list(
            range(1, min(10, len(links) - len(seen_links)) + 1)
        )
        assert len(
            {row.link for row in recommendations} & links - set(seen_links)
        ) == len(recommendations)
    assert not rows_by_author


def test_recommends_ten_unseen_links_per_author(spark, data):
    check_suggestions(result(models.recommend_links, spark, data), split_pairs(data)[0])


def test_recommends_all_unseen_links_when_few_remain(spark, tmp_path, as_if_large):
    pairs = [
        (f"has {n}", f"link {i:03}") for n in (100, 97, 90, 85, 31, 1) for i in range(n)
    ]
    writes = [
        (
            pj.md5(author + link) + b"\x01",
            "data",
            "json",
            json.dumps({"author": author, "link": link}),
            1,
        )
        for author, link in pairs
    ]
    check_suggestions(
        result(
            models.recommend_links, spark, write_dataset(tmp_path, json_cells=writes)
        ),
        pairs,
    )


def test_recommendations_beat_popularity_baseline(spark, sample):
    training, held_out = split_pairs(sample)
    seen_links = bf.group_by_key(training)
    popularity = dict(bf.rank_by_count(Counter(link for _, link in training)))
    eval_pairs = {
        (author, link)
        for author, link in held_out - training
        if author in seen_links and link in popularity
    }
    baseline_hits = sum(
        link
        in [
            candidate for candidate in popularity if candidate not in seen_links[author]
        ][:10]
        for author, link in eval_pairs
    )
    recommendations_df, recall = recommendation.recommend_links(
        read_record_writes(spark, sample.folder)
    )
    model_hits = len(
        eval_pairs & {(row.author, row.link) for row in recommendations_df.collect()}
    )
    assert model_hits >= 2 * baseline_hits > 0
    assert recall.n_cases == len(eval_pairs)
    assert (recall.model, recall.baseline) == pytest.approx(
        (model_hits / len(eval_pairs), baseline_hits / len(eval_pairs))
    )


def test_holdout_records_do_not_leak_into_recommendations(spark, odd, tmp_path):
    modified_data = copy_with_modified_holdout(
        odd, tmp_path, author="cy", link="http://c0.test/1"
    )
    assert sorted(result(models.recommend_links, spark, modified_data)) == sorted(
        result(models.recommend_links, spark, odd)
    )


def spread(shapes):
    return sum(
        n * (1 - n / len(shapes))
        for n in Counter(key for shape in shapes for key in shape).values()
    )


def check_schema_clusters(rows, data):
    shapes = {key.hex(): frozenset(record) for key, record in bf.records(data).items()}
    assert sorted(row.row_key for row in rows) == sorted(shapes)
    clusters = bf.group_by_key((cluster, shapes[key]) for key, cluster in rows)
    assert set(clusters) <= set(range(8))
    assert sum(len(set(members)) for members in clusters.values()) == len(
        set(shapes.values())
    )
    assert sum(map(spread, clusters.values())) <= 0.6 * spread(list(shapes.values()))


def test_schema_clusters_have_low_variance(spark, data):
    check_schema_clusters(result(models.cluster_record_shapes, spark, data), data)


def test_schema_clusters_have_low_variance_with_minimal_oversampling(
    spark, sample, monkeypatch, as_if_large
):
    monkeypatch.setattr(families, "OVERSAMPLING", 1)
    check_schema_clusters(
        models.cluster_record_shapes(spark, sample.folder).collect(), sample
    )


def test_schema_clustering_uses_all_fields(spark):
    fields_expr = "transform(sequence(1, 2100), n -> n || '/' || (id % 8)) AS fields"
    clustered_df, _ = families.cluster_shapes(
        spark.range(24).selectExpr("id AS row_key", fields_expr)
    )
    clusters = bf.group_by_key(
        (cluster, key % 8) for key, cluster in clustered_df.collect()
    )
    assert sorted(clusters.values()) == [[shape] * 3 for shape in range(8)]


def test_schema_clusters_have_low_variance_when_wide_outliers_dominate(
    spark, odd, tmp_path
):
    texts = [json.dumps({f"{key} of {n}": 1 for key in range(2000)}) for n in range(5)]
    data = write_dataset(
        tmp_path,
        json_cells=odd.json_cells + [(pj.md5(t), "data", "json", t, 1) for t in texts],
    )
    check_schema_clusters(result(models.cluster_record_shapes, spark, data), data)


@pytest.mark.parametrize(
    "shapes, expected",
    [
        (
            [["a", "b"]] * 3 + [["a", "b", "c"]] + [["x", "y", "z"]] * 2,
            [(2, ["x", "y", "z"]), (4, ["a", "b"])],
        ),
        ([[], []], [(2, [])]),
    ],
)
def test_schema_cluster_summary_reports_size_and_common_fields(spark, shapes, expected):
    shapes_df = spark.createDataFrame(
        list(enumerate(shapes)), "row_key int, fields array<string>"
    )
    assert (
        sorted(row[1:] for row in families.cluster_shapes(shapes_df, k=2)[1].collect())
        == expected
    )


def test_anomaly_detection_profiles_every_file_and_flags_few(spark, data):
    lines_by_file = bf.group_by_key((r.file_name, r.line) for r in set(data.feed_lines))
    rows = result(models.flag_unusual_files, spark, data)
    assert sorted(row.file_name for row in rows) == sorted(lines_by_file)
    for row in rows:
        lines = lines_by_file[row.file_name]
        assert (row.n_lines, row.n_bytes) == (len(lines), len("".join(lines).encode()))
        assert row.error_rate == pytest.approx(
            sum(pj.parse_record(line) is None for line in lines) / len(lines)
        )
        assert row.repeat_rate == pytest.approx(1 - len(set(lines)) / len(lines))
        assert row.unusual == bool(row.reasons)
    assert sum(row.unusual for row in rows) <= 0.05 * len(rows)


def test_injected_anomalies_are_flagged_with_expected_reasons(
    spark, tmp_path, as_if_large
):
    rng = random.Random(0)

    def make_lines(count, drop="", **overrides):
        records = (
            {"id": rng.random(), "author": "ann", "link": "l", "title": "t" * 40}
            | overrides
            for _ in range(count)
        )
        return [
            json.dumps({key: value for key, value in record.items() if key != drop})
            for record in records
        ]

    # All files are synthetic, with anomalies injected deliberately.
    files = {
        ("feed", f"usual {n}"): make_lines(rng.randrange(50, 90))
        + [""] * rng.randrange(3)
        for n in range(30)
    }
    files |= {
        (None, f"other habits {n}"): make_lines(900, drop="link") for n in range(6)
    }
    files |= {
        ("feed", "one stray field"): make_lines(200) + make_lines(1, stray=1),
        ("feed", "huge"): make_lines(2000),
        ("feed", "long"): make_lines(70, title="t" * 900),
        ("feed", "broken"): make_lines(35) + [line[:-1] for line in make_lines(35)],
        ("feed", "echo"): make_lines(7) * 10,
        ("feed", "dropped"): make_lines(70, drop="link"),
        ("feed", "added"): make_lines(70, x=1),
        ("new feed", "first"): [line[:-1] for line in make_lines(70)],
        ("second new feed", "blank"): [""] * 70,
        ("third new feed", "sound"): make_lines(70),
        (None, "other habits, added"): make_lines(900, drop="link", y=1),
    }
    rows = [
        (name, offset, line, source, datetime(2024, 3, 1))
        for (source, name), content in files.items()
        for offset, line in enumerate(content)
    ]
    actual = result(
        models.flag_unusual_files,
        spark,
        write_dataset(tmp_path, feed_lines=rows + rows[:500]),
    )
    assert {
        row.file_name: (row.reasons, row.odd_field) for row in actual if row.unusual
    } == {
        "huge": ("lines", None),
        "long": ("line_bytes", None),
        "broken": ("errors", None),
        "echo": ("repeats", None),
        "dropped": ("fields", "link"),
        "added": ("fields", "x"),
        "first": ("errors", None),
        "blank": ("line_bytes,errors,repeats", None),
        "other habits, added": ("fields", "y"),
    }
