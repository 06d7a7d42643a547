"""Approximate queries stay within their documented error bounds."""

import math
from collections import Counter
from datetime import timedelta
from pathlib import Path

from jsoncells.operators import sketches
from jsoncells.plans import summaries
from jsoncells.queries import estimates
from jsoncells.sources.datasets import read_table
from tests.support import brute_force as bf
from tests.support import plain_json as pj
from tests.support.data import result, write_cells


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def is_quantile(value, values, q, rank_error):
    n_below = sum(v < value for v in values)
    n_at_or_below = sum(v <= value for v in values)
    n = len(values)
    return (
        n_below < n_at_or_below
        and n_below <= math.ceil((q + rank_error) * n)
        and n_at_or_below >= math.floor((q - rank_error) * n)
    )


def test_field_cardinality(spark, data):
    values_by_field = bf.group_by_key(
        cell
        for row in bf.get_data_rows(data.flat_cells).values()
        for cell in row.items()
    )
    rows = result(estimates.approx_field_cardinality, spark, data)
    assert sorted(row[:2] for row in rows) == sorted(
        (qualifier, len(values)) for qualifier, values in values_by_field.items()
    )
    for qualifier, n_cells, estimate in rows:
        assert 1 <= estimate <= n_cells and is_close(
            estimate, len(set(values_by_field[qualifier]))
        )


def check_heavy_hitter_authors(rows, counts):
    total = counts.total()
    reported = {row.author for row in rows}
    assert len(reported) == len(rows)
    assert {author for author, n in counts.items() if n >= 0.005 * total} <= reported
    for author, estimate, n_total in rows:
        assert counts[author] >= 0.004 * total and n_total == total
        assert abs(estimate - counts[author]) <= math.ceil(0.001 * total)


def test_heavy_hitter_authors(spark, data):
    counts = Counter(
        author
        for (author,) in bf.extract_string_fields(
            (r.line for r in data.feed_lines), "author"
        )
    )
    check_heavy_hitter_authors(
        result(estimates.approx_heavy_authors, spark, data), counts
    )


def test_heavy_hitter_authors_when_cardinality_exceeds_sketch_capacity(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(sketches, "MERGE_FAN_IN", 2)
    author_expr = """CASE WHEN id % 200 = 0 THEN 'é😀' WHEN id % 254 = 1 THEN 'too light' WHEN id % 10 = 4 THEN ''
        ELSE string(id) END"""
    authors_df = spark.range(200_000, numPartitions=6).selectExpr(
        f"{author_expr} AS author"
    )
    lines_df = authors_df.selectExpr("to_json(struct(author)) AS line")
    check_heavy_hitter_authors(
        sketches.find_heavy_hitter_authors(lines_df).collect(),
        Counter(authors_df.toArrow()["author"].to_pylist()),
    )


def test_line_size_quantiles(spark, data):
    sizes = bf.group_by_key((r.source, len(r.line.encode())) for r in data.feed_lines)
    rows = result(estimates.approx_value_sizes, spark, data)
    assert len(rows) == len(sizes)
    for source, n_lines, *quantiles, max_size in rows:
        assert (n_lines, max_size) == (
            len(sizes[source]),
            max(sizes[source]),
        ) and quantiles == sorted(quantiles)
        assert all(
            is_quantile(value, sizes[source], q, 0.005)
            for value, q in zip(quantiles, (0.5, 0.9, 0.99))
        )


def test_balanced_splits(spark, data):
    keys = list(bf.extract_authors(bf.get_record_texts(data)).values())
    rows = sorted(result(estimates.approx_balanced_splits, spark, data))
    assert [row.split_no for row in rows] == (list(range(1, 10)) if keys else [])
    assert all(is_quantile(key, keys, split_no / 10, 0) for split_no, key in rows)


def check_rolling_authors(rows, lines):
    daily_authors = [
        (r.fetched_at.date(), author)
        for r in lines
        for author in bf.extract_string_fields([r.line], "author")
    ]
    assert sorted(row.day for row in rows) == sorted({day for day, _ in daily_authors})
    for day, *window_estimates in rows:
        for estimate, lookback_days in zip(window_estimates, (0, 6, 36500)):
            assert is_close(
                estimate,
                len(
                    {
                        a
                        for d, a in daily_authors
                        if day - timedelta(lookback_days) <= d <= day
                    }
                ),
            )


def test_rolling_authors(spark, data):
    check_rolling_authors(
        result(estimates.approx_rolling_authors, spark, data), data.feed_lines
    )


def test_daily_sketches_merge_overlapping_batches(spark, sample, tmp_path):
    lines_df = read_table(spark, sample.folder, "feed_lines")
    summaries.add_daily_authors(lines_df.where("byte_offset < 2000"), str(tmp_path))
    daily_sketches_df = summaries.add_daily_authors(
        lines_df.where("byte_offset > 1000"), str(tmp_path)
    )
    check_rolling_authors(
        sketches.estimate_rolling_authors(daily_sketches_df).collect(),
        sample.feed_lines,
    )


def test_stored_line_filter(spark, data):
    stored_keys = {key.hex() for key in bf.get_record_texts(data)}
    rows = result(estimates.approx_stored_line_filter, spark, data)
    assert sorted(row.row_key for row in rows) == sorted(
        key.hex() for key in bf.index_lines_by_hash(data)
    )
    assert all(maybe_stored is True for key, maybe_stored in rows if key in stored_keys)
    false_positive_flags = [
        maybe_stored for key, maybe_stored in rows if key not in stored_keys
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5


def test_stored_bloom_filter_is_compact_and_independent_of_source_table(
    spark, tmp_path
):
    table = write_cells(
        tmp_path / "table",
        [(pj.md5(str(n)), "data", "json", "", 1) for n in range(20_000)],
    )
    summaries.store_bloom_filter(spark, table, "data", "json", str(tmp_path / "filter"))
    write_cells(table, [])
    assert (
        sum(part.stat().st_size for part in Path(tmp_path, "filter").rglob("part-*"))
        < 20_000 * 16 / 3
    )
    probed_df = summaries.probe_stored_bloom_filter(
        spark.range(120_000).selectExpr("string(id) AS line"), str(tmp_path / "filter")
    )
    assert 20_000 <= probed_df.where("maybe_stored").count() <= 20_000 + 0.005 * 100_000
