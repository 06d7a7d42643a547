"""Anomaly detection for incoming files, relative to the other files in their feed.

Each file is summarized by a few metrics, and each feed by the median and quartiles of those metrics,
which are robust to outliers. A file's z-score is its deviation from the median divided by the feed's
spread, or by the file's sampling noise if that is larger, so short files are not flagged by chance.
The fewer files a feed has, the more its baseline is shrunk toward the global baseline of all feeds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsoncells.functions import json_text
from jsoncells.operators.counts import count_by_key
from jsoncells.operators.joins import salted_join
from jsoncells.operators.keys import LINE_KEY_EXPR
from jsoncells.operators.records import parse_records
from jsoncells.workspace import checkpoint

# Weight of the global prior, expressed as an equivalent number of other files in the feed.
PRIOR_FILES = 4
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Fractions of a file's lines below this are treated as noise.
_NOISE_FRACTION = 0.05
_MIN_SPREAD = 0.1
# Cannot collide with a real feed name, since those are JSON arrays.
_ALL_FEEDS = "'all'"
_FILE_COLUMNS = ("file_name", "feed", "n_files")
_METRICS = ("lines", "line_bytes", "errors", "repeats", "fields")


def flag_anomalous_files(raw_lines: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return one row per file with its metrics, anomaly ``score``, ``unusual`` flag and ``reasons``.

    When the reasons include fields, ``odd_field`` names the field with the highest z-score.
    Files with an unknown source are grouped into one additional feed.
    """
    shapes = checkpoint(_aggregate_file_shapes(raw_lines))
    files = checkpoint(_with_feed_size(_summarize_files(shapes)))
    total_files = files.count()
    metrics = checkpoint(
        _compute_volume_metrics(files).unionByName(
            _compute_field_metrics(shapes, files, total_files)
        )
    )
    reasons_expr = ", ".join(
        f"CASE WHEN max(if(aspect = '{metric}', z, 0)) > {threshold!r} THEN '{metric}' END"
        for metric in _METRICS
    )
    top_field_expr = f"max(if(aspect = 'fields' AND z > {threshold!r}, struct(z, field), NULL)).field"
    file_scores = (
        _add_z_scores(metrics, total_files)
        .groupBy("file_name")
        .agg(
            F.expr("max(z) AS score"),
            F.expr(f"max(z) > {threshold!r} AS unusual"),
            F.expr(f"concat_ws(',', {reasons_expr}) AS reasons"),
            F.expr(f"{top_field_expr} AS odd_field"),
        )
    )
    return files.drop("feed", "n_files", "n_records").join(file_scores, "file_name")


def _aggregate_file_shapes(raw_lines: DataFrame) -> DataFrame:
    """Aggregate each file's lines by their list of ``keys``, which is null for malformed lines."""
    lines = parse_records(raw_lines, "line").selectExpr(
        "file_name",
        "byte_offset",
        "source",
        LINE_KEY_EXPR,
        "octet_length(line) AS size",
        "to_json(map_keys(fields)) AS keys",
    )
    return (
        lines.distinct()
        .groupBy("file_name", "keys")
        .agg(
            F.expr("min(source) AS source"),
            F.expr("count(*) AS n"),
            F.expr("count(DISTINCT row_key) AS n_distinct"),
            F.expr("sum(size) AS size"),
        )
    )


def _summarize_files(shapes: DataFrame) -> DataFrame:
    return (
        shapes.groupBy("file_name")
        .agg(
            F.expr("min(source) AS source"),
            F.expr("sum(n) AS n_lines"),
            F.expr("sum(size) AS n_bytes"),
            F.expr("sum(nvl2(keys, n, 0)) AS n_records"),
            F.expr("sum(nvl2(keys, 0, n)) / sum(n) AS error_rate"),
            F.expr("sum(n - n_distinct) / sum(n) AS repeat_rate"),
        )
        .selectExpr("*", "to_json(array(source)) AS feed")
    )


def _with_feed_size(files: DataFrame) -> DataFrame:
    return salted_join(
        files, files.groupBy("feed").agg(F.expr("count(*) AS n_files")), ["feed"]
    )


def _expand_peer_groups(df: DataFrame, total_files: int) -> DataFrame:
    """Emit each row once for its own feed and once for all feeds, adding the group ``peers`` and size ``n_peers``."""
    return df.selectExpr(
        "*",
        f"stack(2, feed, n_files, {_ALL_FEEDS}, {total_files}L) AS (peers, n_peers)",
    )


def _arcsine_transform(proportion: str, ceiling: float = 1 - _NOISE_FRACTION) -> str:
    """Build SQL that stabilizes the variance of a proportion of ``n`` lines near ``1 / n``, clamping out noise."""
    return (
        f"2 * asin(sqrt(least(greatest({proportion}, {_NOISE_FRACTION}D), {ceiling}D)))"
    )


def _compute_volume_metrics(files: DataFrame) -> DataFrame:
    metrics_expr = f"""stack(4,
        'lines', ln(n_lines), 0.5D,
        'line_bytes', ln(1 + n_bytes / n_lines), 0.1D + 0.5D / sqrt(n_lines),
        'errors', {_arcsine_transform("error_rate", ceiling=1)}, 1 / sqrt(n_lines),
        'repeats', {_arcsine_transform("repeat_rate", ceiling=1)}, 1 / sqrt(n_lines)) AS (aspect, level, noise)"""
    return files.selectExpr(*_FILE_COLUMNS, "'' AS field", "true AS seen", metrics_expr)


def _compute_field_metrics(
    shapes: DataFrame, files: DataFrame, total_files: int
) -> DataFrame:
    """Compute the fraction of each file's records that contain each field, zero-filling missing common fields.

    A field is common if it appears in at least a quarter of the feed's files or of all files,
    which bounds the number of zero-filled rows.
    """
    parsed_files = files.where("n_records > 0").selectExpr(*_FILE_COLUMNS, "n_records")
    field_counts = checkpoint(
        shapes.selectExpr(
            "file_name", "n", "explode(from_json(keys, 'array<string>')) AS key"
        )
        .groupBy("file_name", "key")
        .agg(F.expr("sum(n) AS n"))
    )
    observed_fields = salted_join(field_counts, parsed_files, ["file_name"])
    common_fields = count_by_key(
        _expand_peer_groups(observed_fields, total_files), "peers", "n_peers", "key"
    ).where("4 * n >= n_peers")
    zero_counts = salted_join(
        _expand_peer_groups(parsed_files, total_files),
        common_fields.selectExpr("peers", "key", "0L AS n"),
        ["peers"],
    )
    return (
        observed_fields.unionByName(zero_counts.drop("peers", "n_peers"))
        .groupBy(*_FILE_COLUMNS, "key", "n_records")
        .agg(F.expr("sum(n) AS n"))
        .selectExpr(
            *_FILE_COLUMNS,
            f"{json_text.as_string('key')} AS field",
            "'fields' AS aspect",
            "n > 0 AS seen",
            f"{_arcsine_transform('n / n_records')} AS level",
            "1 / sqrt(n_records) AS noise",
        )
    )


def _add_z_scores(metrics: DataFrame, total_files: int) -> DataFrame:
    """Add the z-score ``z``. Error and duplicate rates are one-sided, since low values are not a problem."""
    deviation_expr = "if(aspect IN ('errors', 'repeats'), greatest(level - centre, 0), abs(level - centre))"
    with_baselines = salted_join(
        metrics, _compute_baselines(metrics, total_files), ["feed", "aspect", "field"]
    )
    return with_baselines.selectExpr(
        "file_name",
        "aspect",
        "field",
        f"{deviation_expr} / greatest(spread, noise) AS z",
    )


def _compute_baselines(metrics: DataFrame, total_files: int) -> DataFrame:
    """Compute ``centre`` and ``spread`` per feed and metric, shrunk toward the global baseline.

    The spread widens when the feed and global medians differ, so a consistently different feed is not flagged.
    """
    # A field present in fewer than a quarter of the files has all three quartiles at zero.
    quartiles = checkpoint(
        _expand_peer_groups(metrics, total_files)
        .groupBy("peers", "n_peers", "aspect", "field")
        .agg(
            F.expr("count_if(seen) AS n"),
            F.expr("percentile_approx(level, array(0.25, 0.5, 0.75), 1000) AS q"),
        )
        .selectExpr(
            "peers AS feed",
            "aspect",
            "field",
            f"(n_peers - 1) / (n_peers - 1 + {PRIOR_FILES}) AS trust",
            f"if(4 * n >= n_peers, q[1], {_arcsine_transform('0D')}) AS middle",
            f"greatest(if(4 * n >= n_peers, (q[2] - q[0]) / {_NORMAL_IQR}D, 0), {_MIN_SPREAD}D) AS width",
        )
    )
    global_baselines = quartiles.where(f"feed = {_ALL_FEEDS}").selectExpr(
        "aspect", "field", "struct(middle, width) AS common"
    )
    return quartiles.join(global_baselines, ["aspect", "field"]).selectExpr(
        "feed",
        "aspect",
        "field",
        "trust * middle + (1 - trust) * common.middle AS centre",
        """hypot(pow(width, trust) * pow(common.width, 1 - trust),
            sqrt(trust * (1 - trust)) * (middle - common.middle)) AS spread""",
    )
