"""Link recommendations that avoid comparing all pairs of authors or scoring every link.

MinHash over shared links clusters authors with overlapping links into neighborhoods, identified by
the ``circle`` column (Das et al., "Google News Personalization: Scalable Online Collaborative
Filtering", 2007). Every author also belongs to the neighborhood of one of their hosts and to a global
neighborhood. Each neighborhood ranks its members' links and generates candidates page by page until
a member has enough new links. Candidates are ordered by link neighborhood score, then host
neighborhood score, then global popularity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsoncells.functions.text import extract_host
from jsoncells.learning.holdout import Evaluation, mark_held_out
from jsoncells.operators.counts import count_by_key
from jsoncells.operators.joins import salted_join
from jsoncells.operators.ranking import top_k_per_group, with_position
from jsoncells.operators.records import get_current_string_fields
from jsoncells.workspace import checkpoint

MIN_HASHES = 8
_NEIGHBORHOOD_TYPES = ("link", "host", "everyone")


def recommend_links(column_df: DataFrame, k: int = 10) -> tuple[DataFrame, Evaluation]:
    """Recommend ``k`` new links per author as ``author, position, link``, training without the held-out records.

    The evaluation reports recall for the model and for a popularity baseline, over the held-out
    pairs whose author and link both appear in the training data.
    """
    pairs = checkpoint(
        mark_held_out(get_current_string_fields(column_df, ["author", "link"]))
        .groupBy("author", "link")
        .agg(F.expr("bool_and(held_out) AS held_out"))
    )
    train_pairs = pairs.where("NOT held_out").drop("held_out")
    candidates = checkpoint(score_candidates(train_pairs, k))
    recommendations = checkpoint(
        _select_top_candidates(candidates, _NEIGHBORHOOD_TYPES, k)
    )

    test_pairs = pairs.where("held_out")
    for join_key in ("author", "link"):
        test_pairs = salted_join(
            test_pairs,
            train_pairs.selectExpr(join_key).distinct(),
            [join_key],
            "left_semi",
        )
    metrics = (
        test_pairs.join(
            recommendations.toDF("author", "model", "link"), ["author", "link"], "left"
        )
        .join(
            _select_top_candidates(candidates, _NEIGHBORHOOD_TYPES[-1:], k).toDF(
                "author", "baseline", "link"
            ),
            ["author", "link"],
            "left",
        )
        .selectExpr(
            "count(*)", "avg(int(model IS NOT NULL))", "avg(int(baseline IS NOT NULL))"
        )
    )
    return recommendations, Evaluation(*metrics.first())


def score_candidates(edges: DataFrame, k: int) -> DataFrame:
    """Return ``author, link`` and one score per neighborhood type, excluding links the author already has."""
    popularity = edges.groupBy("link").agg(F.expr("count(*) AS popularity"))
    posts = checkpoint(salted_join(edges, popularity, ["link"]))
    memberships = checkpoint(_build_neighborhoods(posts))
    member_links = checkpoint(salted_join(posts, memberships, ["author"]))

    # Integer sums do not depend on summation order, which keeps the ranking deterministic across reruns.
    weight_expr = "if(kind = 'everyone', 1, bigint(1e3 * sqrt(popularity / size)))"
    affinities = member_links.groupBy("circle", "link").agg(
        F.expr(f"sum({weight_expr}) AS affinity")
    )
    ranked = with_position(affinities, [F.desc("affinity"), "link"], ["circle"])
    pages = checkpoint(
        ranked.selectExpr(
            "circle", "link", "affinity", f"(position - 1) div {2 * k:d} AS page"
        )
    )

    # A page holds 2 * k links, so a member only needs the next page if they already have more than k of them.
    member_cols = ("author", "circle", "kind", "rarity")
    known_link_counts = count_by_key(
        salted_join(member_links, pages, ["circle", "link"]), *member_cols, "page"
    )
    next_pages = known_link_counts.where(f"n > {k:d}").selectExpr(
        *member_cols, "page + 1 AS page"
    )
    page_requests = checkpoint(
        memberships.selectExpr(*member_cols, "0L AS page").unionByName(next_pages)
    )

    score_exprs = (
        F.expr(f"sum(if(kind = '{kind}', bigint(affinity * rarity), 0)) AS by_{kind}")
        for kind in _NEIGHBORHOOD_TYPES
    )
    candidates = (
        salted_join(page_requests, pages, ["circle", "page"])
        .groupBy("author", "link")
        .agg(*score_exprs)
    )
    return candidates.join(edges, ["author", "link"], "left_anti")


def _build_neighborhoods(posts: DataFrame) -> DataFrame:
    """Return ``author, size, circle, kind, rarity``, down-weighting popular links as they carry little signal."""
    link_neighborhood = "struct(xxhash64('link', link) AS circle, 'link' AS kind, 1 / popularity AS rarity)"
    host_neighborhood = (
        "struct(xxhash64('host', host) AS circle, 'host' AS kind, 1D AS rarity)"
    )
    neighborhood_exprs = [
        f"min_by({link_neighborhood}, if(popularity > 1, xxhash64({i}, link), NULL))"
        for i in range(MIN_HASHES)
    ]
    neighborhood_exprs.append(
        f"min_by({host_neighborhood}, nvl2(host, xxhash64(link), NULL))"
    )
    neighborhood_exprs.append("struct(0L AS circle, 'everyone' AS kind, 1D AS rarity)")
    return (
        posts.selectExpr("*", f"{extract_host('link')} AS host")
        .groupBy("author")
        .agg(
            F.expr("count(*) AS size"),
            F.expr(f"array({', '.join(neighborhood_exprs)}) AS circles"),
        )
        .selectExpr("author", "size", "inline(array_distinct(array_compact(circles)))")
    )


def _select_top_candidates(
    candidates: DataFrame, neighborhood_types: tuple[str, ...], k: int
) -> DataFrame:
    order_by = [*(F.desc(f"by_{kind}") for kind in neighborhood_types), "link"]
    return top_k_per_group(candidates, ["author"], order_by, k).selectExpr(
        "author", "position", "link"
    )
