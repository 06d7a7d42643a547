"""An exact similarity join of authors by their sets of links.

Comparing all authors who share a link would be quadratic in the authors of a popular link. Prefix and
positional filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008)
avoid that with no false negatives: two authors only need to be joined on their *rarest* shared link,
and only if both have enough links of that popularity or higher to reach the threshold. When two
common links are required, authors with few links only need to be joined on their rarest shared *pair*.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jsoncells.functions.keys import content_key
from jsoncells.operators.counts import count_by_key
from jsoncells.operators.joins import SaltingPlan, salted_join
from jsoncells.workspace import checkpoint

# For authors with at most this many shared links, enumerating all link pairs is cheap enough.
FEW_LINKS_THRESHOLD = 16

# Bounds are widened by this factor, so that floating-point error never excludes a candidate.
_FLOAT_TOLERANCE_FACTOR = 1 + 1e-9


class _SimilarityBounds:
    """SQL pruning bounds based on an author's link count (``size``) and maximum possible overlap (``reach``)."""

    def __init__(self, min_similarity: float, min_common: int):
        self.is_reached = f"(reach >= {min_common:d} AND reach >= size * {min_similarity / _FLOAT_TOLERANCE_FACTOR!r}D)"
        self.largest_partner = f"floor(reach * {(1 + 1 / min_similarity) * _FLOAT_TOLERANCE_FACTOR!r}D) - size AS largest_partner"


def find_similar_authors(
    edges: DataFrame, min_similarity: float = 0.25, min_common: int = 2
) -> DataFrame:
    """Return ``author_a, author_b, n_common, similarity`` (Jaccard), given distinct ``author, link`` pairs."""
    if not 0 < min_similarity <= 1 or min_common < 1:
        raise ValueError(
            "similarity must lie in (0, 1], and at least one link must be common"
        )
    edges = checkpoint(edges.selectExpr("author", f"{content_key('link')} AS link"))
    popularity = (
        edges.groupBy("link")
        .agg(F.expr("count(*) AS popularity"))
        .where("popularity > 1")
    )
    shared = checkpoint(salted_join(edges, popularity, ["link"]))
    set_sizes = edges.groupBy("author").agg(F.expr("count(*) AS size"))

    salting_plan = SaltingPlan(shared, ["author"])
    bounds = _SimilarityBounds(min_similarity, min_common)
    tiers = _build_popularity_tiers(
        shared, set_sizes, FEW_LINKS_THRESHOLD if min_common > 1 else 0
    )
    tiered_edges = salting_plan.join(
        shared, tiers.where(f"few OR {bounds.is_reached}"), also_on=["popularity"]
    )
    candidates = _candidates(tiered_edges, bounds)

    # Verify each candidate pair by looking up the links of the smaller set in the larger set.
    probes = salting_plan.join(shared, candidates)
    common_links = probes.join(
        shared.selectExpr("author AS partner", "link"), ["partner", "link"], "left_semi"
    )
    return (
        count_by_key(common_links, "author", "partner", "sizes")
        .selectExpr(
            "least(author, partner) AS author_a",
            "greatest(author, partner) AS author_b",
            "n AS n_common",
            "n / (sizes - n) AS similarity",
        )
        .where(f"n_common >= {min_common:d} AND similarity >= {min_similarity!r}D")
    )


def _build_popularity_tiers(
    shared: DataFrame, set_sizes: DataFrame, few_links_threshold: int
) -> DataFrame:
    """Compute ``reach`` per author and popularity: the number of the author's links at least that popular.

    The windows run over distinct popularity values, so even the largest author partition has at most
    sqrt(2 * number of edges) rows.
    """
    window = Window.partitionBy("author")
    columns = {
        "reach": F.sum("n").over(window.orderBy(F.desc("popularity"))),
        "few": F.sum("n").over(window) <= few_links_threshold,
    }
    return (
        count_by_key(shared, "author", "popularity")
        .withColumns(columns)
        .drop("n")
        .join(set_sizes, "author")
    )


def _generate_link_pairs(placed: DataFrame) -> DataFrame:
    """Generate a join key (``meeting``) for each pair of an author's links, using a global link order.

    ``reach`` is the maximum overlap if the pair is the first two links that the authors have in common.
    """
    return (
        placed.groupBy("author", "size")
        .agg(F.expr("sort_array(collect_list(struct(popularity, link))) AS links"))
        .selectExpr("*", "posexplode(links) AS (place, second)")
        .selectExpr(
            "*",
            "bigint(size(links) - place + 1) AS reach",
            "explode(slice(links, 1, place)) AS first",
        )
        .selectExpr(
            "author", "size", "reach", "xxhash64(first.link, second.link) AS meeting"
        )
    )


def _candidates(placed: DataFrame, rule: _SimilarityBounds) -> DataFrame:
    """Return distinct candidate pairs as ``author, partner, sizes``; the partner has at least as many links.

    Each link produces two join keys. One matches authors with many links to any author; the other matches
    authors with few links to those with many. Joining on size bucket too prunes pairs of incompatible sizes.
    """
    single_link_keys = placed.selectExpr(
        "*", "explode(array(false, true)) AS kind"
    ).selectExpr(
        "author",
        "size",
        "reach",
        "xxhash64(link, kind) AS meeting",
        "few = kind AS seeks",
        "few AND kind AS hides",
    )
    join_keys = checkpoint(
        single_link_keys.union(
            _generate_link_pairs(placed.where("few")).selectExpr("*", "true", "false")
        )
        .where(rule.is_reached)
        .selectExpr("* EXCEPT (reach)", rule.largest_partner)
    )
    partners = join_keys.where("NOT hides").selectExpr(
        "meeting",
        f"{_size_bucket_expr('size')} AS band",
        "author AS partner",
        "size AS partner_size",
        "largest_partner AS largest_author",
    )
    probes = join_keys.where("seeks AND largest_partner >= size").selectExpr(
        "*",
        f"explode(sequence({_size_bucket_expr('size')}, {_size_bucket_expr('largest_partner')})) AS band",
    )
    return (
        salted_join(partners, probes, ["meeting", "band"], pairwise=True)
        .where("size < partner_size OR (size = partner_size AND author < partner)")
        .where("partner_size <= largest_partner AND size <= largest_author")
        .selectExpr("author", "partner", "size + partner_size AS sizes")
        .distinct()
    )


def _size_bucket_expr(size_col: str) -> str:
    return f"length(bin({size_col}))"
