"""PageRank over the undirected bipartite graph of authors and links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsoncells.operators.joins import SaltingPlan, salted_join
from jsoncells.workspace import cached, checkpoint

ITERATIONS_PER_CHECKPOINT = 5


def rank_authors_and_links(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``kind, name, degree, score`` for every author and link, given distinct ``author, link`` pairs.

    Most links have a single author, and all such links of one author have the same score. They are
    collapsed into one node, whose id is the bitwise complement of the author's id. This removes most
    edges from each iteration.
    """
    edges = checkpoint(edges)
    nodes = checkpoint(
        edges.selectExpr("stack(2, 'author', author, 'link', link) AS (kind, name)")
        .groupBy("kind", "name")
        .agg(F.expr("count(*) AS degree"))
        .selectExpr("*", "monotonically_increasing_id() AS node")
    )
    authors, links = (
        nodes.where(f"kind = '{kind}'")
        .drop("kind")
        .toDF(kind, f"{kind}_degree", f"{kind}_node")
        for kind in ("author", "link")
    )
    indexed_edges = checkpoint(
        SaltingPlan(edges, ["link"])
        .join(salted_join(edges, authors, ["author"]).drop("author"), links)
        .withColumn("link_node", F.expr("if(link_degree = 1, ~author_node, link_node)"))
    )
    weighted_edges = indexed_edges.groupBy("author_node", "link_node").agg(
        F.expr("1 / max(author_degree) AS to_link"),
        F.expr("count(*) / max(link_degree) AS to_author"),
    )
    directed_edges = checkpoint(weighted_edges).selectExpr(
        "stack(2, author_node, link_node, to_link, link_node, author_node, to_author) AS (node, neighbour, weight)"
    )
    scores = _run_power_iteration(
        directed_edges, 1 / max(1, nodes.count()), iterations, damping
    )

    leaf_links = indexed_edges.where("link_degree = 1").selectExpr(
        "'link'", "link", "link_degree", "link_node"
    )
    output_nodes = nodes.where("kind = 'author' OR degree > 1").union(leaf_links)
    return salted_join(output_nodes, scores, ["node"]).drop("node")


def _run_power_iteration(
    edges: DataFrame, initial_score: float, iterations: int, damping: float
) -> DataFrame:
    """Return ``node, score`` after iteratively propagating scores along the weighted, directed edges.

    The edges are partitioned and sorted once, with those of high-degree nodes salted across partitions.
    Each iteration then shuffles only the scores, after map-side aggregation.
    """
    salting_plan = SaltingPlan(edges, ["node"])
    default_parallelism = edges.sparkSession.sparkContext.defaultParallelism
    partitioning = (
        max(default_parallelism, edges.rdd.getNumPartitions()),
        *salting_plan.keys,
    )
    partitioned_edges = salting_plan.split(edges).repartition(*partitioning)
    scores = edges.selectExpr("node", f"{initial_score!r}D AS score").distinct()
    new_score = F.expr(
        f"{(1 - damping) * initial_score!r}D + {damping!r}D * sum(score * weight) AS score"
    )
    with cached(
        partitioned_edges.sortWithinPartitions(*salting_plan.keys)
    ) as sorted_edges:
        # Materialize the cache first: the planner only uses its partitioning and ordering once it is populated.
        sorted_edges.count()
        for iteration in range(1, iterations + 1):
            messages = sorted_edges.join(
                salting_plan.copy(scores).repartition(*partitioning).hint("merge"),
                salting_plan.keys,
            )
            scores = messages.groupBy("neighbour").agg(new_score).toDF("node", "score")
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = checkpoint(scores)
    return scores
