"""Connected components of the bipartite graph of authors and links.

Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014) shorten every path geometrically until each author points to the smallest author in its component.
After each step, every task also contracts the edges in its own partition, which reduces the number of steps.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsoncells.functions.batched import pickle_module_by_value
from jsoncells.operators.joins import salted_join
from jsoncells.workspace import checkpoint

# Number of Arrow batches a task contracts at a time, which bounds its memory usage.
BATCHES_PER_CONTRACTION = 100


def author_link_components(edges: DataFrame) -> DataFrame:
    """Return ``author, component, n_authors, n_links``, given distinct ``author, link`` pairs.

    Each component is identified by its smallest author.
    """
    edges = checkpoint(edges)
    # Connect each author of a link to the link's smallest author, rather than generating all pairs.
    min_author_per_link = edges.groupBy("link").agg(F.expr("min(author) AS parent"))
    author_edges = checkpoint(
        salted_join(edges, min_author_per_link, ["link"])
        .groupBy("author", "parent")
        .agg(F.expr("count(*) AS n"))
    )
    roots = find_connected_components(
        author_edges.where("author != parent").selectExpr("author AS node", "parent")
    )
    author_components = checkpoint(
        author_edges.groupBy("author")
        .agg(F.expr("sum(if(author = parent, n, 0)) AS links_led"))
        .join(roots.toDF("author", "root"), "author", "left")
        .selectExpr("author", "coalesce(root, author) AS component", "links_led")
    )
    component_sizes = author_components.groupBy("component").agg(
        F.expr("count(*) AS n_authors"), F.expr("sum(links_led) AS n_links")
    )
    return salted_join(author_components, component_sizes, ["component"]).selectExpr(
        "author", "component", "n_authors", "n_links"
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges with ``node > parent``, return an edge from each non-root node to the smallest node in its component."""
    # Contraction repartitions the edges. A second pass costs one shuffle, and often avoids the joins of two star steps.
    edges = _contract_and_checkpoint(_contract_and_checkpoint(edges))
    while not _is_star_forest(edges):
        edges = _contract_and_checkpoint(
            _small_star(_contract_and_checkpoint(_large_star(edges)))
        )
    return edges


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.expr("min(parent) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    with_grandparent = salted_join(
        edges, _min_parent_per_node(edges).toDF("parent", "lowest"), ["parent"], "left"
    )
    return with_grandparent.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    joined = salted_join(edges, _min_parent_per_node(edges), ["node"])
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (name, is_child)"
    )
    violation_flags = endpoints.groupBy("name").agg(
        F.expr("bool_or(is_child) AND count(*) > 1 AS tangled")
    )
    return violation_flags.where("tangled").isEmpty()


def _contract_and_checkpoint(edges: DataFrame) -> DataFrame:
    # Contraction depends on edge order, so sort to keep the output deterministic across task retries.
    sorted_edges = edges.sortWithinPartitions("parent", "node")
    node_type = dict(edges.dtypes)["node"]
    return checkpoint(
        sorted_edges.mapInArrow(
            pickle_module_by_value(_contract_edges),
            f"node {node_type}, parent {node_type}",
        ).distinct()
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of edges with a star forest that has the same connected components."""
    while chunk := list(islice(batches, BATCHES_PER_CONTRACTION)):
        edges = pa.Table.from_batches(chunk)
        nodes = pc.unique(
            pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
        ).sort()
        src, dst = (pc.index_in(column, nodes).to_numpy() for column in edges.columns)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        children = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(children), "parent": nodes.take(root[children])}
        )
