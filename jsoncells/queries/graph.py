"""Queries on the bipartite graph of authors and the links they posted."""

from pyspark.sql import DataFrame, SparkSession

from jsoncells.operators import centrality, components, similarity
from jsoncells.operators.links import get_author_link_edges
from jsoncells.queries.common import read_records_for_parsing


def similar_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all author pairs with two or more shared links that make up at least 25% of their links."""
    return similarity.find_similar_authors(
        get_author_link_edges(read_records_for_parsing(spark, data_dir))
    )


def author_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group authors into connected components based on shared links."""
    return components.author_link_components(
        get_author_link_edges(read_records_for_parsing(spark, data_dir))
    )


def rank_authors_and_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each author and link using 20 iterations of PageRank."""
    return centrality.rank_authors_and_links(
        get_author_link_edges(read_records_for_parsing(spark, data_dir))
    )
