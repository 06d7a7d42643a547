"""Reports on links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsoncells.functions.text import extract_host, parse_utc_timestamp
from jsoncells.operators.counts import count_by_key
from jsoncells.operators.ranking import top_k_per_group
from jsoncells.operators.records import get_current_string_fields


def count_by_host(links: DataFrame) -> DataFrame:
    """Count rows and distinct links per ``host``, including null hosts, from a scan of a link column."""
    return (
        count_by_key(links, "value")
        .groupBy(F.expr(f"{extract_host('value')} AS host"))
        .agg(F.expr("sum(n) AS n_rows"), F.expr("count(*) AS n_links"))
    )


def top_links_per_day(writes: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` links per posting day, ranked by distinct authors and then by record count."""
    posts = get_current_string_fields(writes, ["author", "link", "posted"])
    counts = (
        posts.selectExpr(
            f"date({parse_utc_timestamp('posted')}) AS day", "link", "author"
        )
        .where("day IS NOT NULL")
        .groupBy("day", "link")
        .agg(
            F.expr("count(DISTINCT author) AS n_authors"),
            F.expr("count(*) AS n_records"),
        )
    )
    top_links = top_k_per_group(
        counts, ["day"], [F.desc("n_authors"), F.desc("n_records"), "link"], k
    )
    return top_links.selectExpr("day", "position", "link", "n_authors", "n_records")


def get_author_link_edges(writes: DataFrame) -> DataFrame:
    """Return the distinct ``author, link`` pairs in the current records as an edge list."""
    return (
        get_current_string_fields(writes, ["author", "link"])
        .selectExpr("author", "link")
        .distinct()
    )
