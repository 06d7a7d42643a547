import duckdb
import pytest

from jsoncells.llm import queries, sql
from tests.llm.support import SAMPLE_DIR
from tests.support.data import assert_same_rows


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.nearest_embeddings, sql.NEAREST_EMBEDDINGS),
        (queries.quality_verdicts, sql.QUALITY_VERDICTS),
        (queries.near_duplicate_components, sql.NEAR_DUPLICATE_COMPONENTS),
    ],
    ids=["search", "quality", "near_duplicates"],
)
def test_query_matches_duckdb_reference(spark, query, statement):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{SAMPLE_DIR}/{table}.parquet").create_view(table)
    expected = connection.sql(statement)
    actual = query(spark, SAMPLE_DIR)
    assert actual.columns == expected.columns
    assert_same_rows(actual.collect(), expected.fetchall())
