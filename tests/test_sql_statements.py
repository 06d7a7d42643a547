"""Every query with a SQL equivalent matches the result of running that SQL in DuckDB."""

import duckdb
import pytest

from jsoncells.queries import sql
from tests.support.data import TABLE_SCHEMAS, QUERIES, assert_same_rows, result


@pytest.mark.parametrize("name", sql.names())
@pytest.mark.parametrize("dataset", ["odd", "sample"])
def test_matches_duckdb(spark, request, dataset, name):
    data = request.getfixturevalue(dataset)
    rows = result(QUERIES[name], spark, data)
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(f"{data.folder}/{table}.parquet").create_view(table)
        expected = conn.sql(sql.build_statement(name))
        assert list(rows[0].asDict()) == expected.columns
        assert_same_rows(rows, expected.fetchall())
