"""Helpers for writing small test tables, reading tables without Spark, and comparing rows."""

from collections import Counter, namedtuple
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jsoncells.queries import catalog

QUERIES = catalog()

_CELL_SCHEMA = {
    "row_key": pa.binary(),
    "family": pa.string(),
    "qualifier": pa.string(),
    "value": pa.string(),
    "version": pa.int64(),
}
TABLE_SCHEMAS = {
    "feed_lines": {
        "file_name": pa.string(),
        "byte_offset": pa.int64(),
        "line": pa.string(),
        "source": pa.string(),
        "fetched_at": pa.timestamp("us"),
    },
    "feed_files": {
        "file_name": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "body": pa.binary(),
    },
    "json_cells": _CELL_SCHEMA,
    "flat_cells": _CELL_SCHEMA,
    "info_cells": _CELL_SCHEMA,
    "link_cells": _CELL_SCHEMA,
    "cell_puts": {
        "put_id": pa.int64(),
        "row_key": pa.binary(),
        "family": pa.string(),
        "qualifier": pa.string(),
        "value": pa.string(),
        "put_at": pa.timestamp("us"),
    },
    "field_routes": {"qualifier": pa.string(), "route": pa.string()},
}


class Dataset:
    """A feed dataset on disk. Each table is an attribute that holds its rows as named tuples."""

    def __init__(self, data_dir: Path):
        self.folder = str(data_dir)

    def __getattr__(self, name):
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return _read_rows(f"{self.folder}/{name}.parquet")


@cache
def _read_rows(path):
    table = pq.read_table(path)
    row_type = namedtuple("row", table.column_names)
    return [row_type(**values) for values in table.to_pylist()]


def write_table(path, name, rows):
    """Write tuples to a single Parquet file using the named table's schema and return the path."""
    schema = pa.schema(TABLE_SCHEMAS[name])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )
    return str(path)


def write_cells(table_dir, rows):
    """Write a cell table that jobs can append to and return its path."""
    write_table(Path(table_dir) / "given.parquet", "json_cells", rows)
    return str(table_dir)


def write_dataset(data_dir, **tables):
    """Write a complete dataset, creating empty tables for any that are omitted."""
    for name in TABLE_SCHEMAS:
        write_table(Path(data_dir) / f"{name}.parquet", name, tables.get(name, []))
    return Dataset(data_dir)


@cache
def result(query, spark, data):
    """Collect a query's rows, caching the result across tests."""
    return query(spark, data.folder).collect()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance."""
    (actual_rows, actual_floats), (expected_rows, expected_floats) = (
        _split_exact_and_floats(actual),
        _split_exact_and_floats(expected),
    )
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert (
        not unexpected and not missing
    ), f"surplus {list(unexpected)[:4]}, missing {list(missing)[:4]}"
    assert actual_floats == pytest.approx(expected_floats, rel=1e-9, abs=0)


def _split_exact_and_floats(rows):
    pairs = []
    for row in rows:
        exact = tuple(
            tuple(v) if isinstance(v, list) else float if isinstance(v, float) else v
            for v in row
        )
        pairs.append((exact, [v for v in row if isinstance(v, float)]))
    pairs.sort(key=repr)
    return Counter(exact for exact, _ in pairs), [
        v for _, floats in pairs for v in floats
    ]
