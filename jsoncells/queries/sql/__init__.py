"""DuckDB SQL reference implementations that the tests use to cross-check query results.

``NAME.sql`` implements the query of the same name. It reads the dataset's tables as views and may use
the common table expressions in ``shared``.
"""

from importlib.resources import files

_SHARED_CTES = ("current_cells", "records")


def build_statement(name: str) -> str:
    """Build the full SQL statement for a query, including the shared CTEs."""
    shared_ctes = ",\n".join(
        _read_sql_file(f"shared/{cte_name}") for cte_name in _SHARED_CTES
    )
    return f"WITH\n{shared_ctes}\nSELECT * FROM (\n{_read_sql_file(name)}\n)"


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
