"""Deterministic holdout split for model evaluation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from jsoncells.functions.keys import last_byte


@dataclass(frozen=True)
class Evaluation:
    """Accuracy of a model and of a naive baseline on the holdout set."""

    n_cases: int
    model: float | None
    baseline: float | None


def mark_held_out(df: DataFrame) -> DataFrame:
    """Add a ``held_out`` flag that deterministically selects about 20% of the rows by row key."""
    return df.selectExpr("*", f"({last_byte('row_key')} % 5 = 0) IS TRUE AS held_out")
