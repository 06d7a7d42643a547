"""Scalar expression builders.

Most functions here take and return Spark SQL expression strings, so they can be composed and passed
directly to ``selectExpr``, ``where`` or ``F.expr``. Arguments must be column names or other
expressions, never data values.
"""
