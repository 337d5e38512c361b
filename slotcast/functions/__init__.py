"""Scalar functions.

Each takes Spark SQL expression strings, usually column names, and returns an expression string.
They can be nested and passed to ``selectExpr``, ``where``, ``spark.sql`` and, via ``exprs``,
``agg``. All use built-in expressions that support whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions such as ``"count(*) AS flights"`` to Columns."""
    return [F.expr(expression) for expression in expressions]
