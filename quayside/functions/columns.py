"""General helpers for building expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression once per row.

    Spark inlines a column's expression into every filter that uses it, but never inlines generators.
    """
    return F.explode_outer(F.array(value))


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(condition, value).otherwise(0))


def quote_identifier(*parts: str) -> str:
    """Quote an optionally qualified SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def sql_text(value: str) -> str:
    """Return an escaped SQL string literal, safe from Spark's ``${variable}`` substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
