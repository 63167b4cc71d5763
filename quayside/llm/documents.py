"""Shared helpers for operators on document tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import evaluate_once


def sanitized_text() -> Column:
    """Return ``text`` with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Evaluate a struct once per row, and add or replace a column for each of its fields."""
    temp_name = unique_column_name(df, "result")
    df = df.withColumn(temp_name, evaluate_once(struct_column))
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column, and recompute ``n_chars`` if present."""
    docs = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        return docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs


def ensure_min_partitions(docs: DataFrame) -> DataFrame:
    """Repartition to the default parallelism, but only if ``docs`` has fewer partitions."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism)
        if docs.rdd.getNumPartitions() < parallelism
        else docs
    )
