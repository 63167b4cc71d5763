"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Near duplicates are found by joining on deletion variants, using only built-in Spark functions.
Lines are shuffled as hashes, and as text only if they largely overlap with another line. Each key
group is reduced to its earliest member and then joined back, which avoids generating all pairs
within a group and lets adaptive query execution split the joins on skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.deletion_variants import DeletionNeighbourhood
from quayside.llm.documents import unique_column_name, with_text
from quayside.llm.steps import checkpoint_step, checkpoint_step_with_metrics


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_chars: int = 20,
    count_as: str | None = None,
) -> DataFrame:
    """Remove the lines reported by ``find_duplicate_lines`` from each ``text``.

    If set, ``count_as`` names a column for the number of lines removed. The remaining lines are
    rejoined in order, and every row is kept even if its text becomes empty. Null texts stay null.
    """
    duplicates_col = unique_column_name(docs, "_repeats")
    duplicates = find_duplicate_lines(docs, max_edits, min_chars).groupBy("document")
    duplicates = checkpoint_step(
        duplicates.agg(F.collect_set("line_no").alias(duplicates_col))
    )
    df = docs.join(duplicates, _document_key() == duplicates["document"], "left").drop(
        duplicates["document"]
    )

    def remove_duplicates(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), duplicates_col
        )
        return F.array_join(
            F.transform(retained_indices, lambda line_no: lines[line_no]), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once instead of once per line.
    deduped_text = F.transform(F.array(_lines()), remove_duplicates)[0]
    df = with_text(
        df,
        F.when(F.col(duplicates_col).isNull(), F.col("text")).otherwise(deduped_text),
    )
    if count_as:
        df = df.withColumn(count_as, F.coalesce(F.array_size(duplicates_col), F.lit(0)))
    return df.drop(duplicates_col)


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 20
) -> DataFrame:
    """Return the ``document`` and zero-based ``line_no`` of each duplicate line.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls first), then by position. A line
    is a duplicate if it equals an earlier line, or if both have at least ``min_chars`` characters
    and are within ``max_edits`` insertions, deletions or substitutions. The earlier line may itself
    be a duplicate. Blank lines are ignored.

    ``document`` is a struct of the id and a text hash, which also breaks ties between texts with
    the same id. Rows that match on both count as one document, not as duplicates of each other.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and less than min_chars")
    neighbourhood = DeletionNeighbourhood(max_edits)
    line, line_length = F.col("line"), F.col("chars")
    lines_df = checkpoint_step(
        docs.select(_document_key().alias("document"), "text")
        .select("document", F.posexplode_outer(_lines()).alias("line_no", "line"))
        .where((F.ascii(line) > ord(" ")) | line.rlike(r"\S"))
        .withColumn("chars", F.length(line))
        .select(
            F.struct("document", "line_no").alias("place"),
            # A 128-bit hash makes collisions negligible for any corpus.
            F.xxhash64(line).alias("high"),
            F.xxhash64(line_length, line).alias("low"),
            F.when(
                line_length >= min_chars, neighbourhood.widest_keys(line, line_length)
            ).alias("keys"),
        )
    )
    distinct_df = checkpoint_step(
        lines_df.groupBy("high", "low").agg(
            F.min("place").alias("place"),
            F.first("keys").alias("keys"),
            F.count("*").alias("n"),
        )
    )
    first_seen_df = distinct_df.where(F.col("n") > 1).select(
        "high", "low", F.col("place").alias("first")
    )
    duplicates_df = lines_df.join(first_seen_df, ["high", "low"]).where(
        F.col("place") != F.col("first")
    )
    duplicates_df = duplicates_df.select("place")
    if max_edits:
        duplicates_df = duplicates_df.union(
            _find_near_duplicate_lines(docs, distinct_df, neighbourhood)
        )
    return duplicates_df.select("place.*")


def _find_near_duplicate_lines(
    docs: DataFrame, distinct_df: DataFrame, neighbourhood: DeletionNeighbourhood
) -> DataFrame:
    """Return the first ``place`` of each distinct line within the edit limit of an earlier line."""
    widest_cells_df = distinct_df.select(
        "place", F.posexplode("keys").alias("cell", "key")
    )
    lines_df, metrics = checkpoint_step_with_metrics(
        _with_lines(
            _find_shared_cells(widest_cells_df.withColumn("can_lead", F.lit(True))),
            docs,
            neighbourhood,
        ),
        longest=F.max(F.length("line")),
    )
    *narrowing_steps, final_step = neighbourhood.narrowing_steps(
        metrics["longest"] or 0
    )
    for step in narrowing_steps:
        cells_df = _find_shared_cells(
            checkpoint_step(neighbourhood.divided(lines_df, step))
        )
        lines_df = checkpoint_step(cells_df.join(lines_df.drop("cells"), "place"))

    variants_df = checkpoint_step(neighbourhood.divided(lines_df, final_step))
    groups_df = variants_df.groupBy("key").agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    matches_df = variants_df.join(
        checkpoint_step(groups_df.where(F.col("n") > 1)), "key"
    )
    matches_df = matches_df.where(F.col("place") != F.col("first"))
    earlier_lines_df = lines_df.select(
        F.col("place").alias("first"), F.col("line").alias("earlier")
    )
    return (
        matches_df.groupBy("place", "first")
        .agg(F.min("cell").alias("variant"))
        .join(lines_df, "place")
        .join(earlier_lines_df, "first")
        .where(
            neighbourhood.is_within_bound(
                F.col("line"), F.col("earlier"), F.col("variant")
            )
        )
        .select("place")
    )


def _find_shared_cells(cells_df: DataFrame) -> DataFrame:
    """For each ``place``, collect the ``cells`` whose key is shared with another line."""
    is_shared = (F.count("*") > 1) & F.bool_or("can_lead")
    shared_keys_df = checkpoint_step(
        cells_df.groupBy("key").agg(is_shared.alias("is_shared")).where("is_shared")
    )
    cells_df = cells_df.join(shared_keys_df, "key", "left_semi")
    return cells_df.groupBy("place").agg(F.collect_list("cell").alias("cells"))


def _with_lines(
    candidates_df: DataFrame, docs: DataFrame, neighbourhood: DeletionNeighbourhood
) -> DataFrame:
    """Look up the ``line`` at each ``place`` and resolve its widest-cell indices to cells."""
    entry = F.struct("place.line_no", "cells")
    candidates_df = checkpoint_step(
        candidates_df.groupBy("place.document").agg(
            F.collect_list(entry).alias("entries")
        )
    )
    widest_cells = F.array(*neighbourhood.widest_cells(F.length("line")))
    return (
        docs.select(_document_key().alias("document"), "text")
        .join(candidates_df, "document")
        .select("document", "entries", _lines().alias("lines"))
        .select("document", "lines", F.inline("entries"))
        .select(
            F.struct("document", "line_no").alias("place"),
            F.col("lines")[F.col("line_no")].alias("line"),
            "cells",
        )
        .distinct()
        .withColumn("cells", F.transform("cells", lambda index: widest_cells[index]))
    )


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _lines() -> Column:
    return F.split("text", "\n")
