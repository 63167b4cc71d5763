"""Check a published change log for sequence gaps and ordering errors, and summarize activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import coalesce_zero, sum_if
from quayside.functions.times import strict_time
from quayside.operators.changes import (
    DELETE,
    INSERT,
    UPDATE,
    RecordSchema,
    deduplicate_changes,
    parse_seq_number,
)
from quayside.operators.joins import lookup_join
from quayside.operators.ordered import (
    running_max,
    nearest_non_null,
    running_count,
    running,
    total,
)
from quayside.schemas import PARTITION_COLUMNS


def _with_sequence_numbers(changes_df: DataFrame) -> DataFrame:
    sequenced = changes_df.select(
        *PARTITION_COLUMNS, parse_seq_number(F.col("seq")).alias("number")
    )
    return sequenced.where(F.col("number").isNotNull())


def _find_gap_bounds(sequenced: DataFrame) -> DataFrame:
    """Return the sequence numbers immediately ``below`` and ``above`` each gap.

    Numbers are packed into 64-bit bitmaps before the shuffle. A file holds consecutive numbers,
    so this reduces the row count by up to 64x, and a full bitmap has no internal gaps to check.
    """
    bitmaps = sequenced.groupBy(F.expr("number & -64").alias("base")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(number & 63))")).alias("bits")
    )
    max_seq = F.col("base") + F.length(F.bin("bits")) - 1
    bitmaps = running(bitmaps, [], ["base"], previous=running_max(max_seq).before())
    offsets = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda bit: F.bit_get("bits", bit) == 1
    )
    seq_numbers = F.transform(offsets, lambda bit: F.col("base") + bit)
    return (
        bitmaps.where((F.col("bits") != -1) | (F.col("previous") < F.col("base") - 1))
        .select(F.array_prepend(seq_numbers, F.col("previous")).alias("numbers"))
        .select("numbers", F.posexplode("numbers").alias("place", "below"))
        .select("below", F.get("numbers", F.col("place") + 1).alias("above"))
        .where(F.col("above") > F.col("below") + 1)
    )


def sequence_gaps(changes_df: DataFrame) -> DataFrame:
    """Return the ranges of missing sequence numbers, with the files before and after each gap."""
    sequenced = _with_sequence_numbers(changes_df)
    lower_bound = F.col("below")
    upper_bound = F.col("above")
    seq_number = F.col("number")
    gap_bounds = _find_gap_bounds(sequenced).withColumn(
        "number", F.explode(F.array(lower_bound, upper_bound))
    )
    return (
        lookup_join(sequenced, gap_bounds, ["number"])
        .groupBy(
            (lower_bound + 1).alias("gap_from"),
            (upper_bound - 1).alias("gap_to"),
            (upper_bound - lower_bound - 1).alias("missing_count"),
        )
        .agg(
            F.min(F.when(seq_number == lower_bound, F.col("identifier"))).alias(
                "file_before"
            ),
            F.min(F.when(seq_number == upper_bound, F.col("identifier"))).alias(
                "file_after"
            ),
        )
    )


def file_order(changes_df: DataFrame) -> DataFrame:
    """Count the late and resent rows in each change file, relative to all earlier files."""
    sequenced = _with_sequence_numbers(changes_df)
    file_stats = sequenced.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.min("number").alias("min_seq"),
        F.max("number").alias("max_seq"),
    )
    file_stats = running(
        file_stats,
        [],
        PARTITION_COLUMNS,
        place=running_count(),
        earlier_max=running_max(F.col("max_seq")).before(),
    )
    # A row is resent if an earlier file contains its sequence number. Resent rows are never on time.
    first_seen_counts = (
        lookup_join(
            sequenced,
            file_stats.select(*PARTITION_COLUMNS, "place", "earlier_max"),
            PARTITION_COLUMNS,
        )
        .groupBy(
            "number",
            "place",
            (F.col("number") <= F.col("earlier_max")).alias("is_late"),
        )
        .count()
        .groupBy("number")
        .agg(
            *(
                F.min_by(name, "place").alias(name)
                for name in ("place", "is_late", "count")
            )
        )
        .groupBy("place")
        .agg(
            F.sum("count").alias("first_rows"),
            sum_if(~F.col("is_late").eqNullSafe(True), "count").alias("timely_rows"),
        )
    )
    derived_cols = {
        "late_rows": F.col("row_count") - coalesce_zero("timely_rows"),
        "resent_rows": F.col("row_count") - coalesce_zero("first_rows"),
    }
    return (
        file_stats.join(first_seen_counts, "place", "left")
        .withColumns(derived_cols)
        .drop(*first_seen_counts.columns)
    )


def order_violations(
    full_loads: DataFrame, changes_df: DataFrame, layout: RecordSchema
) -> DataFrame:
    """Find inserts of existing records, and updates or deletes of missing records."""
    record_keys = ["snapshot", layout.key]
    operation = F.col("oper")
    prev_event = F.col("previous")
    deduplicated = deduplicate_changes(changes_df, layout)
    # Treat each full-load record as an insert with a null sequence number, which sorts first.
    initial_inserts = full_loads.select(
        *record_keys, F.lit(INSERT).alias("oper")
    ).distinct()
    events = deduplicated.select(
        *record_keys, "seq_number", "identifier", "oper"
    ).unionByName(initial_inserts, allowMissingColumns=True)
    prev_event_agg = nearest_non_null(F.struct("seq_number", "oper")).before()

    record_exists = F.coalesce(prev_event["oper"] != DELETE, F.lit(False))
    violation = (
        F.when(record_exists & (operation == INSERT), "insert_of_present")
        .when(~record_exists & (operation == UPDATE), "update_of_absent")
        .when(~record_exists & (operation == DELETE), "delete_of_absent")
    )
    return (
        running(events, record_keys, ["seq_number"], previous=prev_event_agg)
        .where(F.col("seq_number").isNotNull() & violation.isNotNull())
        .select(
            layout.key,
            "seq_number",
            *PARTITION_COLUMNS,
            violation.alias("violation"),
            prev_event["seq_number"].alias("previous_seq"),
        )
    )


def daily_activity(changes_df: DataFrame, layout: RecordSchema) -> DataFrame:
    """Summarize each day's operations, changed records, most-changed key and cumulative growth."""
    operations = {"inserts": INSERT, "updates": UPDATE, "deletes": DELETE}
    record_stats = (
        deduplicate_changes(changes_df, layout)
        .groupBy(strict_time(F.col("timestamp")).cast("date").alias("day"), layout.key)
        .agg(
            F.count("*").alias("changes"),
            *(
                F.count_if(F.col("oper") == operation).alias(name)
                for name, operation in operations.items()
            ),
        )
        .where(F.col("day").isNotNull())
    )
    daily_stats = record_stats.groupBy("day").agg(
        *(F.sum(name).alias(name) for name in operations),
        F.count("*").alias("changed_ids"),
        F.min_by(layout.key, F.struct(-F.col("changes"), layout.key)).alias(
            "busiest_id"
        ),
    )
    return running(
        daily_stats, [], ["day"], net_growth=total(F.col("inserts") - F.col("deletes"))
    )
