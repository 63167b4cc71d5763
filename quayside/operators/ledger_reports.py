"""Reports on load backlog, latency and snapshot completeness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import coalesce_zero, sum_if
from quayside.functions.times import micros_between
from quayside.operators.ordered import (
    exact_percentiles,
    nearest_non_null,
    running_count,
    running,
)
from quayside.operators.runs import get_run_entries
from quayside.schemas import (
    INGESTED,
    INGESTING,
    INGESTING_ERROR,
    LOAD_STATUSES,
    READY,
    SUCCEEDED,
)


def backlog_by_table(ledger: DataFrame, tables: DataFrame) -> DataFrame:
    """Report load counts by status and backlog size and age for every table in either input."""
    status = F.col("status")
    modified_at = F.col("s3_modified")
    metrics = {
        "ready_loads": F.count_if(status == READY),
        "ingesting_loads": F.count_if(status == INGESTING),
        "ingested_loads": F.count_if(status == INGESTED),
        "error_loads": F.count_if(status == INGESTING_ERROR),
        "other_loads": F.count_if(~status.isin(*LOAD_STATUSES)),
        "ready_bytes": sum_if(status == READY, "s3_size"),
    }
    totals = ledger.groupBy("table_id").agg(
        *(metric.alias(name) for name, metric in metrics.items()),
        F.min(F.when(status == READY, modified_at)).alias("oldest_ready"),
        F.max(F.when(status == INGESTED, modified_at)).alias("newest_ingested"),
    )
    table_names = tables.select(F.col("id").alias("table_id"), "name")
    return table_names.join(totals, "table_id", "full").fillna(0, list(metrics))


def load_latency(ledger: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute exact latency percentiles per table and day.

    Latency is measured from the S3 write to ledger registration and to publication.
    """
    publish_times = (
        get_run_entries(runs, SUCCEEDED)
        .groupBy(F.col("load_id").alias("id"))
        .agg(F.min("stopped_at").alias("published_at"))
    )
    modified_at = F.col("s3_modified")
    group_cols = ["table_id", "day"]
    latencies = (
        ledger.join(publish_times, "id", "left")
        .select(
            "table_id",
            modified_at.cast("date").alias("day"),
            micros_between(modified_at, F.col("created")).alias("register"),
            micros_between(modified_at, F.col("published_at")).alias("publish"),
        )
        .unpivot(group_cols, ["register", "publish"], "step", "delay")
    )

    def get_step_metric(step: str, column: str) -> Column:
        return F.max(F.when(F.col("step") == step, F.col(column)))

    return (
        exact_percentiles(latencies, [*group_cols, "step"], "delay", p50=50, p95=95)
        .groupBy(*group_cols)
        .agg(
            get_step_metric("register", "value_count").alias("load_count"),
            coalesce_zero(get_step_metric("publish", "value_count")).alias(
                "published_count"
            ),
            *(
                get_step_metric(step, percentile).alias(f"{step}_{percentile}_us")
                for step in ("register", "publish")
                for percentile in ("p50", "p95")
            ),
        )
    )


def snapshot_generations(ledger: DataFrame) -> DataFrame:
    """Number and summarize each table's snapshots in order.

    A snapshot is ``complete`` once all its full-load keys have been ingested.
    """
    is_cdc = F.col("is_cdc")
    full_load_key = F.when(~is_cdc, F.col("s3_key"))
    files = ledger.groupBy("table_id", "snapshot", "is_cdc", full_load_key).agg(
        F.count("*").alias("loads"),
        F.sum("s3_size").alias("bytes"),
        F.bool_or(F.col("status") == INGESTED).alias("is_in"),
    )
    snapshots = files.groupBy("table_id", "snapshot").agg(
        sum_if(~is_cdc, "loads").alias("full_loads"),
        sum_if(is_cdc, "loads").alias("change_loads"),
        F.sum("bytes").alias("total_bytes"),
        F.coalesce(F.bool_and(F.when(~is_cdc, F.col("is_in"))), F.lit(False)).alias(
            "complete"
        ),
    )
    running_aggs = {
        "generation": running_count(),
        "next_snapshot": nearest_non_null(F.col("snapshot")).after(),
    }
    return running(snapshots, ["table_id"], ["snapshot"], **running_aggs).select(
        "table_id",
        "snapshot",
        *running_aggs,
        "full_loads",
        "change_loads",
        "total_bytes",
        "complete",
    )
