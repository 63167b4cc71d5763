"""Skew-tolerant running aggregates, nearest non-null values and percentiles.

A window function sends each group to a single task, which fails when one table, key or record
accounts for a large share of the rows. This module detects such hot groups by sampling and splits
them into evenly sized ranges, one per task. Windows are evaluated within each range, and carry
values from the group's other ranges are joined on afterwards. All other groups are left unsplit.
The rows are shuffled once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import get_rows_per_task, get_shuffle_partitions
from quayside.workspace import checkpoint_with_metrics

RANGE_COLUMN = "_range"

_MAX_ROWS_PER_RANGE = 5_000_000
_SAMPLE_PER_RANGE = 200
_MAX_SAMPLE = 1_000_000
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
# "after" uses a preceding frame in descending order, which Spark can compute in a single pass.
_FRAME_END = {
    "through": 0,
    "before": -1,
    "after": -1,
    "overall": Window.unboundedFollowing,
}


def _last_value(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate. The default frame spans the group's first row to the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    reach: Literal["through", "before", "after", "overall"] = "through"

    def before(self) -> RunningAggregate:
        """Return this aggregate over the rows preceding the current row."""
        return replace(self, reach="before")

    def after(self) -> RunningAggregate:
        """Return this aggregate over the rows following the current row."""
        return replace(self, reach="after")

    def overall(self) -> RunningAggregate:
        """Return this aggregate over all rows in the group."""
        return replace(self, reach="overall", combine=F.coalesce)

    def over(self, by: Sequence[str], order: Sequence[str]) -> Column:
        """Return the aggregate as a standard window expression."""
        direction = F.desc if self.reach == "after" else F.asc
        window = Window.partitionBy(*by).orderBy(*map(direction, order))
        frame = window.rowsBetween(Window.unboundedPreceding, _FRAME_END[self.reach])
        return self.aggregate(self.value).over(frame)

    def subtotal(self, order: Sequence[str]) -> Column:
        """Return the partial aggregate for one range. The input does not need to be sorted."""
        if self.aggregate is not _last_value:
            return self.aggregate(self.value)
        min_or_max_by = F.min_by if self.reach == "after" else F.max_by
        return min_or_max_by(
            self.value, F.when(self.value.isNotNull(), F.struct(*order))
        )

    def carry(self, subtotal: Column, by: Sequence[str]) -> Column:
        """Return the value carried into a range, computed from its group's subtotals."""
        reach = "before" if self.reach == "through" else self.reach
        return replace(self, value=subtotal, reach=reach).over(by, [RANGE_COLUMN])


def total(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda carry, local: F.coalesce(carry + local, carry, local)
    )


def running_count() -> RunningAggregate:
    return total(F.lit(1))


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def nearest_non_null(value: Column) -> RunningAggregate:
    """Return an aggregate for the nearest non-null value in the frame."""
    return RunningAggregate(
        value, _last_value, lambda carry, local: F.coalesce(local, carry)
    )


@dataclass(frozen=True)
class RangePartitions:
    """Checkpointed ``rows`` with a zero-based range ID in ``RANGE_COLUMN``.

    Range IDs are non-decreasing in each group's sort order. ``hot_rows`` holds the rows of groups
    that are split across ranges, or None if there are none. There are at most four such groups per
    range, regardless of data size.
    """

    rows: DataFrame
    count: int
    hot_rows: DataFrame | None = None

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` into one partition per range."""
        return (
            rows.repartitionById(self.count, RANGE_COLUMN) if self.count > 1 else rows
        )


def partition_by_range(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> RangePartitions:
    """Checkpoint ``rows`` and assign them to balanced ranges, splitting hot groups by ``order``."""
    rows, metrics = checkpoint_with_metrics(rows)
    spark = rows.sparkSession
    num_rows = metrics["rows"]
    parallelism = min(
        math.ceil(num_rows / get_rows_per_task(spark)), get_shuffle_partitions(spark)
    )
    num_ranges = max(parallelism, math.ceil(num_rows / _MAX_ROWS_PER_RANGE))
    if num_ranges <= 1:
        return RangePartitions(
            rows.coalesce(1).withColumn(RANGE_COLUMN, F.spark_partition_id()), 1
        )

    # Hash collisions are harmless: colliding groups are just partitioned together.
    group_hash = F.xxhash64(F.lit(0), *by)
    sort_key = F.struct(group_hash.alias("_group"), *order)
    hash_bucket = F.pmod(group_hash, F.lit(num_ranges)).cast("int")
    hot_groups, bounds = _sample_range_bounds(
        rows.select(sort_key.alias("key")), num_rows, num_ranges
    )
    if not hot_groups:
        return RangePartitions(rows.withColumn(RANGE_COLUMN, hash_bucket), num_ranges)
    is_hot = group_hash.isin(hot_groups)
    rows = rows.withColumn(
        RANGE_COLUMN,
        F.when(is_hot, _bisect_bounds(sort_key, bounds, num_ranges)).otherwise(
            hash_bucket
        ),
    )
    return RangePartitions(rows, num_ranges, rows.where(is_hot))


def _sample_range_bounds(
    keys: DataFrame, num_rows: int, num_ranges: int
) -> tuple[list[int], Column]:
    """Sample ``keys`` to find hot groups, meaning those larger than a quarter of a range.

    Returns their hashes and a constant array of bounds that split them into ``num_ranges`` ranges.
    """
    sample_size = min(num_rows, num_ranges * _SAMPLE_PER_RANGE, _MAX_SAMPLE)
    hot_sample = (
        keys.sample(sample_size / num_rows, seed=0)
        .repartition(1)
        .groupBy("key._group")
        .agg(F.collect_list("key").alias("keys"))
        .where(F.size("keys") > sample_size / num_ranges / 4)
        .agg(
            F.collect_list("_group").alias("groups"),
            F.sort_array(F.flatten(F.collect_list("keys"))).alias("keys"),
        )
    )
    bounds_sql = f"transform(sequence(1L, {num_ranges - 1}), n -> get(keys, int(n * size(keys) div {num_ranges})))"
    hot_groups, bounds_json = hot_sample.select(
        "groups", F.to_json(F.expr(bounds_sql), _LOSSLESS_JSON_OPTIONS)
    ).first()
    return hot_groups, F.sort_array(
        F.from_json(
            F.lit(bounds_json),
            hot_sample.schema["keys"].dataType,
            _LOSSLESS_JSON_OPTIONS,
        )
    )


def _bisect_bounds(key: Column, bounds: Column, num_ranges: int) -> Column:
    """Count the ``bounds`` less than or equal to ``key`` using binary search.

    ``bounds`` must be sorted and have fewer than ``num_ranges`` elements.
    """
    steps = [2**power for power in reversed(range((num_ranges - 1).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def running(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over each ``by`` group in ascending ``order``.

    An aggregate over an empty frame is null. ``order`` should be unique within a group, since tied
    rows are assigned to the same range.
    """
    ranges = partition_by_range(rows, by, order)
    window_columns = {
        name: agg.over([RANGE_COLUMN, *by], order) for name, agg in aggregates.items()
    }
    result = ranges.gather(ranges.rows).withColumns(window_columns)
    if ranges.hot_rows is not None:
        carry_values = _compute_carry_values(ranges.hot_rows, by, order, aggregates)
        carry = F.col("_carry")
        join_condition = [
            F.col(name).eqNullSafe(carry[name]) for name in (RANGE_COLUMN, *by)
        ]
        result = result.join(
            F.broadcast(carry_values), join_condition, "left"
        ).withColumns(
            {
                name: agg.combine(carry[name], F.col(name))
                for name, agg in aggregates.items()
            }
        )
    return result.drop(RANGE_COLUMN, "_carry")


def _compute_carry_values(
    hot_rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute carry values per hot group and range. The result has only a few rows per range."""
    subtotal_columns = (
        agg.subtotal(order).alias(name) for name, agg in aggregates.items()
    )
    carry_columns = (
        agg.carry(F.col(name), by).alias(name) for name, agg in aggregates.items()
    )
    range_subtotals = hot_rows.groupBy(RANGE_COLUMN, *by).agg(*subtotal_columns)
    return range_subtotals.select(
        F.struct(RANGE_COLUMN, *by, *carry_columns).alias("_carry")
    )


def exact_percentiles(
    rows: DataFrame, by: Sequence[str], value: str, **percentiles: int
) -> DataFrame:
    """Return one row per group, with its ``value_count`` and one column per named percentile.

    Uses the nearest-rank method: percentile p of n values is the value at rank
    ``ceil(p * n / 100)``. Nulls are ignored.
    """
    value_counts = rows.where(F.col(value).isNotNull()).groupBy(*by, value).count()
    cumulative_count = total(F.col("count"))
    ranked = running(
        value_counts,
        by,
        [value],
        rank=cumulative_count,
        size=cumulative_count.overall(),
    )
    return ranked.groupBy(*by).agg(
        F.max("size").alias("value_count"),
        *(
            F.min(
                F.when(F.col("rank") * 100 >= F.col("size") * percent, F.col(value))
            ).alias(name)
            for name, percent in percentiles.items()
        ),
    )
