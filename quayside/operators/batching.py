"""Split an ordered queue of loads into batches in parallel, exactly matching a sequential pass.

A batch closes once its total reaches the limit, and the next starts from zero. The excess is not
carried over, so every boundary depends on all earlier ones and no window function can express it.
The queue is therefore range-partitioned and processed in three steps:

1. Compute each range's end state for every possible total of the incoming open batch.
   There are few distinct end states: no more than the loads in one batch, and usually one or two,
   because different start states soon close a batch on the same load and converge.
2. Scan only the end states in order to get the actual start state of every range.
3. Assign batches within each range from its start state.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quayside.operators.ordered import RANGE_COLUMN, RangePartitions, partition_by_range

BYTE_LIMIT = 100_000_000

_MAX_REMAINING_BYTES = np.iinfo(np.int64).max
_BATCH_COLUMNS = ("batch_id", "position", "running_bytes")


class RangeStartState(NamedTuple):
    """The number of closed batches and the size of the open batch at the start of a range."""

    closed: int = 0
    open_bytes: int = 0
    open_loads: int = 0


class RangeEndState(NamedTuple):
    """A range's end state when the incoming batch is at most ``need`` bytes short of the limit."""

    need: int
    closed: int
    open_bytes: int
    open_loads: int


def _compute_running_peaks(
    sizes: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return running totals, their running maxima, and the next batch end for each load.

    The next batch end is the index that closes the following batch, assuming this load closes one.
    A batch always closes on a new maximum, so searching the maxima works even for negative sizes.
    """
    totals = np.cumsum(sizes)
    peaks = np.maximum.accumulate(np.maximum(totals, 0))
    return totals, peaks, np.searchsorted(peaks, peaks + limit)


def compute_end_states(
    sizes: np.ndarray, limit: int, max_remaining_bytes: int
) -> list[RangeEndState]:
    """Return a range's distinct end states by ascending ``need``. The last closes no batch."""
    totals, peaks, next_end = _compute_running_peaks(sizes, limit)
    has_next = next_end < len(sizes)
    last_end = np.where(has_next, next_end, np.arange(len(sizes)))
    batch_counts = has_next.astype(np.int64)
    while not np.array_equal(last_end[last_end], last_end):
        batch_counts = batch_counts + batch_counts[last_end]
        last_end = last_end[last_end]

    prev_peaks = np.concatenate([[0], peaks[:-1]])
    end_states: list[RangeEndState] = []
    for first_end in np.flatnonzero(
        (peaks > prev_peaks) & (prev_peaks < max_remaining_bytes)
    ):
        end = last_end[first_end]
        open_batch = (totals[-1] - totals[end], len(sizes) - 1 - end)
        end_state = RangeEndState(
            peaks[first_end], batch_counts[first_end] + 1, *open_batch
        )
        if end_states and end_states[-1][1:] == end_state[1:]:
            end_states.pop()
        end_states.append(end_state)
    return [*end_states, RangeEndState(_MAX_REMAINING_BYTES, 0, totals[-1], len(sizes))]


def next_start_state(
    start: RangeStartState, end_states: Sequence[RangeEndState], limit: int
) -> RangeStartState:
    """Return the next range's start state, given this range's start and possible end states."""
    end_state = min(
        state for state in end_states if state.need >= limit - start.open_bytes
    )
    carryover = RangeStartState() if end_state.closed else start
    return RangeStartState(
        start.closed + end_state.closed,
        carryover.open_bytes + end_state.open_bytes,
        carryover.open_loads + end_state.open_loads,
    )


def assign_range_batches(
    sizes: np.ndarray, limit: int, start: RangeStartState
) -> tuple[np.ndarray, ...]:
    """Return each load's batch id, and its position and inclusive running total in that batch."""
    totals, peaks, next_end = _compute_running_peaks(sizes, limit)
    end_indices = []
    index = np.searchsorted(peaks, limit - start.open_bytes)
    while index < len(sizes):
        end_indices.append(index)
        index = next_end[index]
    batch_ends = np.array(end_indices, dtype=np.int64)

    indices = np.arange(len(sizes))
    batch = np.searchsorted(batch_ends, indices)
    batch_starts = np.concatenate([[-start.open_loads], batch_ends + 1])
    bytes_before = np.concatenate([[-start.open_bytes], totals[batch_ends]])
    return (
        start.closed + batch,
        indices - batch_starts[batch],
        totals - bytes_before[batch],
    )


def _schema_with_long_columns(df: DataFrame, names: Sequence[str]) -> StructType:
    return StructType([*df.schema, *(StructField(name, LongType()) for name in names)])


def _append_columns(table: pa.Table, names: Sequence[str], columns) -> pa.Table:
    for name, values in zip(names, columns, strict=True):
        table = table.append_column(name, pa.array(values, pa.int64()))
    return table


def _sort_table(table: pa.Table, order_by: Sequence[str]) -> pa.Table:
    return table.sort_by([(name, "ascending") for name in order_by])


def _starts(
    ranges: RangePartitions,
    size_col: str,
    order_by: Sequence[str],
    limit: int,
    by: Sequence[str],
) -> DataFrame:
    """Compute each range's ``RangeStartState`` for split queues, from a few rows per range."""
    range_keys = [RANGE_COLUMN, *by]
    loads = ranges.hot_rows.select(*dict.fromkeys([*range_keys, *order_by, size_col]))
    # Negative sizes can leave an open batch further from the limit than an empty one.
    max_remaining_bytes = limit - (
        loads.where(F.col(size_col) < 0).agg(F.sum(size_col)).first()[0] or 0
    )

    def summarize_range(group: pa.Table) -> pa.Table:
        end_states = compute_end_states(
            _sort_table(group, order_by)[size_col].to_numpy(),
            limit,
            max_remaining_bytes,
        )
        keys = group.select(range_keys).take([0] * len(end_states))
        return _append_columns(keys, RangeEndState._fields, zip(*end_states))

    def resolve_start_states(end_states: pa.Table) -> pa.Table:
        end_states = end_states.sort_by(RANGE_COLUMN)
        offsets = np.unique(end_states[RANGE_COLUMN].to_numpy(), return_index=True)[1]
        values = np.column_stack(
            [end_states[name].to_numpy() for name in RangeEndState._fields]
        )
        starts = [RangeStartState()]
        for range_rows in np.split(values, offsets[1:])[:-1]:
            starts.append(
                next_start_state(
                    starts[-1], [RangeEndState(*row) for row in range_rows], limit
                )
            )
        return _append_columns(
            end_states.select(range_keys).take(offsets),
            RangeStartState._fields,
            zip(*starts),
        )

    keys = loads.select(*range_keys)
    return (
        ranges.gather(loads)
        .groupBy(*range_keys)
        .applyInArrow(
            summarize_range, _schema_with_long_columns(keys, RangeEndState._fields)
        )
        .groupBy(*by)
        .applyInArrow(
            resolve_start_states,
            _schema_with_long_columns(keys, RangeStartState._fields),
        )
    )


def assign_batches(
    loads: DataFrame,
    size_col: str,
    order_by: Sequence[str],
    byte_limit: int = BYTE_LIMIT,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``batch_id``, ``position`` (both zero-based) and ``running_bytes`` to every load.

    Each ``by`` group is batched independently, and its remaining loads form its last batch.
    ``order_by`` must be unique within a group, and neither it nor ``size_col`` may contain nulls.
    """
    if byte_limit <= 0:
        raise ValueError(f"byte_limit must be positive, not {byte_limit}")
    ranges = partition_by_range(loads, by, order_by)
    range_keys = [RANGE_COLUMN, *by]
    partitioned = ranges.gather(ranges.rows)
    if ranges.hot_rows is not None:
        starts = _starts(ranges, size_col, order_by, byte_limit, by).select(
            F.struct("*").alias("_start")
        )
        join_condition = [
            F.col(name).eqNullSafe(F.col("_start")[name]) for name in range_keys
        ]
        partitioned = partitioned.join(F.broadcast(starts), join_condition, "left")
    input_cols = loads.columns

    def add_batch_columns(group: pa.Table) -> pa.Table:
        start_row = (
            group["_start"][0].as_py() if "_start" in group.column_names else None
        )
        start = (
            RangeStartState(*map(start_row.get, RangeStartState._fields))
            if start_row
            else RangeStartState()
        )
        group = _sort_table(group.select(input_cols), order_by)
        return _append_columns(
            group,
            _BATCH_COLUMNS,
            assign_range_batches(group[size_col].to_numpy(), byte_limit, start),
        )

    return partitioned.groupBy(*range_keys).applyInArrow(
        add_batch_columns, _schema_with_long_columns(loads, _BATCH_COLUMNS)
    )
