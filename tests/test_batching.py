import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.operators.batching import (
    RangeStartState,
    assign_batches,
    next_start_state,
    assign_range_batches,
    compute_end_states,
)
from quayside.operators.packing import first_fit_decreasing, pack_batches
from quayside.schemas import LEDGER
from quayside.session import create_local_dataframe
from tests.support import reference_batches, frame, load, values


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.integers(-60, 160), min_size=1, max_size=60),
    st.sets(st.integers(1, 59)),
)
def test_batch_assignment_is_independent_of_range_boundaries(sizes, split_points):
    bounds = [
        0,
        *sorted(point for point in split_points if point < len(sizes)),
        len(sizes),
    ]
    max_remaining_bytes = 100 - sum(size for size in sizes if size < 0)
    state, actual = RangeStartState(), []
    for low, high in pairwise(bounds):
        partition = np.array(sizes[low:high])
        actual += zip(*assign_range_batches(partition, 100, state))
        state = next_start_state(
            state, compute_end_states(partition, 100, max_remaining_bytes), 100
        )
    assert actual == reference_batches(sizes, 100)


def test_end_state_count_is_bounded_by_loads_per_batch():
    assert len(compute_end_states(np.full(100_000, 5), 100, 100)) == 20 + 1
    assert (
        len(
            compute_end_states(
                np.random.default_rng(0).integers(0, 60, 100_000), 100, 100
            )
        )
        <= 4
    )


@pytest.mark.parametrize(
    ("sizes", "batches"),
    [
        ([60, 60, 60, 30, 20, 5], [0, 0, 1, 1, 1, 2]),
        ([100, 0, 250, 1], [0, 1, 1, 2]),
        ([], []),
    ],
)
def test_batch_closes_when_limit_is_reached(spark, sizes, batches):
    loads_df = create_local_dataframe(spark, enumerate(sizes), "place int, size bigint")
    actual = values(
        assign_batches(loads_df, "size", ["place"], 100), "place", "batch_id"
    )
    assert actual == list(enumerate(batches))


@pytest.mark.parametrize("by", [[], ["queue"]])
@pytest.mark.parametrize("choices", [[7], [0, 0, 0, 1], [-300, 0, 3, 40, 99, 100, 450]])
def test_parallel_batching_matches_sequential_reference(
    spark, as_if_large, by, choices
):
    rng = random.Random(2)
    rows = [
        (position, rng.choice("aaabc"), rng.choice(choices)) for position in range(1200)
    ]
    queues = defaultdict(list)
    for row in rows:
        queues[row[1] if by else None].append(row)
    expected = [
        row + assignment
        for queue in queues.values()
        for row, assignment in zip(
            queue, reference_batches([row[2] for row in queue], 100)
        )
    ]
    loads_df = create_local_dataframe(
        spark, rng.sample(rows, len(rows)), "place int, queue string, size bigint"
    )
    assert values(assign_batches(loads_df, "size", ["place"], 100, by)) == sorted(
        expected
    )


def test_rejects_non_positive_limit(spark):
    with pytest.raises(ValueError, match="positive"):
        assign_batches(spark.range(1), "id", ["id"], 0)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 130), max_size=80))
def test_packing_leaves_at_most_one_bin_half_empty(sizes):
    bins = defaultdict(list)
    for bin_id, size in zip(
        first_fit_decreasing(np.array(sizes, dtype=np.int64), 100), sizes
    ):
        bins[bin_id].append(size)
    assert all(sum(items) <= 100 or len(items) == 1 for items in bins.values())
    assert sum(sum(items) <= 50 for items in bins.values()) <= 1


def test_sharded_packing_yields_well_filled_batches_with_consecutive_ids(
    spark, as_if_large
):
    rng = random.Random(3)
    sizes = [-5, 0, 1, 2, 9, 26, 34, 51, 100, 101]
    loads = [
        load(n, "a", size=rng.choice(sizes), table_id=n % 5 // 3) for n in range(700)
    ]
    packed = pack_batches(
        frame(spark, LEDGER, loads), 100, loads_per_shard=12
    ).collect()

    assert sorted((row.load_id, row.load_size) for row in packed) == [
        (row["id"], max(row["s3_size"], 0)) for row in loads
    ]
    for table_id in (0, 1):
        batches = defaultdict(list)
        for row in packed:
            if row.table_id == table_id:
                batches[row.batch_no].append(row.load_size)
        assert sorted(batches) == list(range(len(batches)))
        assert all(sum(batch) <= 100 or len(batch) == 1 for batch in batches.values())
        assert sum(sum(batch) <= 50 for batch in batches.values()) <= 1
