import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.operators.ordered import (
    RANGE_COLUMN,
    exact_percentiles,
    running_max,
    partition_by_range,
    nearest_non_null,
    running,
    total,
)
from quayside.session import create_local_dataframe
from tests.support import get_query_plan, values

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: about half share one group, with a long run of nulls in the middle."""
    rng = random.Random(1)
    groups = [
        rng.choice([None, "a", "z", str(rng.randrange(90)), *["hot"] * 4])
        for _ in range(900)
    ]
    return [
        (
            group,
            index,
            None if 200 < index < 700 else rng.choice([None, rng.randint(-9, 9)]),
        )
        for index, group in enumerate(groups)
    ]


@pytest.fixture
def given(spark, rows):
    return create_local_dataframe(spark, rows, "grp string, place int, value int")


@pytest.mark.parametrize("by", [["grp"], []])
def test_running_aggregates_match_window_functions(given, by):
    value = F.col("value")
    window = Window.partitionBy(*by).orderBy("place")
    cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    cases = {
        "total": (total(value), F.sum(value).over(cumulative)),
        "total_before": (total(value).before(), F.sum(value).over(preceding)),
        "total_after": (total(value).after(), F.sum(value).over(following)),
        "total_overall": (
            total(value).overall(),
            F.sum(value).over(Window.partitionBy(*by)),
        ),
        "highest_before": (running_max(value).before(), F.max(value).over(preceding)),
        "latest": (nearest_non_null(value), F.last(value, True).over(cumulative)),
        "previous": (
            nearest_non_null(value).before(),
            F.last(value, True).over(preceding),
        ),
        "following": (
            nearest_non_null(value).after(),
            F.first(value, True).over(following),
        ),
    }
    actual_df = running(
        given, by, ["place"], **{name: agg for name, (agg, _) in cases.items()}
    )
    expected_df = given.withColumns(
        {name: column for name, (_, column) in cases.items()}
    )
    assert values(actual_df) == values(expected_df)


def test_running_aggregates_can_be_chained_after_filter(given):
    has_value = F.col("value").isNotNull()
    totals_df = running(given, [], ["place"], first=total(F.col("value")))
    actual_df = running(
        totals_df.where(has_value), [], ["place"], again=total(F.col("value"))
    )
    assert values(actual_df, "place", "again") == values(
        totals_df.where(has_value), "place", "first"
    )


def test_skewed_group_is_spread_across_range_partitions(given):
    sizes = values(
        partition_by_range(given, ["grp"], ["place"])
        .rows.groupBy(RANGE_COLUMN)
        .count(),
        "count",
    )
    assert max(sizes) < sum(sizes) / 5


def test_range_partitioning_splits_group_at_microsecond_precision(spark):
    time_expr = "TIMESTAMP_NTZ '2024-03-10 02:30:00' + make_dt_interval(0, 0, 0, id / 1e6) AS time"
    df = spark.range(900).selectExpr("'🧪\"' AS key", time_expr)
    sizes = values(
        partition_by_range(df, ["key"], ["time"]).rows.groupBy(RANGE_COLUMN).count(),
        "count",
    )
    assert max(sizes) < sum(sizes) / 5


def test_plan_has_constant_range_boundaries_and_single_shuffle(given):
    plan = get_query_plan(running(given, ["grp"], ["place"], sum=total(F.col("value"))))
    assert "from_json" not in plan and "rangepartitioning" not in plan
    assert plan.count("shufflepartitionidpassthrough") == 1


def test_exact_percentiles_use_nearest_rank(given, rows):
    expected = {}
    for group in {row[0] for row in rows}:
        if sorted_values := sorted(
            v for g, _, v in rows if g == group and v is not None
        ):
            ranks = (
                math.ceil(percentile * len(sorted_values) / 100)
                for percentile in (50, 95)
            )
            expected[group] = (
                len(sorted_values),
                *(sorted_values[rank - 1] for rank in ranks),
            )
    actual_df = exact_percentiles(given, ["grp"], "value", p50=50, p95=95)
    assert {row[0]: row[1:] for row in values(actual_df)} == expected
