import pytest
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join, prefilter_join_tables
from tests.support import get_query_plan, values


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: half the rows share one join key and 10% have a null key."""
    join_key = F.when(F.col("id") % 2 == 0, 7).when(
        F.col("id") % 10 != 1, F.col("id") % 500
    )
    return spark.range(0, 8000, 1, 40).select(join_key.alias("key"))


@pytest.fixture
def table(spark):
    return spark.range(800).select(
        (F.col("id") % 400).alias("key"), F.col("id").alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, table, how, as_if_large):
    assert values(lookup_join(rows, table, ["key"], how)) == values(
        rows.join(table, "key", how)
    )


def test_hot_key_is_spread_across_partitions(rows, table, as_if_large):
    joined_df = lookup_join(rows, table, ["key"])
    partition_sizes = values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_prefilter_with_small_input_avoids_shuffle(spark, table):
    _, filtered_df = prefilter_join_tables(
        spark.sql("VALUES 7, 7, NULL AS rows(key)"), ["key"], table
    )
    assert values(filtered_df) == [(7, 7), (7, 407)]
    assert "hashpartitioning" not in get_query_plan(filtered_df)


def test_prefilter_is_skipped_when_input_is_too_large_to_broadcast(
    rows, table, as_if_large
):
    assert prefilter_join_tables(rows, ["key"], table)[1] is table


def test_small_lookup_table_is_broadcast_without_shuffle(rows, table):
    plan = get_query_plan(lookup_join(rows, table, ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
