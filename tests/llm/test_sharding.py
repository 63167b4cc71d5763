from collections import Counter

import pytest
from pyspark.sql import functions as F

from quayside.llm import queries
from quayside.llm.__main__ import main
from quayside.llm.sharding import ShardTable, assign_shards, write_shards
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from tests.support import get_query_plan, values


def test_slots_are_distributed_evenly_across_shards():
    slot_counts = Counter(ShardTable.fill(100, 10_007).owners)
    assert sorted(slot_counts) == list(range(100))
    assert set(slot_counts.values()) == {100, 101}


def test_slots_are_distributed_by_shard_weight():
    assert Counter(ShardTable.fill({3: 1, 9: 4}, 101).owners) == {3: 21, 9: 80}


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = ShardTable.fill(50).owners
    after = ShardTable.fill({shard: 1 for shard in range(50) if shard != 17}).owners
    assert sum(old != new for old, new in zip(before, after) if old != 17) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, slots", [(0, 7), (8, 7), (2, 9), (1, 1), (2, 2**31 - 1)]
)
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        ShardTable.fill(shards, slots)


def test_edge_case_rows_are_assigned_to_slot_owner(spark):
    shard_table = ShardTable.fill(5, 101)
    rows = assign_shards(
        with_conflicting_columns(documents(spark, edge_case_rows())), shard_table
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(edge_case_rows())
    assert all(row.shard == shard_table.owners[row.slot] for row in rows)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert not assign_shards(documents(spark, []), shard_table).collect()


def test_duplicate_texts_are_sharded_evenly_and_all_written(spark, tmp_path):
    docs = spark.range(8000).select(
        F.col("id").alias("doc_id"), F.lit("same").alias("text")
    )
    write_shards(assign_shards(docs, ShardTable.fill(4)), str(tmp_path / "shards"))
    shard_sizes = values(
        spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count(), "count"
    )
    assert sum(shard_sizes) == 8000 and len(shard_sizes) == 4 and shard_sizes[0] > 1850


def test_query_plan_has_no_shuffle_or_python_execution(spark, tables):
    sharded_df = queries.document_shards(spark, tables)
    plan = get_query_plan(sharded_df)
    assert "BroadcastHashJoin" in plan
    assert not any(
        keyword in plan for keyword in ("hashpartitioning", "Python", "Arrow", "RDD")
    )
    assert sharded_df.count() == queries.read_documents(spark, tables).count()


def test_cli_writes_job_output(spark, tables, tmp_path):
    main(["document_shards", "--tables", tables, "--output", str(tmp_path / "result")])
    assert "shard" in spark.read.parquet(str(tmp_path / "result")).columns
