from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quayside.session import many_files
from quayside.workspace import checkpoint, checkpoint_with_metrics, shared_folder
from tests.support import get_query_plan, session_settings, values

OPEN_COST_KEY = "spark.sql.files.openCostInBytes"


def fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_requires_configured_checkpoint_dir_on_cluster():
    assert (
        shared_folder(fake_cluster_session({"spark.checkpoint.dir": "hdfs:///x"}))
        == "hdfs:///x"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(fake_cluster_session({}))


def test_checkpoint_materializes_once_and_returns_metrics(spark):
    random_uuid = F.expr("reflect('java.util.UUID', 'randomUUID') AS value")
    df, metrics = checkpoint_with_metrics(
        spark.range(50).select(random_uuid), highest=F.max("value")
    )
    assert values(df) == values(df)
    assert metrics == {"rows": 50, "highest": values(df, "value")[-1]}


def test_small_checkpoint_is_aggregated_without_shuffle(spark):
    assert "Exchange" not in get_query_plan(
        checkpoint(spark.range(50)).groupBy("id").count()
    )


def test_large_checkpoint_preserves_partitioning(spark, as_if_large):
    df = checkpoint(spark.range(0, 50, 1, 5))
    assert values(df.groupBy(F.spark_partition_id()).count(), "count") == [10] * 5


def test_many_files_restores_config_and_respects_user_override(spark):
    with many_files(spark):
        assert spark.conf.get(OPEN_COST_KEY, None)
    assert spark.conf.get(OPEN_COST_KEY, None) is None
    with session_settings(spark, {OPEN_COST_KEY: "7"}):
        with many_files(spark):
            assert spark.conf.get(OPEN_COST_KEY) == "7"
        assert spark.conf.get(OPEN_COST_KEY) == "7"
