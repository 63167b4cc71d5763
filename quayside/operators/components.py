"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of iterations
is logarithmic in the longest path, and no node's neighbourhood is collected in a single task.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.operators.joins import lookup_join
from quayside.workspace import checkpoint, checkpoint_with_metrics, shared_folder

# A checkpoint inherits Spark's size estimate, which every join squares. After a dozen iterations,
# the estimate would take longer to compute than the iteration itself. Writing the edges to storage
# and reading them back resets it to the actual size.
_PASSES_PER_MATERIALIZATION = 3


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``root``, the minimum node in its component.

    ``input_edges`` has two columns, one per endpoint. Root nodes get no output row.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = checkpoint(edges.where(F.col("node") != F.col("root")).distinct())
    for iteration in count(1):
        edges, large_star_updates = _large_star(edges)
        edges, small_star_updates = _small_star(edges)
        if not large_star_updates and not small_star_updates:
            return edges
        if iteration % _PASSES_PER_MATERIALIZATION == 0:
            edges = _materialize_edges(edges)


def _materialize_edges(edges: DataFrame) -> DataFrame:
    spark = edges.sparkSession
    with storage.TemporaryFolder(spark, shared_folder(spark)) as folder:
        path = storage.join(folder, "edges")
        edges.write.parquet(path)
        return checkpoint(spark.read.parquet(storage.literal_path(path)))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> tuple[DataFrame, int]:
    """Connect each node's larger neighbours to its minimum neighbour.

    Returns the new edges and the number of edges updated.
    """
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined, metrics = checkpoint_with_metrics(
        lookup_join(edges, min_neighbours, ["root"], "left"), moved=F.count("lowest")
    )
    return (
        joined.select("node", F.coalesce("lowest", "root").alias("root")),
        metrics["moved"],
    )


def _small_star(edges: DataFrame) -> tuple[DataFrame, int]:
    """Connect each node and its smaller neighbours to its minimum neighbour.

    Returns the new edges and the number of edges updated.
    """
    is_moved = F.col("root") != F.col("lowest")
    node = F.when(is_moved, F.col("root")).otherwise(F.col("node"))
    edges, metrics = checkpoint_with_metrics(
        lookup_join(edges, _find_min_neighbours(edges), ["node"])
        .groupBy(node.alias("node"), F.col("lowest").alias("root"))
        .agg(F.bool_or(is_moved).alias("is_moved")),
        moved=F.count_if("is_moved"),
    )
    return edges.drop("is_moved"), metrics["moved"]
