"""Replay historical data through a streaming job to rebuild its state or test restart recovery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside import storage
from quayside.workspace import scratch_path

DEFAULT_NUM_CHUNKS = 3


def assign_range_chunks(
    rows: DataFrame, order_by: Column, pieces: int = DEFAULT_NUM_CHUNKS
) -> Column:
    """Return a chunk ID that splits ``rows`` about evenly by the numeric or time column ``order_by``."""
    quantiles = [chunk_id / pieces for chunk_id in range(1, pieces)]
    data_type = rows.select(order_by).schema[0].dataType
    bounds = (
        rows.agg(
            F.percentile_approx(order_by, quantiles).cast("array<string>")
        ).first()[0]
        or []
    )
    return sum(
        ((order_by > F.lit(bound).cast(data_type)).cast("int") for bound in bounds),
        F.lit(0),
    )


def assign_hash_chunks(*key_columns: str, pieces: int = DEFAULT_NUM_CHUNKS) -> Column:
    """Return a hash-based chunk ID. Rows with equal ``key_columns`` share a chunk."""
    return F.pmod(F.hash(*key_columns), F.lit(pieces))


class ReplaySource:
    """A table split into chunks that are moved one at a time into a stream's input folder."""

    def __init__(
        self, rows: DataFrame, chunk_id: Column, pieces: int = DEFAULT_NUM_CHUNKS
    ):
        self.pieces = pieces
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._waiting = scratch_path(self._spark, "recording")
        self._inbox = scratch_path(self._spark, "inbox")
        storage.make_folder(self._spark, self._inbox)
        rows.withColumn("piece", chunk_id).write.partitionBy("piece").parquet(
            self._waiting
        )

    @classmethod
    def in_order(
        cls, rows: DataFrame, order_by: str, pieces: int = DEFAULT_NUM_CHUNKS
    ) -> ReplaySource:
        return cls(rows, assign_range_chunks(rows, F.col(order_by), pieces), pieces)

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(self._schema)
        return reader.parquet(
            storage.literal_path(self._inbox), recursiveFileLookup=True
        )

    def deliver(self, chunk_id: int) -> None:
        staged_path = storage.join(self._waiting, f"piece={chunk_id}")
        if storage.exists(self._spark, staged_path):
            storage.move(
                self._spark, staged_path, storage.join(self._inbox, str(chunk_id))
            )


def replay(start_query: Callable[..., StreamingQuery], *sources: ReplaySource) -> None:
    """Replay ``sources`` through the query that ``start_query`` starts on their streams.

    The query terminates after each chunk and restarts from its checkpoint for the next.
    """
    streams = [source.stream() for source in sources]
    for chunk_id in range(max(source.pieces for source in sources)):
        for source in sources:
            source.deliver(chunk_id)
        start_query(*streams).awaitTermination()
