"""Process the micro-batches of a stream with exactly-once state updates."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.times import utc_now
from quayside.sources.state import StreamProgress, StateStore


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location, trigger interval and clock for a streaming query.

    With an ``interval`` such as ``"30 seconds"`` the query runs until it is stopped. Without one
    it processes the available input and terminates.
    """

    checkpoint: str
    interval: str | None = None
    clock: Callable[[], datetime] = utc_now


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Force a possibly empty micro-batch on every trigger and query start, without adding rows."""
    rate_reader = stream.sparkSession.readStream.format("rate-micro-batch").option(
        "rowsPerBatch", 1
    )
    return stream.unionByName(
        rate_reader.load().where(F.lit(False)).select(), allowMissingColumns=True
    )


def exactly_once(
    state_root: str, handler: Callable[[StateStore, DataFrame, StreamProgress], object]
) -> Callable[[DataFrame, StreamProgress], None]:
    """Wrap ``handler`` to use the latest state and skip applied batches. It must commit its own progress."""

    def apply_if_new(
        state: StateStore, batch: DataFrame, progress: StreamProgress
    ) -> None:
        if not state.has_applied(progress):
            handler(state, batch, progress)

    def run_in_transaction(batch: DataFrame, progress: StreamProgress) -> None:
        StateStore(batch.sparkSession, state_root).transact(
            apply_if_new, batch, progress
        )

    return run_in_transaction


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, StreamProgress], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch of ``stream``.

    After a restart, Spark may redeliver the last micro-batch. The handler must either be
    idempotent or be wrapped in ``exactly_once``.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it changes only when batch IDs reset.
        query_id = stream.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch, StreamProgress(query_id or options.checkpoint, batch_id))

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.start(checkpointLocation=options.checkpoint)
