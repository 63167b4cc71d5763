"""Alert on bucket writes that have no matching notification within the deadline.

A stream-stream join would pair every write of a frequently overwritten key with all its recent
notifications. Instead, notifications are aggregated to the earliest and latest per key and time
bucket, so each write is compared with only two rows. Both streams must arrive in event-time order.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.columns import coalesce_zero
from quayside.functions.keys import INCOMING_PREFIX, key_has_prefix
from quayside.functions.times import timestamp_literal, time_bucket
from quayside.operators.registration import filter_put_events
from quayside.schemas import LISTING, VERSION_KEY, Table
from quayside.sources.state import StreamProgress, StateStore
from quayside.streaming.batches import StreamOptions, exactly_once, for_each_batch
from quayside.workspace import checkpoint_with_metrics

NOTICE_DEADLINE = timedelta(minutes=15)

ALERTS = Table("unannounced_writes", LISTING.columns, key=VERSION_KEY)

# Writes that cannot be evaluated yet, and notifications that may still match a write.
_PENDING_ANNOUNCEMENTS = Table(
    "awaited_announcements",
    {
        "s3_key": "string",
        "time": "timestamp_ntz",
        "s3_size": "bigint",
        "is_write": "boolean",
    },
)


def find_unannounced_writes(
    writes: DataFrame, notices: DataFrame, deadline: timedelta
) -> DataFrame:
    """Return object versions with no notification for their key in ``[time, time + deadline]``."""
    event_time = F.col("time")
    bucket = time_bucket(event_time, deadline)
    # A notification can match writes in its own time bucket or the previous one.
    candidate_buckets = F.posexplode(F.array(bucket, bucket - 1)).alias("ahead", "slot")
    notice_bounds = (
        notices.select("s3_key", "time", candidate_buckets)
        .groupBy("s3_key", "slot")
        .agg(
            F.max(F.when(F.col("ahead") == 0, event_time)).alias("last_in_slot"),
            F.min(F.when(F.col("ahead") == 1, event_time)).alias("first_in_next"),
        )
    )
    has_notice = (F.col("last_in_slot") >= event_time) | (
        F.col("first_in_next") <= event_time + deadline
    )
    return (
        writes.groupBy("s3_key", "time")
        .agg(coalesce_zero(F.max("s3_size")).alias("s3_size"))
        .withColumn("slot", bucket)
        .join(notice_bounds, ["s3_key", "slot"], "left")
        .where(~has_notice.eqNullSafe(True))
        .select("s3_key", event_time.alias("s3_modified"), "s3_size")
    )


def watch_announcements(
    listing: DataFrame,
    events: DataFrame,
    state_root: str,
    options: StreamOptions,
    deadline: timedelta = NOTICE_DEADLINE,
) -> StreamingQuery:
    """Match the write and event streams, appending to ``ALERTS`` as both advance."""
    writes = listing.where(key_has_prefix("s3_key", INCOMING_PREFIX)).select(
        *LISTING.columns, F.lit(True)
    )
    notices = filter_put_events(events).select(
        "s3_key", "received_at", F.lit(None), F.lit(False)
    )
    event_time = F.col("time")
    is_write = F.col("is_write")

    def process_batch(
        state: StateStore, batch: DataFrame, progress: StreamProgress
    ) -> None:
        buffered, max_times = checkpoint_with_metrics(
            batch.unionByName(state.read(_PENDING_ANNOUNCEMENTS)),
            write=F.max(F.when(is_write, event_time)).cast("string"),
            notice=F.max(F.when(~is_write, event_time)).cast("string"),
        )
        is_final = F.lit(False)
        if max_times["write"] and max_times["notice"]:
            latest_write, latest_notice = (
                datetime.fromisoformat(max_times[kind]) for kind in ("write", "notice")
            )
            # No duplicate or matching notification can still arrive for a write before this cutoff.
            is_final = event_time < timestamp_literal(
                min(latest_write, latest_notice - deadline)
            )
        alerts = find_unannounced_writes(
            buffered.where(is_write & is_final), buffered.where(~is_write), deadline
        )
        state.commit(
            insert={ALERTS: alerts},
            replace={_PENDING_ANNOUNCEMENTS: buffered.where(~is_final)},
            progress=progress,
        )

    combined = writes.union(notices).toDF(*_PENDING_ANNOUNCEMENTS.columns)
    return for_each_batch(combined, exactly_once(state_root, process_batch), options)


def flush_pending_writes(
    state: StateStore, deadline: timedelta = NOTICE_DEADLINE
) -> None:
    """Evaluate the remaining pending writes after both streams have permanently stopped."""
    pending = state.read(_PENDING_ANNOUNCEMENTS)
    is_write = F.col("is_write")
    alerts = find_unannounced_writes(
        pending.where(is_write), pending.where(~is_write), deadline
    )
    state.commit(
        insert={ALERTS: alerts},
        replace={_PENDING_ANNOUNCEMENTS: pending.where(~is_write)},
    )
