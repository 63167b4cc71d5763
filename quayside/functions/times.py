"""Timestamp helpers. All timestamps are naive UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SNAPSHOT_FORMAT = "%Y%m%d%H%M%S"

_EPOCH = datetime(1970, 1, 1)
_STRICT_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive inputs are assumed to be UTC."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    return F.lit(as_utc(dt).isoformat()).cast("timestamp_ntz")


def settle_cutoff(now: datetime, settle_delay: timedelta) -> Column:
    """Return the timestamp before which a file must have been written to count as settled."""
    return timestamp_literal(now - settle_delay)


def format_snapshot(time: Column) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss``.

    Avoids ``date_format``, which uses the session time zone and shifts timestamps in a DST gap.
    """
    return F.translate(F.substring(time.cast("string"), 1, 19), "-: ", "")


def strict_time(text: Column) -> Column:
    """Parse ``text`` strictly as ``yyyy-MM-dd HH:mm:ss``, or return null if invalid."""
    return F.when(text.rlike(_STRICT_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact duration from ``start`` to ``end`` in seconds, as a decimal."""
    return (end - start).cast("decimal(18, 6)")


def micros_between(start: Column, end: Column) -> Column:
    return (seconds_between(start, end) * 1_000_000).cast("bigint")


def epoch_micros(time: Column) -> Column:
    return micros_between(timestamp_literal(_EPOCH), time)


def time_bucket(time: Column, width: timedelta) -> Column:
    """Return the bucket index for ``time``, with ``width`` truncated to whole seconds."""
    epoch_seconds = F.floor(seconds_between(timestamp_literal(_EPOCH), time)).cast(
        "bigint"
    )
    return F.floor(epoch_seconds / int(width.total_seconds()))


def ceil_to_interval(time: Column, interval: timedelta) -> Column:
    """Round ``time`` up to the nearest multiple of ``interval``."""
    offset_micros = F.pmod(-epoch_micros(time), F.lit(interval // timedelta.resolution))
    return time + offset_micros * F.lit(timedelta.resolution)
