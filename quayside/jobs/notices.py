"""Register files from raw JSON notifications, which have no sequence number or receipt time."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import timestamp_literal
from quayside.jobs.register import ARRIVALS, Listing, register_arrivals
from quayside.operators.ordered import running_count, running
from quayside.operators.registration import RegistrationRules
from quayside.schemas import Table
from quayside.sources.state import Changes, StreamProgress, StateStore
from quayside.workspace import checkpoint

# Source file and line number of each ``ARRIVALS`` row that was read from a text file.
NOTIFICATION_LINES = Table(
    "notice_lines",
    {"arrival_seq": "bigint", "file_name": "string", "line_no": "bigint"},
    key=("arrival_seq",),
)


def register_notices(
    state: StateStore,
    lines: DataFrame,
    listing: Listing,
    now: datetime,
    rules: RegistrationRules = RegistrationRules(),
    progress: StreamProgress | None = None,
    extra_inserts: Changes | None = None,
) -> DataFrame:
    """Register the current version of each object referenced in ``lines``, and return the outcomes.

    Every ``line`` is one notification, even if it is empty. Notifications are ordered by their
    file's ``s3_key`` and their ``line_no``; sequence numbers continue from the last stored arrival.
    """
    notifications = lines.withColumnsRenamed({"s3_key": "file_name", "line": "body"})
    ranked = running(notifications, [], ["file_name", "line_no"], rank=running_count())
    arrival_seq = F.col("rank") + state.highest_stored(ARRIVALS, "arrival_seq")
    arrival_columns = {
        "arrival_seq": arrival_seq,
        "received_at": timestamp_literal(now),
    }
    events = checkpoint(ranked.withColumns(arrival_columns))
    rules = replace(rules, version="present")
    inserts = {NOTIFICATION_LINES: events, **(extra_inserts or {})}
    return register_arrivals(
        state, events, listing(events), now, rules, progress, inserts
    )


def get_notification_outcomes(state: StateStore) -> DataFrame:
    """Return the outcome of every processed line, with its ``file_name`` and ``line_no``."""
    return state.read(NOTIFICATION_LINES).join(state.read(ARRIVALS), "arrival_seq")
