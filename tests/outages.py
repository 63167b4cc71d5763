"""Fault injection that simulates executor loss in a local Spark session."""

import threading
import time
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

_POLL_INTERVAL_SECONDS = 0.002
_KILL_INTERVAL_SECONDS = 0.15


def _running_tasks(scheduler) -> list[int]:
    return list(map(int, scheduler.taskIdToTaskSetManager().keySet().toArray()))


@contextmanager
def outages(spark: SparkSession) -> Iterator[Counter]:
    """Periodically kill running tasks and discard all shuffle output, yielding the fault counts.

    Both faults start with the first observed task, so even the fastest job is affected. Task
    retries are not killed, and shuffle losses back off exponentially, so every job can finish.
    """
    sc = spark.sparkContext._jsc.sc()
    scheduler = sc.taskScheduler()
    map_output_tracker = sc.env().mapOutputTracker()
    stop_event = threading.Event()
    fault_counts = Counter()

    def inject_faults() -> None:
        start_time = time.monotonic()
        max_exempt_task_id = -1
        interval = _POLL_INTERVAL_SECONDS
        next_loss_time = 0.0
        while not stop_event.wait(interval):
            latest_task_id = max(_running_tasks(scheduler), default=-1)
            if latest_task_id > max_exempt_task_id and sc.killTaskAttempt(
                latest_task_id, False, "outage"
            ):
                fault_counts["killed_tasks"] += 1
                max_exempt_task_id = latest_task_id + 2
                interval = _KILL_INTERVAL_SECONDS
            if (
                fault_counts["killed_tasks"]
                and time.monotonic() - start_time > next_loss_time
            ):
                map_output_tracker.removeOutputsOnExecutor(sc.env().executorId())
                fault_counts["lost_shuffles"] += 1
                next_loss_time = 2 * (time.monotonic() - start_time)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        try:
            yield fault_counts
        finally:
            stop_event.set()
        future.result()
