"""Submitting independent Spark jobs side by side.

Jobs over different tables (a load's tables, a dump's tables) do not depend
on each other.  Submitting them from several driver threads lets the
scheduler fill idle executor slots with another table's tasks instead of
waiting for one table's last straggler; on a busy cluster it simply queues
them.  Results come back in input order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")


def run_each(spark: SparkSession, func: Callable[[T], R], items: Iterable[T], workers: int = 4) -> list[R]:
    """``[func(item) for item in items]`` with up to ``workers`` jobs in flight.

    The threads inherit the session's local properties and job tags (job
    group, scheduler pool, description), so cancelling the caller's jobs
    also stops the per-table jobs.
    """
    items = list(items)
    if workers <= 1 or len(items) <= 1:
        return [func(i) for i in items]
    target = inheritable_thread_target(spark)(func)
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(target, items))
