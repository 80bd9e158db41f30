"""Running independent Spark jobs side by side."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_concurrently(tasks: list[Callable[[], T]], max_workers: int = 8) -> list[T]:
    """Run independent Spark actions from driver threads; results in task order.

    Spark schedules jobs submitted from several threads side by side, so small
    independent jobs share the executors instead of waiting in line.  The first
    failure is raised after all tasks have finished.
    """
    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(tasks)))) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]
