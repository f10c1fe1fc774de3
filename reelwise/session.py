"""Spark session configuration and helpers for running independent actions concurrently."""

from __future__ import annotations

import gc
import math
import threading
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

JOB_DEFAULTS = {
    # Without this, Spark leaves a skewed join key in one task whenever the next step groups by that key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use JVM case mappings to match Spark ML's Tokenizer. This also avoids loading ICU on each executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SWEEP_SECONDS = 10.0
_last_sweep = time.monotonic()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one configured by ``spark-submit``."""
    builder = SparkSession.builder.appName("reelwise").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return apply_session_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_session_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = JOB_DEFAULTS
) -> SparkSession:
    """Apply the SQL settings that the jobs rely on, without overriding values that are already set."""
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each write in this block finishes, instead of waiting for garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)


def _run_gc_if_due(spark: SparkSession) -> None:
    global _last_sweep
    if time.monotonic() - _last_sweep >= SWEEP_SECONDS:
        _last_sweep = time.monotonic()
        gc.collect()
        spark.sparkContext._jvm.System.gc()


@contextmanager
def freeing_disk(spark: SparkSession) -> Iterator[None]:
    """Trigger periodic driver GC during this block so that Spark drops unreferenced shuffle files and cached blocks.

    Spark detects these only during driver garbage collection, which runs every 30 minutes on an idle driver.
    """
    stop_event = threading.Event()

    def run_gc_loop() -> None:
        while not stop_event.wait(1):
            _run_gc_if_due(spark)

    _run_gc_if_due(spark)
    gc_thread = threading.Thread(target=run_gc_loop, daemon=True)
    gc_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        gc_thread.join()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_task_slots(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of concurrent task slots."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(
    spark: SparkSession, n_rows: int, fewest_rows: int, most_rows: int
) -> int:
    """Return a task count that gives each task at most ``most_rows`` rows.

    Extra tasks are added to fill idle slots, down to about ``fewest_rows`` rows per task.
    """
    n_usable_slots = min(get_task_slots(spark), math.ceil(n_rows / fewest_rows))
    return max(1, n_usable_slots, math.ceil(n_rows / most_rows))


def concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool so that the resulting Spark jobs run concurrently.

    The jobs inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps of a job concurrently and return their results in order."""
    return concurrently(spark, lambda step: step(), steps, len(steps))
