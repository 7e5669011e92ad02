"""Spark session configuration, including the two size thresholds used to select execution strategies."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.tabwright.rowsPerTask"
BROADCAST_BYTES = "spark.tabwright.broadcastBytes"
TRIGGER_INTERVAL = "spark.tabwright.triggerInterval"

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full run generates and reuses several hundred classes; the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Artifact isolation causes a remote lookup per class name in generated code. These jobs add no classes to isolate.
    "spark.sql.artifact.isolation.enabled": "false",
}
# JVM options tuned for throughput and the huge methods generated for wide tables. Left to the admin on a cluster.
_SINGLE_MACHINE_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:-DontCompileHugeMethods"
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for this library. If ``master`` is omitted, ``spark-submit`` sets it."""
    local_conf = (
        _SINGLE_MACHINE_SETTINGS if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName("tabwright").config(
        map={**_SESSION_SETTINGS, **local_conf, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks. This never affects results."""
    return int(spark.conf.get(ROWS_PER_TASK, "250000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast instead of shuffled."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 2**20)))


def trigger_interval(spark: SparkSession) -> str | None:
    """Return the streaming trigger interval, e.g. ``30 seconds``. If unset, a stream stops once it catches up."""
    return spark.conf.get(TRIGGER_INTERVAL, None)


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` as defaults, skipping keys that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Limit Arrow batches to about ``size`` bytes for this thread's jobs, unless the session sets a batch size.

    Uses a thread-local property: a session config would also affect other threads' jobs, and be reset for them on exit.
    """
    sc = spark.sparkContext
    previous_size = sc.getLocalProperty(_BATCH_BYTES)
    sc.setLocalProperty(_BATCH_BYTES, str(size))
    try:
        yield
    finally:
        sc.setLocalProperty(_BATCH_BYTES, previous_size)


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so their Spark jobs share the cluster, and return the results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
