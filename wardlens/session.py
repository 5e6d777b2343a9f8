"""SparkSession configuration and concurrent execution of independent actions."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # The JVM doesn't JIT-compile larger methods, so skip whole-stage codegen for those stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing a Python call site for each expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 6

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Threads share the session config, so reference-count the setting and unset it on the last exit.
_CLEANUP_LOCK = threading.Lock()
_cleanup_blocks: Counter[SparkSession] = Counter()


def build_session(
    app_name: str = "wardlens",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended config, which doesn't affect job results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def cores(spark: SparkSession) -> int:
    """Return the application's default parallelism."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, unless the session already configures it.

    By default, shuffle files remain until JVM garbage collection, so a multi-step job needs
    enough disk space for all of its shuffles at once.
    """
    with _CLEANUP_LOCK:
        if (
            owns_setting := spark in _cleanup_blocks
            or spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
        ):
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
            _cleanup_blocks[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _CLEANUP_LOCK:
                _cleanup_blocks[spark] -= 1
                if not _cleanup_blocks[spark]:
                    del _cleanup_blocks[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_KEY)


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Any]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run independent actions concurrently so straggler tasks don't leave the cluster idle.

    Results are returned in input order. Each action inherits the caller's job group and tags.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
