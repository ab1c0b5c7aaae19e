"""Helpers for configuring Spark sessions and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

JOB_SETTINGS = {
    # One run generates several hundred classes, which would thrash the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording Python call sites costs several JVM calls for every column that is built.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str) -> SparkSession:
    """Get or create a session for a CLI job. Master and resources come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=JOB_SETTINGS).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently[T, R](
    spark: SparkSession,
    action: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[R]:
    """Apply ``action`` to each item in a thread pool so that its Spark jobs run concurrently.

    Results are returned in input order. The jobs inherit the caller's job group and tags, so
    cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
