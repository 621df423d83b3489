"""Spark session defaults and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition of one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Write several output partitions concurrently. Otherwise each task first sorts by partition key.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

_LOCK = Lock()
_SETTING_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The cluster configuration and `settings` override the defaults."""
    builder = SparkSession.builder.appName("ourives").config(map=dict(settings or {}))
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    set_where_unset(spark, DEFAULTS)
    return spark


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session.

    Contexts may overlap across threads. A setting stays in effect until the last one exits.
    """
    with _LOCK:
        acquired_keys = [key for key in settings if (spark, key) in _SETTING_REF_COUNTS]
        acquired_keys += set_where_unset(spark, settings)
        _SETTING_REF_COUNTS.update((spark, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _LOCK:
            for key in acquired_keys:
                _SETTING_REF_COUNTS[spark, key] -= 1
                if not _SETTING_REF_COUNTS[spark, key]:
                    del _SETTING_REF_COUNTS[spark, key]
                    spark.conf.unset(key)


def concurrently(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run Spark actions concurrently, so small jobs can use cores that large ones leave idle.

    Results are returned in input order. Exceptions are raised only after all actions finish.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def set_where_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply any unset `settings` for the rest of the session and return the keys applied."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
