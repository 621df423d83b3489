"""Persist the load timestamp of a refresh until the refresh completes."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import SparkSession

from ourives.storage import files


class LoadTimestampStore:
    """Store a load timestamp in `<number>.began` and reuse it until `<number>.ended` exists.

    A refresh interrupted between batches resumes with the same timestamp. With a later one, its
    remaining files would take precedence over versions that should win the file name tie-break.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        marker_files = files.find(spark, folder, "[0-9]*")
        self._running = len(marker_files) % 2 == 1
        self._stem = f"{folder}/{len(marker_files) // 2:010d}"

    def start(self, timestamp_factory: Callable[[], datetime]) -> datetime:
        """Return the timestamp of the unfinished refresh, or create and persist a new one."""
        if self._running:
            return datetime.fromisoformat(
                files.read_text(self._spark, f"{self._stem}.began")
            )
        timestamp = timestamp_factory()
        files.create_text(self._spark, f"{self._stem}.began", timestamp.isoformat())
        self._running = True
        return timestamp

    def finish(self) -> None:
        if self._running:
            files.create_text(self._spark, f"{self._stem}.ended", "")
