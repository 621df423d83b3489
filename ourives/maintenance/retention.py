"""Detection of obsolete lake folders that are no longer read.

The library never deletes them. The lake's owner can do so when no job is writing and in-flight
queries have finished.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession

from ourives.feeds import FEEDS
from ourives.incremental.change_table import list_superseded_folders
from ourives.ingest.bronze_table import BronzeTable
from ourives.storage import files
from ourives.storage.commits import ATTEMPT_GLOB, Commits
from ourives.storage.lake import TABLE_LAYERS, Lake


def list_obsolete_folders(lake: Lake) -> list[str]:
    """List superseded versions and generations, compacted loads and batches, and failed writes."""
    spark, obsolete = lake.spark, []
    for table in files.find(spark, lake.root, "{bronze,state}/*"):
        generations = files.find(spark, table, "[0-9]*")
        obsolete += generations[:-1]
        for current in generations[-1:]:
            obsolete += _walk_obsolete_folders(spark, current)
    for table in files.find(spark, lake.root, f"{{{','.join(TABLE_LAYERS)}}}/*"):
        obsolete += _find_stale_attempts(spark, table)
    for feed in FEEDS:
        obsolete += BronzeTable(lake, feed).unused_parts()
    return sorted(set(obsolete))


def _walk_obsolete_folders(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield obsolete commit folders, skipping `progress`, which Spark cleans up."""
    yield from list_superseded_folders(spark, folder)
    for child in files.find(spark, folder, "[a-z]*"):
        name = child.rpartition("/")[2]
        if name == "editions":
            yield from _find_stale_attempts(spark, child)
        elif name != "progress":
            committed = Commits(spark, child).locations().values()
            yield from set(files.find(spark, child, ATTEMPT_GLOB)) - set(committed)
            yield from _walk_obsolete_folders(spark, child)


def _find_stale_attempts(spark: SparkSession, folder: str) -> set[str]:
    latest_commit = list(Commits(spark, folder).locations().values())[-1:]
    return set(files.find(spark, folder, ATTEMPT_GLOB)) - set(latest_commit)
