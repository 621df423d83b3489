"""Read stored Parquet loads as a stream."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ourives.storage import files

# Approximate Parquet bytes per core in each micro-batch when processing a backlog.
_BATCH_BYTES_PER_CORE = 1024**3


def stream_parquet(
    spark: SparkSession, schema: str, folder: str, names: Iterable[str] | None
) -> DataFrame:
    """Stream the named files or subfolders of `folder`, or all of them if `names` is None.

    Passing explicit names excludes incomplete writes. A query tracks the files it has processed,
    so restarting it with more names reads only the new files.
    """
    pattern = (
        "[!_.]*"
        if names is None
        else ",".join(map(files.escape_glob, names)) or "_nothing"
    )
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=_BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism,
        # By default a file is ignored if its timestamp is a week older than the newest one.
        maxFileAge="36500d",
        recursiveFileLookup=True,
    )
    return reader.parquet(f"{files.escape_glob(folder)}/{{{pattern}}}")
