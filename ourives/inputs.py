"""Resolve inputs for audits, reports and models from a lake or a folder of exported tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ourives.ingest.bronze_table import read_bronze
from ourives.plans.clean import CleanData, StoredCleanData
from ourives.sources.bronze import Bronze
from ourives.storage.lake import Lake

Source = str | Lake


def resolve_bronze(spark: SparkSession, source: Source) -> Bronze:
    return (
        read_bronze(source)
        if isinstance(source, Lake)
        else Bronze.from_folder(spark, source)
    )


def resolve_clean_data(spark: SparkSession, source: Source) -> CleanData:
    """Return clean tables from a lake's last silver build, or clean exported tables on read."""
    bronze = resolve_bronze(spark, source)
    return (
        StoredCleanData(source, bronze)
        if isinstance(source, Lake)
        else CleanData(bronze)
    )


def resolve_lake(spark: SparkSession, source: Source) -> Lake:
    """Return the lake for a job's output: `source` if it is a lake, otherwise a temporary one."""
    return source if isinstance(source, Lake) else Lake.temporary(spark)
