"""Ingestion and audit jobs for the landing archive in `data_dir`.

Ingestion jobs restore the archive to the landing folder of `lake` and read it from there. If no
lake is provided, tables are written to a temporary lake.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ourives.feeds import CLIENTES, FEEDS, SUPORTE, VENDAS, Feed
from ourives.ingest import audits
from ourives.ingest.bronze_table import BronzeTable, LoadOptions
from ourives.operators.frames import union_all
from ourives.session import concurrently
from ourives.sources.archive import read_archive, restore_files
from ourives.storage.lake import Lake
from ourives.storage.scratch import materialize


def bronze_ingest_clientes(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the customer files into a typed bronze table that records each row's source."""
    return _ingest(spark, data_dir, lake, CLIENTES)


def bronze_ingest_vendas(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the sales files into a typed bronze table that records each row's source."""
    return _ingest(spark, data_dir, lake, VENDAS)


def bronze_ingest_suporte(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the ticket files into a typed bronze table that records each row's source."""
    return _ingest(spark, data_dir, lake, SUPORTE)


def bronze_strict_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load all feeds, rejecting malformed files entirely, and report each file's status."""
    lake = lake or Lake.temporary(spark)
    archive = read_archive(spark, data_dir)
    restore_files(archive, lake.landing_folder)
    tables = [BronzeTable(lake, feed, LoadOptions(strict=True)) for feed in FEEDS]
    concurrently(spark, [table.refresh for table in tables])
    return union_all(table.file_report(archive) for table in tables)


def landing_file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed each file matches under both routing rules, including unmatched files."""
    return audits.file_routing(read_archive(spark, data_dir))


def landing_schema_discovery(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Save the columns found in each feed's headers for later loads and report schema drift."""
    lake = lake or Lake.temporary(spark)
    headers = materialize(audits.file_headers(read_archive(spark, data_dir)))

    def save_schema(feed: Feed) -> None:
        BronzeTable(lake, feed).saved_schema.extend(
            headers.where(f"feed = '{feed.name}'")
        )

    concurrently(spark, [partial(save_schema, feed) for feed in FEEDS])
    return audits.header_drift(headers)


def landing_cast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values that cannot be cast to their column's type so they can be fixed upstream."""
    return audits.cast_errors(read_archive(spark, data_dir))


def landing_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find copies of earlier files delivered under another name, which cause duplicate rows."""
    return audits.duplicate_files(read_archive(spark, data_dir))


def landing_rewrite_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changed lines in each overwritten file to decide whether a reload is needed."""
    rewrites = read_archive(spark, data_dir, "landing_rewrites")
    return audits.rewrite_changes(read_archive(spark, data_dir), rewrites)


def _ingest(
    spark: SparkSession, data_dir: str, lake: Lake | None, feed: Feed
) -> DataFrame:
    lake = lake or Lake.temporary(spark)
    restore_files(read_archive(spark, data_dir), lake.landing_folder)
    table = BronzeTable(lake, feed)
    table.refresh()
    return table.read().drop("updated")
