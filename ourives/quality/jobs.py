"""Data quality jobs that run against a lake or a directory of exported bronze tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ourives.feeds import CLIENTES, FACT_FEEDS, FEEDS, SUPORTE, VENDAS, Feed
from ourives.inputs import Source, resolve_bronze, resolve_clean_data, resolve_lake
from ourives.operators.frames import union_all
from ourives.quality import (
    conflicts,
    lineage,
    profiling,
    ranges,
    reconciliation,
    timeliness,
)
from ourives.session import concurrently
from ourives.storage.lake import Lake


def bronze_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every feed column for nulls, distinct values, padding and length."""
    return profiling.column_profile(resolve_bronze(spark, source))


def label_spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Map labels that differ only in case, whitespace or Unicode form to a canonical spelling."""
    return profiling.spelling_variants(resolve_bronze(spark, source))


def orphan_customer_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Find customer IDs referenced by sales or tickets but missing from silver."""
    return lineage.orphan_customers(resolve_bronze(spark, source))


def row_fate_by_source_file(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows per source file that reached silver or were dropped at each cleaning step."""
    bronze = resolve_bronze(spark, source)
    return union_all(lineage.count_row_outcomes(bronze, feed) for feed in FEEDS)


def rejected_sales_quarantine(spark: SparkSession, source: Source) -> DataFrame:
    """Write rejected sales rows to a quarantine table with their rejection reason."""
    return _write_quarantine(spark, source, VENDAS)


def rejected_tickets_quarantine(spark: SparkSession, source: Source) -> DataFrame:
    """Write rejected ticket rows to a quarantine table with their rejection reason."""
    return _write_quarantine(spark, source, SUPORTE)


def rejected_customers_quarantine(spark: SparkSession, source: Source) -> DataFrame:
    """Write rejected customer rows to a quarantine table with their rejection reason."""
    return _write_quarantine(spark, source, CLIENTES)


def tied_version_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find records whose latest load contains conflicting versions."""
    bronze = resolve_bronze(spark, source)
    tasks = [partial(conflicts.tied_versions, bronze, feed) for feed in FEEDS]
    return union_all(concurrently(spark, tasks))


def late_sales_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report bronze ingestion lag and redelivery frequency for sales, per load month."""
    return timeliness.sales_lateness(resolve_bronze(spark, source)[VENDAS])


def feed_load_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """List each feed's ranges of consecutive days with no loads."""
    return timeliness.load_gaps(resolve_bronze(spark, source))


def ticket_range_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count out-of-range resolution times and ratings per channel, and average the valid values."""
    return ranges.ticket_ranges(resolve_clean_data(spark, source).suporte)


def sale_price_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Find unit price outliers in clean sales, such as those caused by a missing decimal point."""
    return ranges.price_outliers(resolve_clean_data(spark, source).vendas)


def surrogate_key_crosswalk(spark: SparkSession, source: Source) -> DataFrame:
    """Map silver product and issue type surrogate keys to gold's, which are assigned separately."""
    data = resolve_clean_data(spark, source)
    tasks = [partial(reconciliation.id_crosswalk, data, feed) for feed in FACT_FEEDS]
    return union_all(concurrently(spark, tasks))


def revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile raw bronze with every dataset that contains revenue.

    For a lake, the persisted datasets are read as is. For exported tables, they are built first.
    """
    bronze = resolve_bronze(spark, source)
    if isinstance(source, Lake):
        datasets = reconciliation.read_stored_datasets(source)
    else:
        datasets = reconciliation.build_datasets(Lake.temporary(spark), bronze)
    return reconciliation.revenue_by_stage(bronze, datasets)


def _write_quarantine(spark: SparkSession, source: Source, feed: Feed) -> DataFrame:
    rejected_df = lineage.rejected_rows(resolve_bronze(spark, source), feed)
    return resolve_lake(spark, source).replace_table(
        "silver", f"quarantine_{feed.name}", rejected_df
    )
