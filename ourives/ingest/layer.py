"""Load all three feeds into the bronze layer concurrently and report per-table results."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from ourives.feeds import FEEDS, Feed
from ourives.ingest.bronze_table import BronzeTable, LoadOptions
from ourives.ingest.validation import ACCEPTED
from ourives.operators.frames import summarize, union_all
from ourives.session import concurrently
from ourives.storage.lake import Lake

logger = logging.getLogger(__name__)


def refresh(lake: Lake, options: LoadOptions = LoadOptions()) -> DataFrame:
    """Append every feed's new files. Return `tabela`, `rows_added` and `total` as of this run."""

    def refresh_feed(feed: Feed) -> DataFrame:
        table = BronzeTable(lake, feed, options)
        before_df = table.read().selectExpr("-1 AS sign")
        table.refresh()
        logger.info("%s is up to date", feed.table)
        return summarize(
            table.read().selectExpr("1 AS sign").union(before_df),
            [],
            f"'{feed.table}' AS tabela",
            "coalesce(sum(sign), 0) AS rows_added",
            "count_if(sign = 1) AS total",
        )

    return union_all(
        concurrently(lake.spark, [partial(refresh_feed, feed) for feed in FEEDS])
    )


def load_once(lake: Lake, options: LoadOptions = LoadOptions()) -> DataFrame:
    """Load the feeds that have no table. Return `tabela`, `outcome` and `total` as of this run."""

    def load_feed(feed: Feed) -> DataFrame:
        table = BronzeTable(lake, feed, options)
        outcome = "loaded" if table.load_once() else "skipped"
        logger.info("%s was %s", feed.table, outcome)
        df = table.read() if table.exists() else lake.spark.table(table.sql_name)
        return df.selectExpr(
            f"'{feed.table}' AS tabela", f"'{outcome}' AS outcome", "count(*) AS total"
        )

    return union_all(
        concurrently(lake.spark, [partial(load_feed, feed) for feed in FEEDS])
    )


def list_rejected_files(lake: Lake) -> DataFrame:
    """Return the files rejected during ingestion. A corrected file must use a new name."""
    file_statuses = union_all(BronzeTable(lake, feed).verdicts() for feed in FEEDS)
    return file_statuses.where(f"status != '{ACCEPTED}'")


def list_undeclared_values(lake: Lake) -> DataFrame:
    """Return one row per stored undeclared column value, or nulls for bronze rows with none."""
    tables = [BronzeTable(lake, feed) for feed in FEEDS]
    return union_all(
        table.read_parts(table.parts()).selectExpr(
            f"'{table.feed.table}' AS tabela",
            "arquivo_origem",
            f"{table.feed.key} AS record_id",
            "explode_outer(undeclared) AS (column_name, column_value)",
        )
        for table in tables
    )
