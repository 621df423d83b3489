"""Timeliness checks for the bronze feeds: late-arriving sales and gaps between loads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ourives.feeds import FEEDS
from ourives.operators.frames import summarize, union_all
from ourives.sources.bronze import Bronze


def sales_lateness(vendas: DataFrame) -> DataFrame:
    """Summarize the ingestion lag and redeliveries of bronze sales by month of first load.

    Each sale is counted once, using its earliest record. A lag of 0 or 1 days is on time.
    """
    sales = summarize(
        vendas.where("id_venda IS NOT NULL AND data_venda IS NOT NULL"),
        ["id_venda"],
        "min(struct(updated, data_venda)) AS first",
        "max(updated) AS last_load",
    ).selectExpr("*", "datediff(date(first.updated), first.data_venda) AS lag")
    return summarize(
        sales,
        ["trunc(date(first.updated), 'month') AS load_month"],
        "count(*) AS qtd_vendas",
        "count_if(lag < 0) AS future_dated",
        "count_if(lag BETWEEN 0 AND 1) AS on_time",
        "count_if(lag BETWEEN 2 AND 30) AS late",
        "count_if(lag > 30) AS very_late",
        "max(lag) AS max_lag_days",
        "count_if(last_load > first.updated) AS sent_again",
    )


def load_gaps(bronze: Bronze) -> DataFrame:
    """Find each feed's date ranges with no loads, and the row count of the day after each gap."""
    loads = union_all(
        bronze[feed].selectExpr(f"'{feed.table}' AS tabela", "date(updated) AS day")
        for feed in FEEDS
    )
    daily_counts = summarize(
        loads, ["tabela", "day"], "count(*) AS rows_after"
    ).selectExpr("*", "lag(day) OVER (PARTITION BY tabela ORDER BY day) AS previous")
    return daily_counts.where("datediff(day, previous) > 1").selectExpr(
        "tabela",
        "date_add(previous, 1) AS gap_start",
        "date_sub(day, 1) AS gap_end",
        "datediff(day, previous) - 1 AS gap_days",
        "rows_after",
    )
