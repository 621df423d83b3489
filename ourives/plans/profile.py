"""The customer 360 profile: each customer's record with their sales and support metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ourives.feeds import CLIENTES, FEEDS, SUPORTE, VENDAS
from ourives.operators.frames import summarize
from ourives.plans import measures
from ourives.plans.clean import CleanData
from ourives.storage.lake import Lake

VIEW = "vw_cliente_360"

TOTALS_BY_FEED = {VENDAS: measures.SALES_TOTALS, SUPORTE: measures.TICKET_TOTALS}
TOTALS = measures.SALES_TOTALS | measures.TICKET_TOTALS

# Published metrics, as SQL expressions over a customer's totals. Null metrics default to 0.
METRIC_EXPRESSIONS = (
    "coalesce(qtd_vendas, 0) AS qtd_vendas",
    f"{measures.money_sql('receita_total')} AS receita_total",
    f"coalesce({measures.MEAN_SALE}, 0) AS ticket_medio",
    "coalesce(qtd_chamados, 0) AS qtd_chamados",
    f"coalesce({measures.MEAN_MINUTES}, 0) AS tempo_medio_resolucao",
    f"coalesce({measures.MEAN_RATING}, 0) AS satisfacao_media",
)


def with_customer_totals(data: CleanData, customers: DataFrame) -> DataFrame:
    """Left join sales and ticket totals to clean `customers`. Totals are null if no facts match.

    Each feed is aggregated before the join to avoid fan-out between sales and tickets.
    """
    for feed, totals in TOTALS_BY_FEED.items():
        agg_df = summarize(
            data.candidates(feed), ["id_cliente"], *measures.fact_sum_exprs(totals)
        )
        customers = customers.join(agg_df, "id_cliente", "left")
    return customers


def cliente_360(data: CleanData) -> DataFrame:
    """Return one profile row per clean customer."""
    return with_customer_totals(data, data.clientes).selectExpr(
        *CLIENTES.columns, *METRIC_EXPRESSIONS
    )


def publish_view(lake: Lake) -> DataFrame:
    """Publish the profiles as a view over the persisted clean tables, so it reflects rebuilds."""
    for feed in FEEDS:
        lake.table("silver", feed.clean_table)
    join_clauses = " ".join(
        f"LEFT JOIN (SELECT id_cliente, {', '.join(measures.fact_sum_exprs(totals))} "
        f"FROM {lake.sql_name('silver', feed.clean_table)} GROUP BY id_cliente) USING (id_cliente)"
        for feed, totals in TOTALS_BY_FEED.items()
    )
    columns = ", ".join([*CLIENTES.columns, *METRIC_EXPRESSIONS])
    customer_table = lake.sql_name("silver", CLIENTES.clean_table)
    return lake.replace_view(
        "gold", VIEW, f"SELECT {columns} FROM {customer_table} {join_clauses}"
    )
