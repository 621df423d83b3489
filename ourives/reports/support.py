"""Reports on ticket resolution times and revenue by customer satisfaction."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ourives.feeds import VALID_RESOLUTION_TIME_SQL, VALID_RATING_SQL, SUPORTE, VENDAS
from ourives.operators.frames import summarize
from ourives.operators.quantiles import exact_quantiles
from ourives.plans.clean import CleanData
from ourives.plans.measures import money_sql


def resolution_percentiles(data: CleanData) -> DataFrame:
    """Compute exact percentiles of non-negative resolution times per issue type and channel."""
    return exact_quantiles(
        data.suporte.where(VALID_RESOLUTION_TIME_SQL),
        ["tipo_problema", "canal"],
        "tempo_resolucao",
        {"p50": 50, "p90": 90, "p99": 99, "max_minutes": 100},
        count="qtd_chamados",
    )


def revenue_by_satisfaction(data: CleanData) -> DataFrame:
    """Aggregate revenue by each customer's mean rating, rounded down.

    Customers without tickets, and those without a rating from 1 to 5, get separate bands so
    they are not counted as dissatisfied.
    """
    tickets = summarize(
        data.candidates(SUPORTE),
        ["id_cliente"],
        "count(*) AS tickets",
        f"floor(avg(satisfacao_cliente) FILTER (WHERE {VALID_RATING_SQL})) AS rating",
    )
    sales = summarize(
        data.candidates(VENDAS),
        ["id_cliente"],
        "count(*) AS sales",
        "sum(valor_total) AS revenue",
    )
    customers = data.clientes.join(tickets, "id_cliente", "left").join(
        sales, "id_cliente", "left"
    )
    return summarize(
        customers,
        [
            "IF(tickets IS NULL, 'no_tickets', coalesce(string(rating), 'unrated')) AS band"
        ],
        "count(*) AS customers",
        "count(sales) AS buyers",
        "coalesce(sum(tickets), 0) AS qtd_chamados",
        "coalesce(sum(sales), 0) AS qtd_vendas",
        f"{money_sql('sum(revenue)')} AS receita_total",
    ).selectExpr("*", "double(receita_total) / customers AS revenue_per_customer")
