"""Product rankings, revenue growth and market basket analysis."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from ourives.feeds import VENDAS
from ourives.operators.frames import summarize
from ourives.operators.itemsets import frequent_itemsets, count_frequent_pairs
from ourives.operators.joins import join_null_safe
from ourives.plans.clean import CleanData
from ourives.plans.measures import VENDAS_PRODUTO, money_sql
from ourives.storage.scratch import materialize


def top_by_state(data: CleanData, top_n: int = 5) -> DataFrame:
    """Return the `top_n` products by revenue for each year and state, including ties."""
    product_totals = materialize(
        summarize(
            data.facts_with(VENDAS, "estado"),
            ["year(data_venda) AS ano", "estado", "produto"],
            "count(*) AS qtd_vendas",
            "sum(valor_total) AS receita_total",
        )
    )
    rank = "rank() OVER (PARTITION BY ano, estado ORDER BY receita_total DESC) AS ranking_receita"
    top_products = product_totals.selectExpr("*", rank).where(
        f"ranking_receita <= {top_n}"
    )
    state_totals = summarize(
        product_totals, ["ano", "estado"], "sum(receita_total) AS market"
    )
    return join_null_safe(
        top_products, state_totals, ["ano", "estado"], "inner"
    ).selectExpr(
        *top_products.columns, "double(receita_total) / double(market) AS revenue_share"
    )


def monthly_growth(data: CleanData) -> DataFrame:
    """Compute each product's month-over-month and year-over-year revenue ratios and YTD total."""

    def window_revenue_sql(frame: str, partition_by: str = "produto") -> str:
        window = (
            f"PARTITION BY {partition_by} ORDER BY ano * 12 + mes RANGE BETWEEN {frame}"
        )
        return money_sql(f"sum(receita_total) OVER ({window})")

    monthly_revenue = VENDAS_PRODUTO.build(data.vendas).selectExpr(
        "produto",
        "ano",
        "mes",
        "receita_total",
        f"{window_revenue_sql('1 PRECEDING AND 1 PRECEDING')} AS previous_month",
        f"{window_revenue_sql('12 PRECEDING AND 12 PRECEDING')} AS previous_year",
        f"{window_revenue_sql('UNBOUNDED PRECEDING AND CURRENT ROW', 'produto, ano')} AS year_to_date",
    )
    return monthly_revenue.selectExpr(
        "* EXCEPT (year_to_date)",
        "double(receita_total) / double(nullif(previous_month, 0)) AS month_ratio",
        "double(receita_total) / double(nullif(previous_year, 0)) AS year_ratio",
        "year_to_date",
    )


def affinity(data: CleanData, min_buyers: int = 3) -> DataFrame:
    """Find product pairs with at least `min_buyers` buyers in common, with confidence and lift."""
    baskets = _build_baskets(data)
    buyer_count = baskets.select("basket").distinct().count()
    return count_frequent_pairs(baskets, min_buyers).selectExpr(
        "item_a AS produto_a",
        "item_b AS produto_b",
        "baskets_a AS buyers_a",
        "baskets_b AS buyers_b",
        "baskets_both AS buyers_both",
        "baskets_both / baskets_a AS confidence",
        f"double(baskets_both) * {buyer_count} / (double(baskets_a) * baskets_b) AS lift",
    )


def frequent_sets(
    data: CleanData, min_buyers: int = 20, min_support: Fraction = Fraction(1, 50)
) -> DataFrame:
    """Find frequent itemsets of two or more products.

    An itemset must reach both `min_buyers` and `min_support`, a fraction of all buyers.
    """
    return frequent_itemsets(_build_baskets(data), min_buyers, min_support).selectExpr(
        "items AS produtos", "size(items) AS set_size", "baskets AS buyers"
    )


def _build_baskets(data: CleanData) -> DataFrame:
    purchases = data.per_customer(VENDAS, ["produto"], "count(*) AS sales")
    return materialize(purchases.selectExpr("id_cliente AS basket", "produto AS item"))
