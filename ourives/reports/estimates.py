"""Approximate reports that accept a small, documented error to reduce sorting and shuffling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ourives.feeds import SUPORTE, VENDAS
from ourives.operators.frames import summarize, union_all
from ourives.operators.sketches import heavy_hitters, with_approximate_rank
from ourives.plans.clean import CleanData
from ourives.reports.customers import buyer_revenue
from ourives.sources.bronze import Bronze

# 2 ** 14 registers: at most about 16 KB per sketch, and a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# Join and grouping keys, as (feed, column name, SQL expression for the key).
_KEY_COLUMNS = (
    (VENDAS, "id_cliente", "id_cliente"),
    (VENDAS, "produto", "trim(produto)"),
    (SUPORTE, "id_cliente", "id_cliente"),
)


def buyer_sketches(data: CleanData) -> DataFrame:
    """Compute the sales count and a HyperLogLog sketch of buyers per product and year."""
    return summarize(
        data.vendas,
        ["produto", "year(data_venda) AS ano"],
        "count(*) AS qtd_vendas",
        f"hll_sketch_agg(id_cliente, {_SKETCH_BITS}) AS sketch",
    )


def distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers at each level of a product and year cube."""
    return sketches.cube("produto", "ano").agg(
        expr("sum(qtd_vendas) AS qtd_vendas"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS buyers"),
    )


def sale_quantiles(data: CleanData) -> DataFrame:
    """Estimate the p50, p90 and p99 sale amounts per customer state and year."""
    quantiles = summarize(
        data.facts_with(VENDAS, "estado"),
        ["estado", "year(data_venda) AS ano"],
        "count(*) AS qtd_vendas",
        f"percentile_approx(valor_total, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS amounts",
    )
    return quantiles.selectExpr(
        "* EXCEPT (amounts)",
        "amounts[0] AS p50",
        "amounts[1] AS p90",
        "amounts[2] AS p99",
    )


def hot_keys(bronze: Bronze, share_threshold: float = 0.002) -> DataFrame:
    """Find the customer and product keys that exceed `share_threshold` of a raw feed's rows.

    False positives are possible, but no key below half the threshold is returned.
    """
    return union_all(
        heavy_hitters(bronze[feed], key_expr, share_threshold).selectExpr(
            f"'{feed.table}.{column}' AS source_column",
            "string(value) AS key_value",
            "estimate AS approx_rows",
            "total",
        )
        for feed, column, key_expr in _KEY_COLUMNS
    )


def revenue_rank(data: CleanData, rel_error: float = 0.005) -> DataFrame:
    """Return each buyer's exact revenue, and their rank to within `rel_error` * buyer count."""
    return with_approximate_rank(
        buyer_revenue(data), "receita_total", "approx_rank", rel_error
    )
