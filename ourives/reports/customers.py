"""Customer segmentation, retention and repurchase reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from ourives.feeds import VENDAS
from ourives.functions.dates import month_number
from ourives.operators.frames import summarize
from ourives.operators.ordering import with_running_total
from ourives.operators.quantiles import exact_quantiles
from ourives.plans.clean import CleanData
from ourives.plans.measures import money_sql
from ourives.storage.scratch import materialize

# The measure behind each RFM score, as an integer SQL expression.
_RFM_MEASURES = {
    "r_score": "bigint(unix_date(last_sale))",
    "f_score": "qtd_vendas",
    "m_score": "bigint(receita_total * 100)",
}
_QUINTILES = {"p20": 20, "p40": 40, "p60": 60, "p80": 80}


def buyer_revenue(data: CleanData) -> DataFrame:
    """Compute and materialize `receita_total` for each buyer."""
    return materialize(
        data.per_customer(VENDAS, [], "sum(valor_total) AS receita_total")
    )


def rfm_scores(data: CleanData) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score is 1 plus a point for each full 20% of buyers with a strictly lower value. This equals
    1 plus the number of exact quintile cutoffs the value exceeds, so no global ranking is needed.
    """
    buyers = materialize(
        data.per_customer(
            VENDAS,
            [],
            "max(data_venda) AS last_sale",
            "count(*) AS qtd_vendas",
            "sum(valor_total) AS receita_total",
        )
    )
    measures = buyers.selectExpr(
        *(f"{expr} AS {score}" for score, expr in _RFM_MEASURES.items())
    )
    unpivoted = measures.unpivot([], list(_RFM_MEASURES), "score", "value")
    cutoffs = {
        row.score: [row[name] for name in _QUINTILES]
        for row in exact_quantiles(unpivoted, ["score"], "value", _QUINTILES).collect()
    }
    score_exprs = (
        "1"
        + "".join(f" + int({expr} > {cut})" for cut in cutoffs.get(score, []))
        + f" AS {score}"
        for score, expr in _RFM_MEASURES.items()
    )
    return buyers.selectExpr("*", *score_exprs)


def abc_classes(data: CleanData, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Classify each buyer as A, B or C by the cumulative revenue share of higher-ranked buyers."""
    buyers = buyer_revenue(data)
    (grand_total,) = summarize(buyers, [], money_sql("sum(receita_total)")).first()
    order_by = [desc("receita_total"), "id_cliente"]
    running_totals = with_running_total(buyers, order_by, "receita_total", "running")
    preceding_revenue_x100 = "(running - receita_total) * 100"
    return running_totals.selectExpr(
        "id_cliente",
        "receita_total",
        f"{money_sql('running')} AS running_revenue",
        f"""CASE WHEN {preceding_revenue_x100} < {a_percent} * {grand_total} THEN 'A'
                 WHEN {preceding_revenue_x100} < {b_percent} * {grand_total} THEN 'B' ELSE 'C' END AS abc_class""",
    )


def cohort_retention(data: CleanData) -> DataFrame:
    """Compute buyers, revenue and retention by monthly sign-up cohort and months since sign-up."""
    customer_cohorts = data.clientes.selectExpr(
        "id_cliente", "trunc(data_cadastro, 'month') AS cohort_month"
    )
    monthly_sales = summarize(
        data.candidates(VENDAS),
        ["id_cliente", "trunc(data_venda, 'month') AS sale_month"],
        "sum(valor_total) AS revenue",
    )
    offset = month_number("sale_month") - month_number("cohort_month")
    activity = summarize(
        monthly_sales.join(customer_cohorts, "id_cliente").withColumn(
            "month_offset", offset
        ),
        ["cohort_month", "month_offset"],
        "count(*) AS buyers",
        f"{money_sql('sum(revenue)')} AS receita_total",
    )
    cohort_sizes = summarize(
        customer_cohorts, ["cohort_month"], "count(*) AS cohort_size"
    )
    return activity.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "buyers",
        "receita_total",
        "buyers / cohort_size AS retention",
    )


def repurchase_intervals(data: CleanData) -> DataFrame:
    """Compute the median and maximum gap between purchase dates for each repeat customer.

    Sales are aggregated by date first, so a customer's window has at most one row per day.
    """
    daily_sales = data.per_customer(VENDAS, ["data_venda"], "count(*) AS sales")
    previous_date = "lag(data_venda) OVER (PARTITION BY id_cliente ORDER BY data_venda)"
    intervals = summarize(
        daily_sales.selectExpr("*", f"datediff(data_venda, {previous_date}) AS gap"),
        ["id_cliente"],
        "count(*) AS purchase_days",
        "min(data_venda) AS first_sale",
        "max(data_venda) AS last_sale",
        "median(gap) AS median_gap_days",
        "max(gap) AS max_gap_days",
    )
    return intervals.where("purchase_days > 1")
