"""Revenue reports by period, geography and customer demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ourives.feeds import CLIENTES, VENDAS
from ourives.functions.dates import age_on
from ourives.operators.frames import summarize, union_all
from ourives.plans import measures, profile, silver
from ourives.plans.clean import CleanData
from ourives.plans.measures import MEAN_SALE, SALES_TOTALS, money_sql


def rollup(data: CleanData) -> DataFrame:
    """Aggregate sales by year, quarter and customer state, with subtotals and a grand total.

    Sales are pre-aggregated by customer and quarter. Flagging each customer's first quarter,
    overall and per year, makes distinct buyers additive, so only the finest grain is rolled up.
    """
    quarterly_sales = summarize(
        data.candidates(VENDAS),
        ["id_cliente", "year(data_venda) AS ano", "quarter(data_venda) AS trimestre"],
        *measures.fact_sum_exprs(SALES_TOTALS),
    )
    with_state = quarterly_sales.join(
        data.clientes.select("id_cliente", "estado"), "id_cliente"
    )
    previous_year = (
        "lag(ano) OVER (PARTITION BY id_cliente ORDER BY ano, trimestre) AS year_before"
    )
    base_totals = summarize(
        with_state.selectExpr("*", previous_year),
        ["ano", "trimestre", "estado"],
        *measures.total_sum_exprs(SALES_TOTALS),
        "count(*) AS customers",
        "count_if(NOT year_before <=> ano) AS new_this_year",
        "count_if(year_before IS NULL) AS newcomers",
    )
    agg_exprs = [
        """CASE grouping_id() WHEN 0 THEN 'estado' WHEN 1 THEN 'trimestre' WHEN 3 THEN 'ano'
                              ELSE 'total' END AS grain""",
        *measures.total_sum_exprs(SALES_TOTALS),
        """CASE WHEN grouping(ano) = 1 THEN sum(newcomers)
                WHEN grouping(trimestre) = 1 THEN sum(new_this_year)
                ELSE sum(customers) END AS buyers""",
    ]
    rollup_totals = base_totals.rollup("ano", "trimestre", "estado").agg(
        *map(expr, agg_exprs)
    )
    return rollup_totals.selectExpr("grain", "* EXCEPT (grain)")


def by_geography(data: CleanData) -> DataFrame:
    """Aggregate customers, sales and tickets for each row of the geography dimension.

    Customers missing a city or state are grouped into one extra row with a null location.
    """
    has_geo = "cidade IS NOT NULL AND estado IS NOT NULL"
    city_totals = summarize(
        profile.with_customer_totals(data, data.clientes),
        [
            f"IF({has_geo}, cidade, NULL) AS cidade",
            f"IF({has_geo}, estado, NULL) AS estado",
        ],
        "count(*) AS customers",
        *measures.total_sum_exprs(profile.TOTALS),
    )
    dimension = silver.dim_geografia(data.bronze[CLIENTES])
    return dimension.join(city_totals, ["cidade", "estado"], "full").selectExpr(
        *dimension.columns,
        "coalesce(customers, 0) AS customers",
        "coalesce(qtd_vendas, 0) AS qtd_vendas",
        f"{money_sql('receita_total')} AS receita_total",
        "coalesce(qtd_chamados, 0) AS qtd_chamados",
    )


def by_age_and_sex(data: CleanData, band_years: int = 10) -> DataFrame:
    """Aggregate sales by sex and age band at the time of sale. Negative ages get a null band."""
    sales = data.facts_with(VENDAS, "sexo", "data_nascimento")
    return summarize(
        sales.withColumn("age", age_on("data_venda", "data_nascimento")),
        ["sexo", f"IF(age >= 0, age - age % {band_years}, NULL) AS age_band"],
        "count(*) AS qtd_vendas",
        "count(DISTINCT id_cliente) AS buyers",
        "sum(valor_total) AS receita_total",
    ).selectExpr("*", f"{MEAN_SALE} AS ticket_medio")


def by_state_at_sale(data: CleanData) -> DataFrame:
    """Aggregate sales by year and the customer's state as of the sale date.

    Sales that predate the customer's first load use the state from that load. `moved_sales`
    counts the sales whose state differs from the customer's current one.

    The as-of join reduces sales and customer records to one row per customer and day, then
    unions them. This limits a customer's window to two rows per day, even for hot keys.
    """
    tie_breakers = ", ".join(CLIENTES.precedence[1:])
    negated_ts = "TIMESTAMP_NTZ '1970-01-01 00:00:00' - updated"
    customer_history = summarize(
        data.bronze.valid(CLIENTES),
        ["id_cliente", "date(updated) AS day"],
        f"struct(trim(max(struct({negated_ts}, {tie_breakers})).estado) AS estado) AS opening",
        f"struct(trim(max(struct(updated, {tie_breakers})).estado) AS estado) AS closing",
    )
    daily_sales = summarize(
        data.candidates(VENDAS),
        ["id_cliente", "data_venda AS day"],
        "count(*) AS sales",
        "sum(valor_total) AS revenue",
    )

    window_prefix = "PARTITION BY id_cliente ORDER BY day, sales NULLS FIRST ROWS"
    full_window = (
        f"({window_prefix} BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    timeline = union_all([customer_history, daily_sales]).selectExpr(
        "*",
        f"last(closing, true) OVER ({window_prefix} UNBOUNDED PRECEDING) AS on_the_day",
        f"first(opening, true) OVER {full_window} AS original",
        f"last(closing, true) OVER {full_window} AS present",
    )
    attributed_sales = timeline.where(
        "sales IS NOT NULL AND present IS NOT NULL"
    ).selectExpr("*", "coalesce(on_the_day, original).estado AS estado")
    return summarize(
        attributed_sales,
        ["year(day) AS ano", "estado"],
        "sum(sales) AS qtd_vendas",
        f"{money_sql('sum(revenue)')} AS receita_total",
        "sum(IF(estado <=> present.estado, 0, sales)) AS moved_sales",
    )


def rolling_buyers(data: CleanData, days: int = 30) -> DataFrame:
    """Compute revenue and exact distinct buyers per sale date and over the trailing `days` days.

    Each purchase starts an active interval lasting `days` days or until the customer's next
    purchase. A customer's intervals never overlap, so counting intervals gives distinct buyers.
    Intervals are aggregated by start date and length before being exploded into daily rows.
    """
    purchases = data.per_customer(VENDAS, ["data_venda"], "sum(valor_total) AS revenue")
    next_date = "lead(data_venda) OVER (PARTITION BY id_cliente ORDER BY data_venda)"
    active_intervals = summarize(
        purchases.selectExpr(
            "*", f"least(datediff({next_date}, data_venda), {days}) AS spell"
        ),
        ["data_venda", "spell"],
        "count(*) AS customers",
        "sum(revenue) AS revenue",
    )
    rolling_totals = summarize(
        active_intervals.selectExpr("*", f"explode(sequence(0, {days - 1})) AS age"),
        ["date_add(data_venda, age) AS data_venda"],
        f"{money_sql('sum(revenue) FILTER (WHERE age = 0)')} AS receita_total",
        "sum(customers) FILTER (WHERE age = 0) AS buyers",
        f"{money_sql('sum(revenue)')} AS revenue_{days}d",
        f"sum(customers) FILTER (WHERE age < spell) AS buyers_{days}d",
    )
    return rolling_totals.where("buyers IS NOT NULL")
