"""Top-down forecast of each product's monthly demand as a share of total demand."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from ourives.functions.dates import month_number
from ourives.operators.frames import summarize
from ourives.storage.scratch import materialize

# Weight of a month relative to the following month when computing a product's share.
_MONTHLY_DECAY = 0.95
# Weight multiplier for history in the same calendar month as the forecast month.
_SAME_SEASON_WEIGHT = 6
_TREND_MONTHS = 6


def forecast_demand(vendas: DataFrame, cutoff: date, months: int = 3) -> DataFrame:
    """Forecast quantities for each product sold before `cutoff`, alongside actual `qtd_itens`.

    `cutoff` is the first day of the first forecast month; sales from then on do not affect the
    forecast. Per-product sales are too sparse to show a trend, so trend and seasonality are
    estimated on total demand, which is then allocated to products by their weighted history.
    """
    if cutoff.day != 1 or not 1 <= months <= 12:
        raise ValueError(
            "forecast from the first day of a month, and for 1 to 12 months"
        )
    with_month_offset = vendas.withColumn(
        "month", month_number("data_venda") - month_number(f"DATE '{cutoff}'")
    )
    monthly_sales = materialize(
        summarize(with_month_offset, ["produto", "month"], "sum(quantidade) AS items")
    )

    history_exprs = [
        f"{_weighted_history_sql(target)} AS history_{target}"
        for target in range(months)
    ]
    history_rows = summarize(
        monthly_sales.where("month < 0"),
        ["month"],
        "sum(items) AS shop",
        *history_exprs,
    ).collect()
    monthly_totals = {row.month: row.shop for row in history_rows}

    def build_forecast_sql(target: int) -> str:
        weighted_total = sum(row[f"history_{target}"] for row in history_rows)
        scale = (
            _forecast_total_demand(monthly_totals, target) / weighted_total
            if weighted_total
            else 0
        )
        first_day = f"add_months(DATE '{cutoff}', {target})"
        return f"""struct(
            year({first_day}) AS ano,
            month({first_day}) AS mes,
            sum(IF(month = {target}, items, 0)) AS qtd_itens,
            {_weighted_history_sql(target)} * double({scale}) AS forecast_items
        )"""

    forecasts = (
        f"array({', '.join(map(build_forecast_sql, range(months)))}) AS forecasts"
    )
    products = summarize(monthly_sales, ["produto"], "min(month) AS since", forecasts)
    return products.where("since < 0").selectExpr("produto", "inline(forecasts)")


def _weighted_history_sql(target: int) -> str:
    """Build a SQL sum of pre-cutoff quantities, weighted by recency and the season of `target`."""
    season_weight = f"IF(pmod(month, 12) = {target}, {_SAME_SEASON_WEIGHT}, 1)"
    return f"sum(IF(month < 0, items * pow({_MONTHLY_DECAY}, -month) * {season_weight}, 0))"


def _forecast_total_demand(monthly_totals: Mapping[int, int], target: int) -> float:
    """Forecast total demand for month `target` as last year's value times year-over-year growth.

    Falls back to the mean of the last three months when prior-year data is missing.
    """
    comparable_months = [
        month for month in range(-_TREND_MONTHS, 0) if month - 12 in monthly_totals
    ]
    if target - 12 not in monthly_totals or not comparable_months:
        return sum(monthly_totals.get(month, 0) for month in (-3, -2, -1)) / 3
    recent_total = sum(monthly_totals.get(month, 0) for month in comparable_months)
    return (
        monthly_totals[target - 12]
        * recent_total
        / sum(monthly_totals[month - 12] for month in comparable_months)
    )
