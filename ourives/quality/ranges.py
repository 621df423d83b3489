"""Range and outlier checks for values that pass cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ourives.feeds import VALID_RESOLUTION_TIME_SQL, VALID_RATING_SQL
from ourives.operators.frames import summarize
from ourives.operators.joins import join_parent
from ourives.operators.quantiles import exact_quantiles
from ourives.storage.scratch import materialize


def ticket_ranges(suporte: DataFrame) -> DataFrame:
    """Count null and out-of-range durations and ratings per channel, and average the valid ones."""
    return summarize(
        suporte,
        ["canal"],
        "count(*) AS qtd_chamados",
        "count_if(tempo_resolucao IS NULL) AS no_minutes",
        f"count_if(NOT {VALID_RESOLUTION_TIME_SQL}) AS negative_minutes",
        "count_if(satisfacao_cliente IS NULL) AS no_rating",
        f"count_if(NOT {VALID_RATING_SQL}) AS bad_rating",
        f"avg(tempo_resolucao) FILTER (WHERE {VALID_RESOLUTION_TIME_SQL}) AS mean_minutes",
        f"avg(satisfacao_cliente) FILTER (WHERE {VALID_RATING_SQL}) AS mean_rating",
    )


def price_outliers(vendas: DataFrame, factor: int = 5) -> DataFrame:
    """Return clean sales whose unit price is over `factor` times above or below the product median.

    Unit prices are rounded half up to cents and compared with the exact lower median.
    """
    cents_sql = (
        "(bigint(valor_total * 200) + quantidade) div (2L * quantidade) AS cents"
    )
    prices = materialize(vendas.selectExpr("id_venda", "produto", cents_sql))
    medians = materialize(exact_quantiles(prices, ["produto"], "cents", {"median": 50}))
    joined_df = join_parent(prices, medians, ["produto"], "inner", spread_by="id_venda")
    return joined_df.where(
        f"cents > {factor} * median OR {factor} * cents < median"
    ).selectExpr(
        "id_venda",
        "produto",
        "CAST(cents * 0.01 AS decimal(10,2)) AS unit_price",
        "CAST(median * 0.01 AS decimal(10,2)) AS median_price",
        "IF(cents > median, 'high', 'low') AS direction",
    )
