"""The gold layer: a star schema, three marts and the customer view, all built from clean data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from ourives.feeds import SUPORTE, VENDAS
from ourives.operators.dimensions import build_date_dimension
from ourives.operators.frames import summarize
from ourives.operators.ordering import with_rank
from ourives.plans import measures, profile
from ourives.plans.clean import CleanData, StoredCleanData
from ourives.plans.measures import SUPORTE_TIPO, VENDAS_PRODUTO
from ourives.plans.silver import dim_produto, dim_tipo_suporte, with_label_id
from ourives.session import concurrently
from ourives.storage.lake import Lake

TABLES = (
    "dim_cliente",
    "dim_data",
    "dim_produto",
    "dim_tipo_suporte",
    "fact_vendas",
    "fact_suporte",
    "gold_vendas_produto",
    "gold_ranking_clientes",
    "gold_suporte_tipo",
)
RANKING_COLUMNS = {
    "id_cliente": "bigint",
    "nome": "string",
    "estado": "string",
    "qtd_vendas": "bigint",
    "receita_total": measures.MONEY_TYPE,
    "ticket_medio": "double",
    "ranking_receita": "int",
}


def dim_data(vendas: DataFrame) -> DataFrame:
    """Build the date dimension from sale dates. Dates without sales are not included."""
    return build_date_dimension(vendas, "data_venda", "data")


def fact_vendas(vendas: DataFrame, produtos: DataFrame) -> DataFrame:
    """Build the sales fact table, replacing the product with its surrogate key."""
    return with_label_id(vendas, VENDAS, produtos, "left").selectExpr(
        "id_venda",
        "id_cliente",
        "id_produto",
        "data_venda",
        "quantidade",
        "valor_total",
    )


def fact_suporte(suporte: DataFrame, tipos: DataFrame) -> DataFrame:
    """Build the support ticket fact table, replacing the issue type with its surrogate key."""
    return with_label_id(suporte, SUPORTE, tipos, "left").selectExpr(
        "id_interacao",
        "id_cliente",
        "id_tipo_suporte",
        "canal",
        "tempo_resolucao",
        "satisfacao_cliente",
    )


def ranking_clientes(data: CleanData) -> DataFrame:
    """Return sales measures and revenue rank for every customer with a sale."""
    sum_exprs = measures.fact_sum_exprs(measures.SALES_TOTALS)
    return rank_buyers_by_totals(
        data.clientes, summarize(data.candidates(VENDAS), ["id_cliente"], *sum_exprs)
    )


def rank_buyers_by_totals(clientes: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Join clean customers to their sales totals and rank them by revenue."""
    totals_df = totals_df.select("id_cliente", "qtd_vendas", "receita_total")
    buyers_df = clientes.select("id_cliente", "nome", "estado").join(
        totals_df, "id_cliente"
    )
    ranked_df = with_rank(buyers_df, "receita_total", "place", spread_by="id_cliente")
    return ranked_df.selectExpr(
        *buyers_df.columns,
        f"{measures.MEAN_SALE} AS ticket_medio",
        "int(place) AS ranking_receita",
    )


def build(lake: Lake, data: StoredCleanData) -> dict[str, DataFrame]:
    """Overwrite the nine gold tables and publish the view. Return all ten, keyed by name."""
    clientes = data.clientes
    vendas = data.vendas
    suporte = data.suporte
    tables = {}

    def write_table(name: str, df: DataFrame) -> DataFrame:
        tables[name] = lake.replace_table("gold", name, df)
        return tables[name]

    def write_sales_tables() -> None:
        produtos = write_table("dim_produto", dim_produto(vendas))
        write_table("fact_vendas", fact_vendas(vendas, produtos))

    def write_ticket_tables() -> None:
        tipos = write_table("dim_tipo_suporte", dim_tipo_suporte(suporte))
        write_table("fact_suporte", fact_suporte(suporte, tipos))

    concurrently(
        lake.spark,
        [
            write_sales_tables,
            write_ticket_tables,
            lambda: write_table("gold_ranking_clientes", ranking_clientes(data)),
            partial(write_table, "dim_cliente", clientes),
            partial(write_table, "dim_data", dim_data(vendas)),
            partial(write_table, VENDAS_PRODUTO.name, VENDAS_PRODUTO.build(vendas)),
            partial(write_table, SUPORTE_TIPO.name, SUPORTE_TIPO.build(suporte)),
        ],
    )
    return tables | {profile.VIEW: profile.publish_view(lake)}
