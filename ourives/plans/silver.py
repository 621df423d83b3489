"""The silver layer: three typed clean tables that feed gold, and six tables formatted for display.

The label dimensions are built from all bronze rows, including rejected and superseded ones. Gold
assigns surrogate keys only to labels in clean facts, so never join the two layers on these keys.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from ourives.feeds import CLIENTES, SUPORTE, VENDAS, Feed
from ourives.functions import display
from ourives.functions.dates import timestamp_ntz_literal, utc_now
from ourives.operators.audit import ForeignKey, orphan_counts
from ourives.operators.dimensions import build_dimension
from ourives.operators.joins import join_parent
from ourives.plans.clean import CleanData
from ourives.session import concurrently
from ourives.sources.bronze import Bronze
from ourives.storage.lake import Lake

TABLES = (
    "dim_clientes",
    "dim_geografia",
    "dim_tipo_suporte",
    "dim_produto",
    "fat_vendas",
    "fat_suporte",
)


def dim_clientes(clientes: DataFrame, built_at: datetime) -> DataFrame:
    """Build the customer dimension from clean customers, with dates formatted as strings."""
    return clientes.select(
        "id_cliente",
        "nome",
        "sexo",
        display.format_date("data_nascimento").alias("data_nascimento"),
        display.format_date("data_cadastro").alias("data_cadastro"),
        timestamp_ntz_literal(built_at).alias("updated"),
    )


def dim_geografia(clientes: DataFrame) -> DataFrame:
    return build_dimension(clientes, ["cidade", "estado"], "id_geografia")


def dim_produto(vendas: DataFrame) -> DataFrame:
    return build_dimension(vendas, ["produto"], "id_produto")


def dim_tipo_suporte(suporte: DataFrame) -> DataFrame:
    return build_dimension(suporte, ["tipo_problema"], "id_tipo_suporte")


def with_label_id(
    facts: DataFrame, feed: Feed, dimension: DataFrame, how: str
) -> DataFrame:
    """Look up each fact's dimension key by label. `inner` drops unmatched facts; `left` keeps them."""
    return join_parent(facts, dimension, [feed.label], how, spread_by=feed.key)


def fat_vendas(vendas: DataFrame, produtos: DataFrame, built_at: datetime) -> DataFrame:
    """Return clean sales with their product key, and with date and amount formatted as strings."""
    return with_label_id(vendas, VENDAS, produtos, "inner").select(
        "id_venda",
        "id_cliente",
        display.format_date("data_venda").alias("data_venda"),
        "id_produto",
        "produto",
        "quantidade",
        display.format_currency("valor_total").alias("valor_total"),
        timestamp_ntz_literal(built_at).alias("updated"),
    )


def fat_suporte(suporte: DataFrame, tipos: DataFrame, built_at: datetime) -> DataFrame:
    """Return clean tickets with their issue type key and resolution time in hours and minutes."""
    return with_label_id(suporte, SUPORTE, tipos, "inner").select(
        "id_interacao",
        "id_cliente",
        "canal",
        "id_tipo_suporte",
        "tipo_problema",
        "tempo_resolucao",
        display.whole_hours("tempo_resolucao").alias("horas"),
        display.remainder_minutes("tempo_resolucao").alias("minutos"),
        timestamp_ntz_literal(built_at).alias("updated"),
    )


def build(lake: Lake, bronze: Bronze) -> dict[str, DataFrame]:
    """Overwrite every silver table, dimensions before facts, and return the six display tables.

    Each feed is cleaned once; its display table is derived from the persisted clean table.
    """
    write = partial(lake.replace_table, "silver")
    data = CleanData(bronze)
    built_at = utc_now()

    def write_customers() -> DataFrame:
        clientes = write(CLIENTES.clean_table, data.clientes)
        return write("dim_clientes", dim_clientes(clientes, built_at))

    customer_dim, geography_dim, issue_dim, product_dim = concurrently(
        lake.spark,
        [
            write_customers,
            lambda: write("dim_geografia", dim_geografia(bronze[CLIENTES])),
            lambda: write("dim_tipo_suporte", dim_tipo_suporte(bronze[SUPORTE])),
            lambda: write("dim_produto", dim_produto(bronze[VENDAS])),
        ],
    )

    def write_clean(feed: Feed) -> DataFrame:
        return write(feed.clean_table, data.facts_of(feed, customer_dim))

    sales, tickets = concurrently(
        lake.spark,
        [
            lambda: write(
                "fat_vendas", fat_vendas(write_clean(VENDAS), product_dim, built_at)
            ),
            lambda: write(
                "fat_suporte", fat_suporte(write_clean(SUPORTE), issue_dim, built_at)
            ),
        ],
    )
    return dict(
        zip(
            TABLES,
            [customer_dim, geography_dim, issue_dim, product_dim, sales, tickets],
        )
    )


def store_clean_tables(lake: Lake, bronze: Bronze) -> CleanData:
    """Overwrite only the three typed clean tables that gold depends on.

    Return the source `CleanData` so callers can reuse its intermediate results.
    """
    data = CleanData(bronze)
    write = partial(lake.replace_table, "silver")
    concurrently(
        lake.spark,
        [
            lambda: write(CLIENTES.clean_table, data.clientes),
            lambda: write(VENDAS.clean_table, data.vendas),
            lambda: write(SUPORTE.clean_table, data.suporte),
        ],
    )
    return data


def count_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count silver facts with no matching customer, product or issue type. All should be 0."""
    sales = tables["fat_vendas"]
    tickets = tables["fat_suporte"]
    return orphan_counts(
        _foreign_keys(tables, sales, "id_produto", tickets, "id_tipo_suporte")
    )


def count_bronze_orphans(tables: Mapping[str, DataFrame], bronze: Bronze) -> DataFrame:
    """Run the `count_orphans` checks on all bronze rows to show how much cleaning filtered out."""
    sales = bronze[VENDAS].selectExpr("id_cliente", "trim(produto) AS produto")
    tickets = bronze[SUPORTE].selectExpr(
        "id_cliente", "trim(tipo_problema) AS tipo_problema"
    )
    checks = _foreign_keys(tables, sales, "produto", tickets, "tipo_problema")
    return orphan_counts(checks, "qtd_bronze")


def _foreign_keys(
    tables: Mapping[str, DataFrame],
    sales: DataFrame,
    product_key: str,
    tickets: DataFrame,
    issue_key: str,
) -> dict[str, ForeignKey]:
    return {
        "vendas_sem_cliente": ForeignKey(sales, tables["dim_clientes"], "id_cliente"),
        "vendas_sem_produto": ForeignKey(sales, tables["dim_produto"], product_key),
        "suporte_sem_cliente": ForeignKey(
            tickets, tables["dim_clientes"], "id_cliente"
        ),
        "suporte_sem_tipo": ForeignKey(tickets, tables["dim_tipo_suporte"], issue_key),
    }
