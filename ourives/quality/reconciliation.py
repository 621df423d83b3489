"""Reconciliation checks across the bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from ourives.feeds import VENDAS, Feed
from ourives.functions.dates import utc_now
from ourives.functions.display import parse_currency
from ourives.operators.audit import aggregate_tables
from ourives.operators.dimensions import build_dimension
from ourives.plans import gold, profile, silver
from ourives.plans.clean import CleanData, StoredCleanData, get_latest_valid_versions
from ourives.plans.measures import VENDAS_PRODUTO, money_sql
from ourives.session import concurrently
from ourives.sources.bronze import Bronze
from ourives.storage.lake import Lake


def revenue_by_stage(bronze: Bronze, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return sale count and revenue for bronze, each cleaning step and six downstream datasets.

    `tables` holds the six datasets by name. Each is aggregated independently, and their totals
    should match. An optional `latest` entry supplies the deduplicated sales, which are otherwise
    computed from `bronze`.
    """
    latest_df = (
        tables["latest"]
        if "latest" in tables
        else get_latest_valid_versions(bronze[VENDAS], VENDAS)
    )
    sales_by_stage = {
        "bronze": bronze[VENDAS],
        "valid": bronze.valid(VENDAS),
        "latest": latest_df,
        "silver_vendas": tables["silver_vendas"],
        "fat_vendas": tables["fat_vendas"].withColumn(
            "valor_total", parse_currency("valor_total")
        ),
        "fact_vendas": tables["fact_vendas"],
    }
    summary_names = ("gold_vendas_produto", "gold_ranking_clientes", profile.VIEW)
    detail_totals = aggregate_tables(
        sales_by_stage,
        "stage",
        "count(*) AS qtd_vendas",
        f"{money_sql('sum(valor_total)')} AS receita_total",
    )
    summary_totals = aggregate_tables(
        {name: tables[name] for name in summary_names},
        "stage",
        "coalesce(sum(qtd_vendas), 0) AS qtd_vendas",
        f"{money_sql('sum(receita_total)')} AS receita_total",
    )
    return detail_totals.union(summary_totals)


def read_stored_datasets(lake: Lake) -> dict[str, DataFrame]:
    """Read the persisted revenue tables from `lake`, along with the republished customer view."""
    names_by_layer = {
        "silver": ("silver_vendas", "fat_vendas"),
        "gold": ("fact_vendas", "gold_vendas_produto", "gold_ranking_clientes"),
    }
    tables = {
        name: lake.table(layer, name)
        for layer, names in names_by_layer.items()
        for name in names
    }
    return tables | {profile.VIEW: profile.publish_view(lake)}


def build_datasets(lake: Lake, bronze: Bronze) -> dict[str, DataFrame]:
    """Write the clean tables to `lake` and build the revenue datasets from them."""
    source_data = silver.store_clean_tables(lake, bronze)
    stored_data = StoredCleanData(lake, bronze)
    silver_products, gold_products, ranking_df = concurrently(
        lake.spark,
        [
            partial(silver.dim_produto, bronze[VENDAS]),
            partial(silver.dim_produto, stored_data.vendas),
            partial(gold.ranking_clientes, stored_data),
        ],
    )
    return {
        "latest": source_data.winners(VENDAS),
        "silver_vendas": stored_data.vendas,
        "fat_vendas": silver.fat_vendas(stored_data.vendas, silver_products, utc_now()),
        "fact_vendas": gold.fact_vendas(stored_data.vendas, gold_products),
        "gold_vendas_produto": VENDAS_PRODUTO.build(stored_data.vendas),
        "gold_ranking_clientes": ranking_df,
        profile.VIEW: profile.publish_view(lake),
    }


def id_crosswalk(data: CleanData, feed: Feed) -> DataFrame:
    """Map each label to its silver surrogate key, and to its gold key if a clean fact uses it."""
    bronze_df = data.bronze[feed]
    silver_ids, gold_ids = concurrently(
        bronze_df.sparkSession,
        [
            lambda: build_dimension(bronze_df, [feed.label], "silver_id"),
            lambda: build_dimension(data.facts(feed), [feed.label], "gold_id"),
        ],
    )
    return silver_ids.join(gold_ids, feed.label, "left").selectExpr(
        f"'{feed.label}' AS dimension", f"{feed.label} AS label", "silver_id", "gold_id"
    )
