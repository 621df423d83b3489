"""Jobs that build one table, one layer or all layers from the bronze tables in `data_dir`.

Each job writes its output to `lake`, or to a temporary lake if none is given, and returns the rows
read back from it. Build timestamps are persisted but not returned.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ourives.feeds import CLIENTES, FEEDS, SUPORTE, VENDAS, Feed
from ourives.functions.dates import utc_now
from ourives.inputs import Source, resolve_bronze
from ourives.operators.audit import row_counts
from ourives.plans import gold, medallion, profile, silver
from ourives.plans.clean import CleanData, StoredCleanData
from ourives.plans.measures import SUPORTE_TIPO, VENDAS_PRODUTO, Mart
from ourives.session import concurrently
from ourives.sources.archive import read_archive, restore_files
from ourives.sources.bronze import Bronze
from ourives.storage.lake import Lake


def medallion_full_run(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest landing files into bronze, rebuild silver and gold, and return the customer view."""
    lake = lake or Lake.temporary(spark)
    medallion.bootstrap_bronze(lake, data_dir)
    restore_files(read_archive(spark, data_dir), lake.landing_folder)
    return medallion.run(spark, lake.root, lake.prefix).cliente_360


def bronze_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return row counts for the three bronze tables, read from exports or a lake."""
    bronze = resolve_bronze(spark, source)
    return row_counts({feed.table: bronze[feed] for feed in FEEDS})


def bronze_lineage_sample(spark: SparkSession, source: Source) -> DataFrame:
    """Preview five bronze customer rows with their source file and load timestamp."""
    clientes = resolve_bronze(spark, source)[CLIENTES]
    return clientes.select("id_cliente", "nome", "arquivo_origem", "updated").limit(5)


def silver_layer_build(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild silver, write its orphan counts and return row counts for its six display tables."""
    lake = lake or Lake.temporary(spark)
    tables = silver.build(lake, Bronze.from_folder(spark, data_dir))
    medallion.record(lake, "silver", "orphan_counts", silver.count_orphans(tables))
    return row_counts(tables, "total_registros")


def silver_integrity_audit(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild silver and count silver and bronze facts with no customer, product or issue type."""
    bronze = Bronze.from_folder(spark, data_dir)
    tables = silver.build(lake or Lake.temporary(spark), bronze)
    return silver.count_orphans(tables).join(
        silver.count_bronze_orphans(tables, bronze), "verificacao"
    )


def silver_clientes(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the latest valid record for each customer, typed and trimmed."""
    clientes = CleanData.from_folder(spark, data_dir).clientes
    return _store(lake, "silver", CLIENTES.clean_table, clientes)


def silver_vendas(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the latest valid version of each sale that has a product and a known customer."""
    vendas = CleanData.from_folder(spark, data_dir).vendas
    return _store(lake, "silver", VENDAS.clean_table, vendas)


def silver_suporte(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the latest version of each ticket that has an issue type and a known customer."""
    suporte = CleanData.from_folder(spark, data_dir).suporte
    return _store(lake, "silver", SUPORTE.clean_table, suporte)


def silver_dim_clientes(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the clean customers with dates formatted for display."""
    dim_df = silver.dim_clientes(
        CleanData.from_folder(spark, data_dir).clientes, utc_now()
    )
    return _store(lake, "silver", "dim_clientes", dim_df).drop("updated")


def silver_dim_geografia(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Assign a surrogate key to each distinct city and state pair in the customer feed."""
    dim_df = silver.dim_geografia(Bronze.from_folder(spark, data_dir)[CLIENTES])
    return _store(lake, "silver", "dim_geografia", dim_df)


def silver_dim_produto(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Assign a surrogate key to each distinct product label in the sales feed."""
    dim_df = silver.dim_produto(Bronze.from_folder(spark, data_dir)[VENDAS])
    return _store(lake, "silver", "dim_produto", dim_df)


def silver_dim_tipo_suporte(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Assign a surrogate key to each distinct issue type in the ticket feed."""
    dim_df = silver.dim_tipo_suporte(Bronze.from_folder(spark, data_dir)[SUPORTE])
    return _store(lake, "silver", "dim_tipo_suporte", dim_df)


def silver_fat_vendas(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write clean sales, validated against the silver dimensions and formatted for display."""
    return _build_silver_fact(
        spark,
        data_dir,
        lake,
        VENDAS,
        "fat_vendas",
        silver_dim_produto,
        silver.fat_vendas,
    )


def silver_fat_suporte(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write clean tickets that match the silver dimensions, with durations in hours and minutes."""
    return _build_silver_fact(
        spark,
        data_dir,
        lake,
        SUPORTE,
        "fat_suporte",
        silver_dim_tipo_suporte,
        silver.fat_suporte,
    )


def gold_layer_build(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild the star schema, marts and customer view, and return the nine tables' row counts."""
    lake = lake or Lake.temporary(spark)
    bronze = Bronze.from_folder(spark, data_dir)
    silver.store_clean_tables(lake, bronze)
    tables = gold.build(lake, StoredCleanData(lake, bronze))
    return row_counts({name: tables[name] for name in gold.TABLES})


def gold_dim_cliente(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the star schema's customer dimension from the persisted clean customers."""
    lake = lake or Lake.temporary(spark)
    return lake.replace_table(
        "gold", "dim_cliente", silver_clientes(spark, data_dir, lake)
    )


def gold_dim_data(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the date dimension, with one row for each day that has a clean sale."""
    dim_df = gold.dim_data(CleanData.from_folder(spark, data_dir).vendas)
    return _store(lake, "gold", "dim_data", dim_df)


def gold_dim_produto(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Assign a surrogate key to each distinct product in the clean sales."""
    dim_df = silver.dim_produto(CleanData.from_folder(spark, data_dir).vendas)
    return _store(lake, "gold", "dim_produto", dim_df)


def gold_dim_tipo_suporte(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Assign a surrogate key to each distinct issue type in the clean tickets."""
    dim_df = silver.dim_tipo_suporte(CleanData.from_folder(spark, data_dir).suporte)
    return _store(lake, "gold", "dim_tipo_suporte", dim_df)


def gold_fact_vendas(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write one typed row per clean sale, with a foreign key to the gold product dimension."""
    lake = lake or Lake.temporary(spark)
    vendas = silver_vendas(spark, data_dir, lake)
    produtos = lake.replace_table("gold", "dim_produto", silver.dim_produto(vendas))
    return lake.replace_table("gold", "fact_vendas", gold.fact_vendas(vendas, produtos))


def gold_fact_suporte(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write one row per clean ticket, with a foreign key to the gold issue type dimension."""
    lake = lake or Lake.temporary(spark)
    suporte = silver_suporte(spark, data_dir, lake)
    tipos = lake.replace_table(
        "gold", "dim_tipo_suporte", silver.dim_tipo_suporte(suporte)
    )
    return lake.replace_table("gold", "fact_suporte", gold.fact_suporte(suporte, tipos))


def gold_vendas_produto(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write sale count, item count, revenue and average sale amount per month and product."""
    return _mart(spark, data_dir, lake, VENDAS_PRODUTO)


def gold_suporte_tipo(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write ticket count, average resolution time and average rating per issue type and channel."""
    return _mart(spark, data_dir, lake, SUPORTE_TIPO)


def gold_ranking_clientes(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rank customers with at least one sale by descending revenue."""
    ranking_df = gold.ranking_clientes(CleanData.from_folder(spark, data_dir))
    return _store(lake, "gold", "gold_ranking_clientes", ranking_df).orderBy(
        "ranking_receita", "id_cliente"
    )


def gold_cliente_360(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish and return the customer 360 view, with sales and support metrics per customer."""
    lake = lake or Lake.temporary(spark)
    silver.store_clean_tables(lake, Bronze.from_folder(spark, data_dir))
    return profile.publish_view(lake)


def cliente_360_sample(spark: SparkSession, source: Source) -> DataFrame:
    """Preview ten rows of the customer 360 view, from a lake's current tables or from exports."""
    is_lake = isinstance(source, Lake)
    return (
        profile.publish_view(source) if is_lake else gold_cliente_360(spark, source)
    ).limit(10)


def _store(lake: Lake | None, layer: str, name: str, df: DataFrame) -> DataFrame:
    return (lake or Lake.temporary(df.sparkSession)).replace_table(layer, name, df)


def _mart(
    spark: SparkSession, data_dir: str, lake: Lake | None, mart: Mart
) -> DataFrame:
    mart_df = mart.build(CleanData.from_folder(spark, data_dir).facts(mart.feed))
    return _store(lake, "gold", mart.name, mart_df).orderBy(*mart.groups)


def _build_silver_fact(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None,
    feed: Feed,
    name: str,
    store_labels: Callable[[SparkSession, str, Lake], DataFrame],
    for_display: Callable[[DataFrame, DataFrame, datetime], DataFrame],
) -> DataFrame:
    lake = lake or Lake.temporary(spark)
    customer_dim, label_dim = concurrently(
        spark,
        [
            partial(job, spark, data_dir, lake)
            for job in (silver_dim_clientes, store_labels)
        ],
    )
    facts = CleanData.from_folder(spark, data_dir).facts_of(feed, customer_dim)
    return lake.replace_table(
        "silver", name, for_display(facts, label_dim, utc_now())
    ).drop("updated")
