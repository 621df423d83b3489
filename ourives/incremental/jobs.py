"""Jobs that build a table as of the load time `since`, then merge later loads incrementally.

Each job reports what the later loads changed. Given a `lake`, it resumes from the state stored by
earlier runs and publishes its table in `<prefix>_merged`. Reprocessing the same rows is idempotent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ourives.feeds import CLIENTES, VENDAS
from ourives.incremental.clean_tables import CleanTables
from ourives.incremental.customers import CleanCustomers, history
from ourives.incremental.dimensions import StableDimension
from ourives.incremental.facts import to_change_feed
from ourives.incremental.marts import IncrementalMart, get_changed_groups
from ourives.plans.measures import VENDAS_PRODUTO
from ourives.sources.bronze import Bronze
from ourives.storage.lake import Lake
from ourives.storage.scratch import new_folder

DEFAULT_SINCE = datetime(2024, 10, 1)


def clientes_upsert(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    since: datetime = DEFAULT_SINCE,
) -> DataFrame:
    """Upsert new rows into the clean customer table and return each customer with its outcome."""
    customers = CleanCustomers(
        spark, f"{_folder(spark, lake, 'clientes')}/{CLIENTES.name}"
    )
    for batch in Bronze.from_folder(spark, data_dir).split_at(since):
        outcomes = customers.merge(customers.next_batch(), batch[CLIENTES])
    _publish(lake, "clientes", customers.query())
    return (
        customers.read()
        .join(outcomes, "id_cliente", "left")
        .fillna({"outcome": "unchanged"})
    )


def vendas_merge_changes(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    since: datetime = DEFAULT_SINCE,
) -> DataFrame:
    """Merge new loads into the clean sales table and return the inserts, updates and deletes."""
    clean = CleanTables(spark, _folder(spark, lake, "vendas"), [VENDAS])
    for batch in Bronze.from_folder(spark, data_dir).split_at(since):
        clean.merge(clean.next_batch(), batch)
    _publish(lake, "vendas", clean[VENDAS].query())
    return to_change_feed(clean[VENDAS].changes_since(clean.next_batch() - 1))


def vendas_produto_restatement(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    since: datetime = DEFAULT_SINCE,
) -> DataFrame:
    """Refresh the monthly product mart and return the totals restated by new loads."""
    folder = _folder(spark, lake, "vendas_produto")
    clean = CleanTables(spark, folder, [VENDAS])
    mart = IncrementalMart(spark, f"{folder}/mart", VENDAS_PRODUTO)
    for batch in Bronze.from_folder(spark, data_dir).split_at(since):
        clean.merge(clean.next_batch(), batch)
        changes = mart.catch_up(clean)
    _publish(lake, "vendas_produto", mart.query())
    return get_changed_groups(changes, VENDAS_PRODUTO)


def dim_produto_stable_keys(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    since: datetime = DEFAULT_SINCE,
) -> DataFrame:
    """Add newly loaded products to the product dimension, preserving existing surrogate keys."""
    dimension = StableDimension(
        spark, _folder(spark, lake, "dim_produto"), "produto", "id_produto"
    )
    for batch in Bronze.from_folder(spark, data_dir).split_at(since):
        dimension.extend(batch[VENDAS])
    _publish(lake, "dim_produto", dimension.query())
    return dimension.read()


def clientes_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write every version of each customer with its validity period (SCD Type 2)."""
    versions = history(Bronze.from_folder(spark, data_dir)[CLIENTES])
    return (lake or Lake.temporary(spark)).replace_table(
        "silver", "clientes_history", versions
    )


def _folder(spark: SparkSession, lake: Lake | None, name: str) -> str:
    return (
        f"{lake.folder('state', f'merged_{name}')}/0"
        if lake
        else new_folder(spark, name)
    )


def _publish(lake: Lake | None, name: str, query: str) -> None:
    if lake:
        lake.define_table("merged", name, query)
