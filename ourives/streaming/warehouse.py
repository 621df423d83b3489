"""Incremental updates of a lake's clean and gold tables from new bronze loads."""

from __future__ import annotations

from collections import ChainMap
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ourives.feeds import CLIENTES, FACT_FEEDS, FEEDS
from ourives.incremental.clean_tables import CleanTables
from ourives.incremental.gold import (
    DIM_DATA,
    MARTS,
    TableDiff,
    TableUpdate,
    update_mart,
    update_star,
)
from ourives.ingest.bronze_table import read_bronze_streams
from ourives.operators.audit import row_counts
from ourives.operators.frames import union_all
from ourives.plans import profile
from ourives.session import concurrently
from ourives.storage.lake import DEFAULT_PREFIX, Lake
from ourives.streaming.batches import drain_feeds
from ourives.streaming.tables import has_state, state_folder

_STATE = "warehouse"
_SUMMARIES = MARTS | {DIM_DATA.name: partial(update_mart, mart=DIM_DATA)}


def update(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Merge unprocessed bronze rows into the clean and gold tables.

    The result matches a full rebuild, except that product and issue type ids never change,
    including ids assigned by a rebuild. All state is stored in the lake, and a failed run is safe
    to retry. Returns one row per gold table (`tabela`) with the number of `inserted`, `changed`
    and `deleted` keys and the `total` row count.
    """
    lake = Lake(spark, root, prefix)
    folder = state_folder(lake, _STATE)
    clean_tables = CleanTables(spark, folder)
    start_batch = clean_tables.next_batch()
    drain_feeds(
        read_bronze_streams(lake), FEEDS, f"{folder}/progress", clean_tables.merge
    )

    def update_summary(name: str) -> dict[str, TableUpdate]:
        return {name: _SUMMARIES[name](spark, f"{folder}/{name}", clean_tables)}

    def update_silver_and_customers() -> dict[str, TableUpdate]:
        for feed in FEEDS:
            lake.define_table("silver", feed.clean_table, clean_tables[feed].query())
        profile.publish_view(lake)
        diff = TableDiff.of(clean_tables[CLIENTES].changes_since(start_batch))
        return {"dim_cliente": TableUpdate(clean_tables[CLIENTES].query(), diff)}

    ids_folder = f"{lake.folder('state', 'ids')}/0"
    update_tasks = [
        *(
            partial(update_star, lake, folder, ids_folder, clean_tables, feed)
            for feed in FACT_FEEDS
        ),
        *(partial(update_summary, name) for name in _SUMMARIES),
        update_silver_and_customers,
    ]
    updates = ChainMap(*concurrently(spark, update_tasks))
    publish_tasks = [
        partial(lake.define_table, "gold", name, updates[name].query)
        for name in updates
    ]
    gold_tables = dict(zip(updates, concurrently(spark, publish_tasks)))
    change_counts = union_all(
        diff.tally().selectExpr(f"'{name}' AS tabela", "*")
        for name, (_, diff) in updates.items()
    )
    return change_counts.join(row_counts(gold_tables), "tabela")


def has_warehouse_state(lake: Lake) -> bool:
    """Return whether `update` has run on the lake, in which case rebuilding gold loses its ids."""
    return has_state(lake, _STATE)
