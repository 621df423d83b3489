"""Erasure of personal data (PII) for long-inactive customers."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ourives.feeds import CLIENTES, FEEDS
from ourives.functions.dates import timestamp_ntz_literal
from ourives.ingest.bronze_table import BronzeTable, read_bronze
from ourives.maintenance.retention import list_obsolete_folders
from ourives.operators.frames import union_all
from ourives.operators.joins import join_parent
from ourives.plans import gold, silver
from ourives.plans.clean import StoredCleanData
from ourives.storage import files
from ourives.storage.lake import TABLE_LAYERS, Lake
from ourives.storage.scratch import materialize
from ourives.streaming import warehouse
from ourives.streaming.tables import follow, list_tables_with_state

logger = logging.getLogger(__name__)

# Masking preserves whether required fields are null, so exactly the same rows remain valid.
_ERASURE_EXPRESSIONS = {
    "nome": "IF(nome IS NULL, NULL, 'Não Informado')",
    "data_nascimento": "IF(data_nascimento IS NULL, NULL, DATE '1900-01-01')",
    "sexo": "NULL",
    "cidade": "NULL",
}


@dataclass(frozen=True)
class ErasureResult:
    """The result of an erasure run.

    Attributes:
        clientes: The stored bronze customer rows with an `erased` flag.
        to_remove: Folders that may still contain PII: all obsolete folders, an adopted export, and
            customer data written by standalone jobs. The landing folder is not checked.
    """

    clientes: DataFrame
    to_remove: list[str]


def erase_inactive_customers(lake: Lake, cutoff: datetime) -> ErasureResult:
    """Mask PII in customer rows loaded before `cutoff` whose id is in no later row of any feed.

    Every version of these customers is masked, then the silver, gold and streaming tables are
    rebuilt. Ids, states, sales and tickets are preserved, so metrics do not change. Values of
    undeclared columns are also preserved. Rerun the job if it fails.
    """
    table = BronzeTable(lake, CLIENTES)
    _, recent = read_bronze(lake).split_at(cutoff)
    active = union_all(
        recent[feed].selectExpr("id_cliente", "true AS active") for feed in FEEDS
    )
    add_erased_flag = partial(
        _with_erased_flag, active=materialize(active.distinct()), cutoff=cutoff
    )

    old_parts = table.parts()
    df = table.read_parts(old_parts)
    mask_exprs = {
        name: expr(f"IF(erased, {mask}, {name})")
        for name, mask in _ERASURE_EXPRESSIONS.items()
    }
    erased = add_erased_flag(df).withColumns(mask_exprs).drop("erased")
    table.rewrite(old_parts, erased, check=partial(_validate_row_count, df))

    bronze = read_bronze(lake)
    silver.build(lake, bronze)
    if warehouse.has_warehouse_state(lake):
        warehouse.update(lake.spark, lake.root, lake.prefix)
    else:
        gold.build(lake, StoredCleanData(lake, bronze))
    for name in list_tables_with_state(lake):
        follow(lake, name)

    to_remove = _drop_nested_folders(
        [*list_obsolete_folders(lake), *_list_derived_folders(lake)]
    )
    logger.warning(
        "The erasure is complete once %d folders are removed", len(to_remove)
    )
    return ErasureResult(add_erased_flag(table.read()), to_remove)


def _with_erased_flag(
    clientes: DataFrame, active: DataFrame, cutoff: datetime
) -> DataFrame:
    joined = join_parent(
        clientes, active, ["id_cliente"], "left", spread_by="spark_partition_id()"
    )
    is_erased = col("active").isNull() & (
        col("updated") < timestamp_ntz_literal(cutoff)
    )
    return joined.select(*clientes.columns, is_erased.alias("erased"))


def _list_derived_folders(lake: Lake) -> list[str]:
    """List quarantine, history and merged table folders with PII. Their jobs can rebuild them."""
    merged_folders = files.find(
        lake.spark, lake.root, f"state/merged_*/0/{CLIENTES.name}"
    )
    state_folders = [
        folder.removesuffix(f"/0/{CLIENTES.name}") for folder in merged_folders
    ]
    path_fragments = [
        f"/state/{folder.rpartition('/')[2]}/" for folder in state_folders
    ]
    rebuilt_tables = {*silver.TABLES, *gold.TABLES, CLIENTES.clean_table}

    def contains_pii(layer: str, name: str) -> bool:
        table = lake.table(layer, name)
        if layer in ("silver", "gold"):
            return (
                name not in rebuilt_tables
                and not _ERASURE_EXPRESSIONS.keys().isdisjoint(table.columns)
            )
        return any(
            fragment in path
            for path in table.inputFiles()
            for fragment in path_fragments
        )

    tables = [
        (layer, name) for layer in TABLE_LAYERS for name in lake.table_names(layer)
    ]
    return [
        *state_folders,
        *(lake.folder(*table) for table in tables if contains_pii(*table)),
    ]


def _drop_nested_folders(folders: Iterable[str]) -> list[str]:
    top_level = []
    for folder in sorted(set(folders), key=lambda path: path.split("/")):
        if not top_level or not folder.startswith(f"{top_level[-1]}/"):
            top_level.append(folder)
    return top_level


def _validate_row_count(old: DataFrame, new: DataFrame) -> None:
    if old.count() != new.count():
        raise OSError(
            "the erased files do not hold as many rows, so the old ones stay in use"
        )
