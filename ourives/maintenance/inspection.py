"""Read-only helpers to open an existing lake in a new session and inspect its tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ourives.feeds import FEEDS
from ourives.ingest.bronze_table import BronzeTable
from ourives.operators.frames import summarize, union_all
from ourives.plans import gold, profile, silver
from ourives.session import concurrently
from ourives.storage.lake import DEFAULT_PREFIX, TABLE_LAYERS, Lake

_TABLES_BY_LAYER = {
    "bronze": [feed.table for feed in FEEDS],
    "silver": silver.TABLES,
    "gold": gold.TABLES,
}
_JSON_OPTIONS = """map(
    'ignoreNullFields', 'false', 'timestampNTZFormat', "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")"""


def open_lake(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX) -> Lake:
    """Register the lake's stored tables and the customer view in this session's catalog."""
    lake = Lake(spark, root, prefix)
    bronze_tables = [BronzeTable(lake, feed) for feed in FEEDS]
    other_tables = [
        (layer, name) for layer in TABLE_LAYERS for name in lake.table_names(layer)
    ]
    concurrently(
        spark,
        [
            *(table.publish for table in bronze_tables if table.exists()),
            *(partial(lake.table, *table) for table in other_tables),
        ],
    )
    if all(("silver", feed.clean_table) in other_tables for feed in FEEDS):
        profile.publish_view(lake)
    return lake


def inspect_lake(
    spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX, rows: int = 5
) -> DataFrame:
    """Return the row count and up to `rows` sample rows, as JSON, for each published table.

    The customer view gets twice as many sample rows. An empty table yields one row with `row_no`
    0. Tables that have not been built are omitted.
    """
    lake = open_lake(spark, root, prefix)
    targets = [
        (layer, name, rows)
        for layer, names in _TABLES_BY_LAYER.items()
        for name in names
    ]
    previews = [
        _preview_table(spark.table(lake.sql_name(layer, name)), limit).selectExpr(
            f"'{layer}' AS camada", f"'{name}' AS tabela", "*"
        )
        for layer, name, limit in [*targets, ("gold", profile.VIEW, 2 * rows)]
        if spark.catalog.tableExists(lake.sql_name(layer, name))
    ]
    if not previews:
        raise LookupError(f"there is no table under {lake.root}")
    tables = summarize(
        union_all(previews),
        ["camada", "tabela"],
        "max(total) AS total",
        "collect_list(row) AS rows",
    )
    return tables.selectExpr(
        "*", "posexplode_outer(rows) AS (place, row_json)"
    ).selectExpr(
        "camada", "tabela", "coalesce(place + 1, 0) AS row_no", "total", "row_json"
    )


def _preview_table(table: DataFrame, limit: int) -> DataFrame:
    json_expr = f"to_json(struct(*), {_JSON_OPTIONS}) AS row"
    preview = table.drop("load_id").limit(limit).selectExpr(json_expr)
    return union_all([summarize(table, [], "count(*) AS total"), preview])
