"""Registry of streaming tables, with helpers to refresh and publish them in a lake."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from ourives.feeds import FEEDS
from ourives.ingest.bronze_table import BronzeTable, read_bronze, read_bronze_streams
from ourives.plans.clean import known_customer_ids
from ourives.plans.measures import SUPORTE_TIPO, VENDAS_PRODUTO, Mart
from ourives.session import concurrently
from ourives.sources.bronze import Bronze
from ourives.storage import files
from ourives.storage.lake import Lake
from ourives.storage.scratch import materialize
from ourives.streaming.backfill import StreamingTable
from ourives.streaming.customers import CustomerProfiles, LatestCustomers
from ourives.streaming.marts import LiveMarts
from ourives.streaming.monitor import LoadMonitor
from ourives.streaming.routing import ReleasedSales, RoutedSales
from ourives.streaming.sales import DistinctSales, StreamedCleanSales


class NamedTable(StreamingTable, Protocol):
    def queries(self) -> dict[str, str]:
        """Return the SQL queries over the stored files, keyed by published table name."""


def _routed_sales(spark: SparkSession, folder: str, bronze: Bronze) -> RoutedSales:
    return RoutedSales(spark, folder, materialize(known_customer_ids(bronze)))


def _mart(mart: Mart, spark: SparkSession, folder: str, _: Bronze) -> LiveMarts:
    return LiveMarts(spark, folder, [mart.name], [mart.feed])


# Each factory opens its table in the given folder. Only `vendas_integrity` uses the bronze argument.
STREAMING_TABLES: dict[str, Callable[[SparkSession, str, Bronze], NamedTable]] = {
    "latest_clientes": lambda spark, folder, _: LatestCustomers(spark, folder),
    "clean_vendas": lambda spark, folder, _: StreamedCleanSales(spark, folder),
    "distinct_vendas": lambda spark, folder, _: DistinctSales(spark, folder),
    "cliente_360": lambda spark, folder, _: CustomerProfiles(spark, folder),
    "load_monitor": lambda spark, folder, _: LoadMonitor(spark, folder),
    "vendas_integrity": _routed_sales,
    "released_vendas": lambda spark, folder, _: ReleasedSales(spark, folder),
    "vendas_produto": partial(_mart, VENDAS_PRODUTO),
    "suporte_tipo": partial(_mart, SUPORTE_TIPO),
    "gold_marts": lambda spark, folder, _: LiveMarts(spark, folder),
}


def follow(lake: Lake, name: str) -> DataFrame:
    """Bring a streaming table up to date with the lake's bronze loads, publish it and return it."""
    table = STREAMING_TABLES[name](
        lake.spark, state_folder(lake, name), read_bronze(lake)
    )
    table.catch_up(read_bronze_streams(lake))
    publish(lake, table.queries())
    return table.read()


def publish(lake: Lake, queries: Mapping[str, str]) -> dict[str, DataFrame]:
    """Register streaming tables in `<prefix>_streams` and return their DataFrames by name."""
    tasks = [
        partial(lake.define_table, "streams", *named_query)
        for named_query in queries.items()
    ]
    return dict(zip(queries, concurrently(lake.spark, tasks)))


def list_tables_with_state(lake: Lake) -> list[str]:
    return [name for name in STREAMING_TABLES if has_state(lake, name)]


def has_state(lake: Lake, name: str) -> bool:
    return files.exists(lake.spark, lake.folder("state", name))


def state_folder(lake: Lake, name: str) -> str:
    """Return the folder where a bronze consumer stores its data and checkpoints.

    The path changes whenever a bronze table is reloaded or rewritten, to avoid double-counting
    its rows.
    """
    editions = "-".join(BronzeTable(lake, feed).edition for feed in FEEDS)
    return f"{lake.folder('state', name)}/{editions}"
