"""Jobs that stream the bronze tables in `data_dir` into a new table, and return it.

To keep the same table current in a lake, call `ourives.streaming.tables.follow` after every load.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ourives.plans.clean import known_customer_ids
from ourives.plans.measures import SUPORTE_TIPO, VENDAS_PRODUTO, Mart
from ourives.sources.bronze import Bronze
from ourives.storage.lake import Lake
from ourives.storage.scratch import materialize, new_folder
from ourives.streaming.backfill import backfill
from ourives.streaming.marts import LiveMarts, StreamingMart, union_marts
from ourives.streaming.routing import ROUTES, ReleasedSales, union_routes
from ourives.streaming.tables import STREAMING_TABLES, publish


def stream_latest_clientes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the clean customer table from a stream of customer rows."""
    return _run_backfill(spark, data_dir, "latest_clientes")


def stream_clean_vendas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain clean sales from two streams, holding each sale until its customer arrives."""
    return _run_backfill(spark, data_dir, "clean_vendas")


def stream_distinct_vendas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop redelivered and duplicate rows from the sales stream, keeping corrections."""
    return _run_backfill(spark, data_dir, "distinct_vendas")


def stream_vendas_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each row of a sales stream to an accepted, a held or a rejected table."""
    return _run_backfill(spark, data_dir, "vendas_integrity")


def stream_vendas_produto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the monthly product mart from a stream of sales and their corrections."""
    return _backfill_mart(spark, data_dir, VENDAS_PRODUTO)


def stream_suporte_tipo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the support mart as tickets are closed, rated and reclassified."""
    return _backfill_mart(spark, data_dir, SUPORTE_TIPO)


def stream_gold_marts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish the three gold marts to the catalog from three streams, in any arrival order."""
    lake = lake or Lake.temporary(spark)
    state_dir = f"{lake.folder('state', 'merged_marts')}/0"
    marts = LiveMarts(spark, state_dir, publish=partial(publish, lake))
    backfill(spark, marts, data_dir)
    return union_marts(publish(lake, marts.queries()))


def held_sales_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the sales stream, releasing each held row exactly once when its customer arrives."""
    lake = Lake.temporary(spark)
    sales = ReleasedSales(spark, lake.folder("state", "released_vendas"))
    backfill(spark, sales, data_dir, in_load_order=True)
    return union_routes(dict(zip(ROUTES, publish(lake, sales.queries()).values())))


def stream_cliente_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the customer profiles from three streams, regardless of arrival order."""
    return _run_backfill(spark, data_dir, "cliente_360")


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor load volume and the share of invalid rows per feed over sliding seven-day windows."""
    return _run_backfill(spark, data_dir, "load_monitor")


def _run_backfill(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    bronze = Bronze.from_folder(spark, data_dir)
    table = STREAMING_TABLES[name](spark, new_folder(spark, name), bronze)
    return backfill(spark, table, data_dir)


def _backfill_mart(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    customer_ids = materialize(known_customer_ids(Bronze.from_folder(spark, data_dir)))
    table = StreamingMart(spark, new_folder(spark, mart.name), mart, customer_ids)
    return backfill(spark, table, data_dir)
