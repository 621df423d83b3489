"""Route each row of the sales stream to an accepted, a held or a rejected table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ourives.drain import run_available_now
from ourives.feeds import CLIENTES, VENDAS, to_ddl
from ourives.incremental.change_table import ChangeTable
from ourives.operators.frames import summarize, union_all
from ourives.operators.joins import join_parent
from ourives.plans.clean import flag_known_customers
from ourives.session import UNSORTED_WRITES, defaults
from ourives.sources.bronze import Bronze
from ourives.storage import files
from ourives.storage.commits import Commits, parquet_query, read_parquet
from ourives.streaming.batches import drain_feeds

ROUTES = ("accepted", "held", "rejected")

_REJECT_CONDITION = f"({VENDAS.validity} IS NOT TRUE OR produto IS NULL)"


class RoutedSales:
    """Three tables that together contain each sales row exactly once, as routed on arrival.

    A row is `rejected` if it is invalid or has no product. Otherwise it is `accepted` if its
    customer is in `customer_ids`, and `held` if not.
    """

    feeds = (VENDAS,)

    def __init__(
        self, spark: SparkSession, folder: str, customer_ids: DataFrame
    ) -> None:
        self._folder = folder
        self._customer_ids = customer_ids
        self._routes = _RouteStore(spark, f"{folder}/rows", VENDAS.bronze_columns)

    def catch_up(self, streams: Bronze) -> None:
        run_available_now(
            streams[VENDAS], f"{self._folder}/progress", self._store_batch
        )

    def queries(self) -> dict[str, str]:
        return {
            f"vendas_{route}_on_arrival": self._routes.query(route) for route in ROUTES
        }

    def read(self) -> DataFrame:
        return union_routes({route: self._routes.read(route) for route in ROUTES})

    def _store_batch(self, df: DataFrame, batch: int) -> None:
        df = flag_known_customers(
            df, self._customer_ids, spread_by="spark_partition_id()"
        )
        self._routes.write(batch, df)


class ReleasedSales:
    """Like `RoutedSales`, but a held row is accepted in the batch in which its customer arrives.

    Customers are inserted once and never deleted, so a row is released only once, and the held
    table is an anti join of all rows ever held against the known customers. A customer is known
    from the load time of their first valid row. That time becomes a sale's `released_at` if it is
    later than the sale's own load time, so customers must be streamed in load time order.
    """

    feeds = (CLIENTES, VENDAS)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        columns = VENDAS.bronze_columns | {"released_at": "timestamp_ntz"}
        self._routes = _RouteStore(spark, f"{folder}/rows", columns)
        self._customers = ChangeTable(
            spark,
            f"{folder}/customers",
            {"id_cliente": "bigint"},
            {"since": "timestamp_ntz"},
        )

    def catch_up(self, streams: Bronze) -> None:
        drain_feeds(streams, self.feeds, f"{self._folder}/progress", self._merge)

    def queries(self) -> dict[str, str]:
        accepted, held_on_arrival, rejected = map(self._routes.query, ROUTES)
        held = (
            f"SELECT * FROM ({held_on_arrival}) AS sale LEFT ANTI JOIN ({self._customers.query()})"
            " AS customer ON sale.id_cliente = customer.id_cliente"
        )
        return {
            "vendas_accepted": accepted,
            "vendas_held": held,
            "vendas_rejected": rejected,
        }

    def read(self) -> DataFrame:
        return union_routes(
            dict(zip(ROUTES, map(self._spark.sql, self.queries().values())))
        )

    def _merge(self, batch: int, bronze: Bronze) -> None:
        first_seen_df = summarize(
            bronze.valid(CLIENTES), ["id_cliente"], "min(updated) AS since"
        )
        new_customers_df = self._customers.merge(
            batch, first_seen_df, "coalesce(before, incoming)"
        )
        new_customers_df = new_customers_df.select("id_cliente", "after.since")
        join_keys = ["id_cliente"]
        salt_expr = "spark_partition_id()"
        new_sales_df = join_parent(
            bronze[VENDAS],
            self._customers.read(),
            join_keys,
            "left",
            spread_by=salt_expr,
        )
        released_df = join_parent(
            self._routes.read("held"),
            new_customers_df,
            join_keys,
            "inner",
            spread_by=salt_expr,
        )
        sales_df = new_sales_df.unionByName(released_df.drop("released_at")).selectExpr(
            "*",
            "since IS NOT NULL AS known",
            f"IF(NOT {_REJECT_CONDITION} AND since > updated, since, NULL) AS released_at",
        )
        self._routes.write(batch, sales_df)


def union_routes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the three tables, tagging each row with its `route`."""
    df = union_all(
        tables[route].selectExpr(f"'{route}' AS route", "*") for route in ROUTES
    )
    return df.select(*VENDAS.bronze_columns, *df.drop(*VENDAS.bronze_columns).columns)


class _RouteStore:
    """Storage for the three route tables, kept consistent by a single commit per batch."""

    def __init__(
        self, spark: SparkSession, folder: str, columns: Mapping[str, str]
    ) -> None:
        self._spark = spark
        self._columns = columns
        self._batches = Commits(spark, folder)

    def write(self, batch: int, df: DataFrame) -> None:
        """Write a batch partitioned by route, based on validity and the `known` customer flag."""
        route_expr = f"CASE WHEN {_REJECT_CONDITION} THEN 'rejected' WHEN known THEN 'accepted' ELSE 'held' END"
        routed_df = df.selectExpr(*self._columns, f"{route_expr} AS route")
        with defaults(routed_df.sparkSession, UNSORTED_WRITES):
            self._batches.write(batch, routed_df, partition_by=["route"])

    def read(self, route: str) -> DataFrame:
        partition_dirs = [
            f"{batch_dir}/route={route}" for batch_dir in self._batches_with(route)
        ]
        return read_parquet(self._spark, to_ddl(self._columns), partition_dirs)

    def query(self, route: str) -> str:
        return parquet_query(self._columns, self._batches_with(route), f"route={route}")

    def _batches_with(self, route: str) -> list[str]:
        partition_dirs = files.find(
            self._spark, self._batches.folder, f"*/route={route}"
        )
        attempt_names = {path.split("/")[-2] for path in partition_dirs}
        committed_dirs = self._batches.locations().values()
        return [path for path in committed_dirs if path.split("/")[-1] in attempt_names]
