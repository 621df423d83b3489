"""Gold marts maintained from fact streams that include corrections."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ourives.drain import run_available_now
from ourives.feeds import FACT_FEEDS, Feed
from ourives.incremental.change_table import unpivot_changes
from ourives.incremental.clean_tables import CleanTables
from ourives.incremental.gold import MARTS
from ourives.incremental.marts import IncrementalMart
from ourives.incremental.versions import LatestVersions, to_clean_changes
from ourives.operators.frames import union_all
from ourives.plans.measures import Mart
from ourives.session import concurrently
from ourives.sources.bronze import Bronze
from ourives.streaming.batches import drain_feeds


class StreamingMart:
    """A mart over a static set of customers. Each new fact version retracts the previous one."""

    def __init__(
        self, spark: SparkSession, folder: str, mart: Mart, customer_ids: DataFrame
    ) -> None:
        self.feeds = (mart.feed,)
        self._feed = mart.feed
        self._folder = folder
        self._customer_ids = customer_ids
        self._versions = LatestVersions(
            spark, f"{folder}/versions", mart.feed, checks_customers=True
        )
        self._mart = IncrementalMart(spark, f"{folder}/mart", mart)

    def catch_up(self, streams: Bronze) -> None:
        run_available_now(
            streams.valid(self._feed), f"{self._folder}/progress", self._store_batch
        )

    def read(self) -> DataFrame:
        return self._mart.read()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = self._versions.merge(batch_id, batch_df, self._customer_ids)
        self._mart.adjust(
            batch_id, unpivot_changes(to_clean_changes(changes_df, self._feed))
        )


class LiveMarts:
    """Selected gold marts, maintained from both the fact streams and the customer stream.

    Early-arriving facts are held indefinitely and included from the batch in which their customer
    arrives. After each batch, `publish` is called with the `queries` of the updated marts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        mart_names: Sequence[str] = tuple(MARTS),
        fact_feeds: Sequence[Feed] = FACT_FEEDS,
        publish: Callable[[Mapping[str, str]], object] | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._names = mart_names
        self._publish = publish
        self._clean = CleanTables(spark, folder, fact_feeds)
        self.feeds = self._clean.feeds

    def catch_up(self, streams: Bronze) -> None:
        drain_feeds(streams, self.feeds, f"{self._folder}/progress", self._merge)

    def queries(self) -> dict[str, str]:
        return self._update()

    def read(self) -> DataFrame:
        marts = {name: self._spark.sql(query) for name, query in self.queries().items()}
        return union_marts(marts) if len(marts) > 1 else marts[self._names[0]]

    def _merge(self, batch_id: int, bronze: Bronze) -> None:
        self._clean.merge(batch_id, bronze)
        queries = self._update()
        if self._publish:
            self._publish(queries)

    def _update(self) -> dict[str, str]:
        """Refresh any mart that lags behind the clean tables, and return each mart's SQL."""
        tasks = [
            partial(MARTS[name], self._spark, f"{self._folder}/{name}", self._clean)
            for name in self._names
        ]
        updates = concurrently(self._spark, tasks)
        return {name: update.query for name, update in zip(self._names, updates)}


def union_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union all three marts, with the mart name in `tabela` and nulls for missing columns."""
    df = union_all(
        mart.selectExpr(f"'{name}' AS tabela", "*") for name, mart in marts.items()
    )
    dimension_columns = (
        "tabela ano mes produto id_cliente nome estado tipo_problema canal".split()
    )
    return df.select(*dimension_columns, *df.drop(*dimension_columns).columns)
