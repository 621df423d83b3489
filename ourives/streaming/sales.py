"""Tables maintained from the sales stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ourives.drain import run_stateful_available_now
from ourives.feeds import CLIENTES, VENDAS, to_ddl
from ourives.incremental.clean_tables import CleanTables
from ourives.operators.frames import trim_columns
from ourives.sources.bronze import Bronze
from ourives.storage.commits import Commits, parquet_query
from ourives.streaming.batches import drain_feeds


class StreamedCleanSales:
    """Clean sales, merged batch by batch. A sale is held until its customer arrives."""

    feeds = (CLIENTES, VENDAS)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._clean = CleanTables(spark, folder, [VENDAS])

    def catch_up(self, streams: Bronze) -> None:
        drain_feeds(streams, self.feeds, f"{self._folder}/progress", self._clean.merge)

    def queries(self) -> dict[str, str]:
        return {"clean_vendas": self._clean[VENDAS].query()}

    def read(self) -> DataFrame:
        return self._clean[VENDAS].read()


class DistinctSales:
    """One row per distinct version of a sale: duplicates are dropped and corrections are kept.

    There is no watermark, because a duplicate may arrive years later.
    """

    feeds = (VENDAS,)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._batches = Commits(spark, f"{folder}/rows")

    def catch_up(self, streams: Bronze) -> None:
        sales_df = (
            streams[VENDAS].where("id_venda IS NOT NULL").selectExpr(*VENDAS.columns)
        )
        run_stateful_available_now(
            trim_columns(sales_df, VENDAS.text_columns).dropDuplicates(),
            f"{self._folder}/progress",
            store_batch=lambda batch_df, batch_id: self._batches.write(
                batch_id, batch_df
            ),
            is_stored=lambda batch_id: batch_id in self._batches.locations(),
            output_mode="append",
        )

    def queries(self) -> dict[str, str]:
        batch_dirs = list(self._batches.locations().values())
        return {"distinct_vendas": parquet_query(VENDAS.columns, batch_dirs)}

    def read(self) -> DataFrame:
        return self._batches.read(to_ddl(VENDAS.columns))
