"""The clean customer table and the fact tables that depend on it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from ourives.feeds import CLIENTES, FACT_FEEDS, Feed
from ourives.incremental.customers import CleanCustomers
from ourives.incremental.facts import CleanFacts
from ourives.session import concurrently
from ourives.sources.bronze import Bronze


class CleanTables:
    """Clean tables indexed by feed, as in `clean[VENDAS]`, and updated together for each batch."""

    def __init__(
        self, spark: SparkSession, folder: str, fact_feeds: Sequence[Feed] = FACT_FEEDS
    ) -> None:
        self.feeds = (CLIENTES, *fact_feeds)
        self._spark = spark
        self._customers = CleanCustomers(spark, f"{folder}/{CLIENTES.name}")
        self._facts = {
            f: CleanFacts(spark, f"{folder}/{f.name}", f) for f in fact_feeds
        }

    def __getitem__(self, feed: Feed) -> CleanCustomers | CleanFacts:
        return self._customers if feed is CLIENTES else self._facts[feed]

    def next_batch(self) -> int:
        """Return the first batch id not yet committed to every table."""
        return min(self[feed].next_batch() for feed in self.feeds)

    def merge(self, batch_id: int, bronze_batch: Bronze) -> None:
        """Merge new bronze rows. After a failure, retry with the same batch id and rows."""
        outcomes_df = self._customers.merge(batch_id, bronze_batch[CLIENTES])
        new_customer_ids_df = outcomes_df.where("outcome = 'inserted'").select(
            "id_cliente"
        )
        customers_df = self._customers.read()
        concurrently(
            self._spark,
            [
                partial(
                    fact_table.merge,
                    batch_id,
                    bronze_batch[feed],
                    customers_df,
                    new_customer_ids_df,
                )
                for feed, fact_table in self._facts.items()
            ],
        )
