"""Customer tables maintained from the bronze streams."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ourives.drain import run_stateful_available_now
from ourives.feeds import CLIENTES, FACT_FEEDS, FEEDS, LINEAGE_COLUMNS, Feed, to_ddl
from ourives.incremental.change_table import ChangeTable, unpivot_changes
from ourives.incremental.marts import accumulate_totals_sql
from ourives.incremental.versions import LatestVersions
from ourives.operators.frames import summarize, union_all
from ourives.plans import measures, profile
from ourives.plans.clean import clean_records, clean_records_sql
from ourives.session import concurrently
from ourives.sources.bronze import Bronze
from ourives.streaming.batches import drain_feeds

_KEY = {"id_cliente": "bigint"}
_VERSION = f"struct({', '.join(CLIENTES.precedence)})"


class LatestCustomers:
    """The latest clean record per customer, with its lineage and the customer's valid row count.

    Spark's state store holds one version per customer, and each batch upserts only updated keys.
    """

    feeds = (CLIENTES,)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        value_columns = CLIENTES.version_columns | {"versions": "bigint"}
        self._table = ChangeTable(spark, folder, _KEY, value_columns)

    def catch_up(self, streams: Bronze) -> None:
        latest_df = summarize(
            streams.valid(CLIENTES),
            ["id_cliente"],
            f"max({_VERSION}) AS version",
            "count(*) AS versions",
        )
        run_stateful_available_now(
            latest_df.selectExpr("id_cliente", "version.*", "versions"),
            f"{self._folder}/progress",
            store_batch=lambda batch_df, batch_id: self._table.upsert(
                batch_id, batch_df
            ),
            is_stored=self._table.has_batch,
            output_mode="update",
        )

    def queries(self) -> dict[str, str]:
        return {
            "latest_clientes": clean_records_sql(
                self._table.query(), CLIENTES, *LINEAGE_COLUMNS, "versions"
            )
        }

    def read(self) -> DataFrame:
        return clean_records(self._table.read(), CLIENTES, *LINEAGE_COLUMNS, "versions")


class CustomerProfiles:
    """Customer 360 profiles, maintained incrementally from all three feeds.

    Totals accumulate for every customer ID that a fact references, and are exposed once the
    customer record arrives. Customers can therefore arrive arbitrarily late without their facts
    being reprocessed.
    """

    feeds = FEEDS

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._versions = {
            feed: LatestVersions(spark, f"{folder}/{feed.name}", feed)
            for feed in FACT_FEEDS
        }
        record_col = {"record": f"struct<{to_ddl(CLIENTES.version_columns)}>"}
        self._profiles = ChangeTable(
            spark,
            f"{folder}/profiles",
            _KEY,
            record_col | measures.column_types(profile.TOTALS),
        )

    def catch_up(self, streams: Bronze) -> None:
        drain_feeds(streams, self.feeds, f"{self._folder}/progress", self._merge)

    def queries(self) -> dict[str, str]:
        known_sql = f"SELECT *, record.* FROM ({self._profiles.query()}) WHERE record IS NOT NULL"
        return {
            "cliente_360": clean_records_sql(
                known_sql, CLIENTES, *profile.METRIC_EXPRESSIONS
            )
        }

    def read(self) -> DataFrame:
        known_df = self._profiles.read().where("record IS NOT NULL")
        return clean_records(
            known_df.selectExpr("*", "record.*"), CLIENTES, *profile.METRIC_EXPRESSIONS
        )

    def _merge(self, batch_id: int, bronze: Bronze) -> None:
        def compute_deltas(feed: Feed) -> DataFrame:
            changes_df = unpivot_changes(
                self._versions[feed].merge(batch_id, bronze[feed])
            )
            exprs = measures.signed_delta_exprs(profile.TOTALS_BY_FEED[feed])
            return changes_df.where(f"{feed.label} IS NOT NULL").selectExpr(
                "id_cliente", *exprs
            )

        customers_df = bronze.valid(CLIENTES).selectExpr(
            "id_cliente", f"{_VERSION} AS record"
        )
        deltas = concurrently(
            self._spark, [partial(compute_deltas, feed) for feed in FACT_FEEDS]
        )
        incoming_df = summarize(
            union_all([customers_df, *deltas]),
            ["id_cliente"],
            "max(record) AS record",
            *measures.total_sum_exprs(profile.TOTALS),
        )
        merge_exprs = [
            "greatest(before.record, incoming.record)",
            *accumulate_totals_sql(profile.TOTALS),
        ]
        self._profiles.merge(batch_id, incoming_df, f"struct({', '.join(merge_exprs)})")
