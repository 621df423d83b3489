"""Incrementally maintained clean sales and support ticket tables, with change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ourives.feeds import Feed
from ourives.incremental.change_table import ChangeTable, project_changes
from ourives.incremental.versions import LatestVersions, to_clean_changes
from ourives.operators.joins import join_parent
from ourives.plans.clean import clean_records, clean_records_sql


class CleanFacts:
    """A clean fact table that matches a full rebuild from all merged rows after every batch.

    Stores the latest version of each fact, flagged by whether its customer exists. The few
    otherwise valid facts with a missing customer are also tracked in a separate pending table.
    When a customer arrives late, their pending facts are merged again without scanning the rest.
    """

    def __init__(self, spark: SparkSession, folder: str, feed: Feed) -> None:
        self._feed = feed
        self._versions = LatestVersions(
            spark, f"{folder}/versions", feed, checks_customers=True
        )
        self._waiting = ChangeTable(
            spark, f"{folder}/waiting", {feed.key: "bigint"}, feed.version_columns
        )

    def merge(
        self,
        batch_id: int,
        df: DataFrame,
        customers: DataFrame,
        new_customers: DataFrame,
    ) -> None:
        """Merge bronze rows, given all clean `customers` and this batch's `new_customers`.

        On failure, retry with the same batch id and rows. Completed steps are skipped.
        """
        feed = self._feed
        df = df.select(*feed.bronze_columns)
        if self._waiting.next_batch():
            pending = self._waiting.read(before_batch=batch_id)
            resolved = join_parent(
                pending, new_customers, ["id_cliente"], "left_semi", spread_by=feed.key
            )
            df = df.unionByName(resolved)
        changes = self._versions.merge(batch_id, df, customers)
        version_exprs = [f"{{}}.{name}" for name in feed.version_columns]
        is_pending = f"NOT {{}}.known AND {{}}.{feed.label} IS NOT NULL"
        self._waiting.apply(
            batch_id, project_changes(changes, feed.key, version_exprs, is_pending)
        )

    def next_batch(self) -> int:
        return self._waiting.next_batch()

    def changes_since(self, batch_id: int) -> DataFrame:
        """Return the id, `before` and `after` of each clean fact changed from `batch_id` onward."""
        return to_clean_changes(self._versions.changes_since(batch_id), self._feed)

    def read(self) -> DataFrame:
        return clean_records(self._versions.read().where("known"), self._feed)

    def query(self) -> str:
        return clean_records_sql(
            f"SELECT * FROM ({self._versions.query()}) WHERE known", self._feed
        )


def to_change_feed(changes: DataFrame) -> DataFrame:
    """Return changed facts with their `change_type`. Deletes carry the deleted row's values."""
    classified_df = changes.selectExpr(
        "* EXCEPT (before, after)",
        "coalesce(after, before) AS fact",
        """CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete'
                ELSE 'update' END AS change_type""",
    )
    return classified_df.selectExpr(
        "* EXCEPT (fact, change_type)", "fact.*", "change_type"
    )
