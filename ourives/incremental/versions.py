"""The latest version of every record in a feed, maintained incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ourives.feeds import Feed
from ourives.incremental.change_table import ChangeTable, project_changes
from ourives.operators.joins import find_broadcastable_orphans, fits_broadcast
from ourives.plans.clean import flag_known_customers, get_latest_valid_versions
from ourives.storage.scratch import materialize


class LatestVersions:
    """The latest valid bronze row per id, untrimmed and with its lineage.

    This is enough to decide whether a new row takes precedence, so duplicate and out-of-order rows
    are safe. With `checks_customers`, each version also records whether its customer was `known`
    at merge time. Merging the version again can change that flag from false to true.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feed: Feed,
        *,
        checks_customers: bool = False,
    ) -> None:
        self._feed = feed
        value_columns = feed.version_columns | (
            {"known": "boolean"} if checks_customers else {}
        )
        self._table = ChangeTable(
            spark, folder, {feed.key: feed.columns[feed.key]}, value_columns
        )
        self.read, self.query = self._table.read, self._table.query
        self.changes_since, self.next_batch = (
            self._table.changes_since,
            self._table.next_batch,
        )

    def merge(
        self, batch_id: int, df: DataFrame, customers: DataFrame | None = None
    ) -> DataFrame:
        """Upsert bronze rows and return the id, `before` and `after` of each changed record.

        The deduplicated rows are materialized when large joins need to scan them more than once.
        """
        incoming = get_latest_valid_versions(df, self._feed)
        materialized = None
        if customers is not None:
            customers = customers.select("id_cliente")
            orphan_keys = None
            if not fits_broadcast(customers):
                incoming = materialized = materialize(incoming)
                orphan_keys = find_broadcastable_orphans(
                    materialized, customers, "id_cliente"
                )
            if orphan_keys is None:
                incoming = flag_known_customers(
                    incoming, customers, spread_by=self._feed.key
                )
            else:
                incoming = _flag_known_customers(incoming, orphan_keys)
        return self._table.merge(
            batch_id, incoming, "greatest(before, incoming)", keys_from=materialized
        )


def _flag_known_customers(versions: DataFrame, orphan_keys: DataFrame) -> DataFrame:
    """Add a `known` flag to valid rows, true when the customer id is not in `orphan_keys`."""
    flagged_df = versions.join(
        orphan_keys.selectExpr("*", "true AS orphan"), "id_cliente", "left"
    )
    return flagged_df.selectExpr(*versions.columns, "orphan IS NULL AS known")


def to_clean_changes(changes: DataFrame, feed: Feed) -> DataFrame:
    """Convert changes to the latest versions into changes to the clean table.

    A newer row that differs only in whitespace padding or lineage produces no change.
    """
    value_exprs = [
        f"trim({{}}.{name}) AS {name}" if name in feed.text_columns else f"{{}}.{name}"
        for name in feed.attributes
    ]
    condition = (
        f"{{}}.known AND {{}}.{feed.label} IS NOT NULL" if feed.label else "true"
    )
    return project_changes(changes, feed.key, value_exprs, condition)
