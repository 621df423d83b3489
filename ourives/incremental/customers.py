"""Incrementally maintained clean customer table and its SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ourives.feeds import CLIENTES
from ourives.incremental.versions import LatestVersions, to_clean_changes
from ourives.operators.frames import summarize
from ourives.operators.history import with_validity_periods
from ourives.operators.versions import latest_per_key
from ourives.plans.clean import clean_records, clean_records_sql

# A customer has at most one version per load, and this many fit comfortably in a single task.
_MAX_VERSIONS_PER_TASK = 50_000


class CleanCustomers:
    """The clean customer table, upserted from new bronze rows. Customers are never deleted."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._versions = LatestVersions(spark, folder, CLIENTES)

    def merge(self, batch_id: int, clientes: DataFrame) -> DataFrame:
        """Upsert bronze rows and return `id_cliente` and `outcome` for each insert or update."""
        return to_clean_changes(
            self._versions.merge(batch_id, clientes), CLIENTES
        ).selectExpr(
            "id_cliente", "IF(before IS NULL, 'inserted', 'updated') AS outcome"
        )

    def next_batch(self) -> int:
        return self._versions.next_batch()

    def changes_since(self, batch_id: int) -> DataFrame:
        return to_clean_changes(self._versions.changes_since(batch_id), CLIENTES)

    def read(self) -> DataFrame:
        return clean_records(self._versions.read(), CLIENTES)

    def query(self) -> str:
        return clean_records_sql(self._versions.query(), CLIENTES)


def history(clientes: DataFrame) -> DataFrame:
    """Return every version of each customer in bronze with its validity period (SCD Type 2)."""
    valid_df = clientes.where(CLIENTES.validity)
    latest_per_load = latest_per_key(
        valid_df, ["id_cliente", "updated"], CLIENTES.precedence
    )
    versions = clean_records(latest_per_load, CLIENTES, "updated")
    (load_count,) = summarize(clientes, [], "approx_count_distinct(updated)").first()
    split_keys = load_count > _MAX_VERSIONS_PER_TASK
    return with_validity_periods(
        versions, "id_cliente", CLIENTES.attributes, "updated", split_keys=split_keys
    )
