"""Gold marts maintained incrementally from changes instead of being rebuilt."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ourives.incremental.change_table import ChangeTable, unpivot_changes
from ourives.incremental.clean_tables import CleanTables
from ourives.operators.frames import summarize
from ourives.plans.measures import (
    Mart,
    column_types,
    signed_delta_exprs,
    total_sum_exprs,
)


class IncrementalMart:
    """A materialized mart. Changed groups are upserted and groups with no facts are deleted."""

    def __init__(self, spark: SparkSession, folder: str, mart: Mart) -> None:
        self._mart = mart
        self._table = ChangeTable(
            spark, folder, column_types(mart.groups), column_types(mart.totals)
        )

    def catch_up(self, clean: CleanTables) -> DataFrame:
        """Apply any unprocessed clean batches and return the resulting changes to the mart.

        The update's batch id is the number of clean batches processed so far.
        """
        start_batch_id = self._table.next_batch()
        batch_id = clean.next_batch()
        if start_batch_id <= batch_id:
            self.adjust(
                batch_id,
                unpivot_changes(
                    clean[self._mart.feed].changes_since(start_batch_id - 1)
                ),
            )
        return self._table.changes_since(start_batch_id)

    def adjust(self, batch_id: int, facts: DataFrame) -> None:
        """Add clean facts to the totals, retracting those flagged `withdrawn`."""
        group_keys = list(self._mart.groups)
        totals = self._mart.totals
        deltas = facts.selectExpr(*self._mart.grouping, *signed_delta_exprs(totals))
        total_exprs = accumulate_totals_sql(totals)
        self._table.merge(
            batch_id,
            summarize(deltas, group_keys, *total_sum_exprs(totals)),
            f"IF({total_exprs[0]} = 0, NULL, struct({', '.join(total_exprs)}))",
        )

    def read(self) -> DataFrame:
        return self._mart.present(self._table.read())

    def query(self) -> str:
        columns = ", ".join([*self._mart.groups, *self._mart.figures])
        return f"SELECT {columns} FROM ({self._table.query()})"


def get_changed_groups(changes: DataFrame, mart: Mart) -> DataFrame:
    """Return the groups whose totals changed, with the previous values as `old_<total>`."""
    return changes.selectExpr(
        *mart.groups,
        *(f"coalesce(before.{name}, 0) AS old_{name}" for name in mart.totals),
        *(f"coalesce(after.{name}, 0) AS {name}" for name in mart.totals),
    )


def accumulate_totals_sql(total_columns: Iterable[str]) -> list[str]:
    """Return SQL expressions that add the incoming delta to each total of a `ChangeTable` row."""
    return [f"coalesce(before.{name}, 0) + incoming.{name}" for name in total_columns]
