"""A keyed merge-on-read table backed by a per-batch change log."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from ourives.feeds import to_ddl
from ourives.operators.frames import summarize
from ourives.operators.joins import fits_broadcast, join_null_safe
from ourives.operators.key_filter import KeyBloomFilter
from ourives.operators.pruning import build_range_predicate
from ourives.storage.commits import Commits, parquet_query, read_parquet
from ourives.storage.scratch import materialize

_FILTER_BITS_PER_KEY = 16


class ChangeTable:
    """A table with one row per key, stored as a change log of numbered batches.

    Each change holds a key and its `before` and `after` structs; null means the row is absent. A
    batch writes only changed rows rather than the whole table, and its changes can feed downstream
    tables. A full snapshot is also written every `snapshot_every` batches, so a reader opens one
    snapshot and a bounded number of batches.

    Keys of type bigint are ids and must not be null; other keys use null-safe equality. Batch ids
    must increase, and a batch that is already committed is not applied again.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Mapping[str, str],
        values: Mapping[str, str],
        *,
        snapshot_every: int = 24,
    ) -> None:
        self._spark = spark
        self._keys = list(keys)
        self._id_keys = [key for key, sql_type in keys.items() if sql_type == "bigint"]
        self._snapshot_every = snapshot_every
        self._value_type = f"struct<{to_ddl(values)}>"
        self._value = f"CAST(struct({', '.join(values)}) AS {self._value_type})"
        self._entry = {**keys, "after": self._value_type, "batch": "bigint"}
        self._schema = to_ddl({**keys, "before": self._value_type} | self._entry)
        self._batches = Commits(spark, f"{folder}/changes", codec="zstd")
        self._snapshots = Commits(spark, f"{folder}/snapshots", codec="zstd")

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Return the current rows, or the table state before `before_batch` if given."""
        locations = self._live_locations(before_batch)
        df = self._entries(locations[:1]).drop("batch")
        if len(locations) > 1:
            changes_df = self._entries(locations[1:])
            unchanged_df = self._join(df, changes_df.select(*self._keys), "left_anti")
            df = unchanged_df.unionByName(self._newest(changes_df, "after"))
        return df.where("after IS NOT NULL").selectExpr(*self._keys, "after.*")

    def query(self) -> str:
        """Return SQL that reads the current rows from the stored files, for use in a view."""
        locations = self._live_locations()
        keys_sql = ", ".join(self._keys)
        base_sql, changes_sql = (
            parquet_query(self._entry, paths)
            for paths in (locations[:1], locations[1:])
        )
        rows_sql = f"SELECT {keys_sql}, after FROM ({base_sql}) AS first"
        if len(locations) > 1:
            join_condition = " AND ".join(
                f"first.{key} <=> later.{key}" for key in self._keys
            )
            rows_sql += f" LEFT ANTI JOIN ({changes_sql}) AS later ON {join_condition} UNION ALL"
            rows_sql += f" SELECT {keys_sql}, max_by(after, batch) FROM ({changes_sql}) GROUP BY {keys_sql}"
        return f"SELECT {keys_sql}, after.* FROM ({rows_sql}) WHERE after IS NOT NULL"

    def changes_since(self, batch_id: int) -> DataFrame:
        """Return the net change (`before` and `after`) per key since `batch_id`, inclusive."""
        batch_locations = self._batches.locations()
        locations = [
            batch_locations[commit_id]
            for commit_id in batch_locations
            if commit_id >= batch_id
        ]
        changes_df = read_parquet(self._spark, self._schema, locations)
        if len(locations) <= 1:
            return changes_df.drop("batch")
        agg_exprs = "min_by(before, batch) AS before", "max_by(after, batch) AS after"
        return summarize(changes_df, self._keys, *agg_exprs).where(
            "NOT before <=> after"
        )

    def merge(
        self,
        batch_id: int,
        batch_df: DataFrame,
        merge_sql: str = "incoming",
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Merge a batch with at most one row per key and return the resulting changes.

        For large tables, the scan is pruned to the id ranges in the batch. The batch's keys, or a
        Bloom filter of them, are broadcast so that few unrelated rows are shuffled.

        Args:
            merge_sql: SQL for a key's new value; a null result deletes the key. It can reference
                the `batch_df` columns, their values as the struct `incoming`, and the stored value
                as `before`.
            keys_from: A plain scan containing all keys of `batch_df`. Avoids materializing the
                batch just to get its keys.
        """
        if self.has_batch(batch_id):
            return self._changes_of(batch_id)
        joined_df = self._with_stored_values(batch_df, keys_from)
        changes_df = joined_df.selectExpr("*", f"{self._value} AS incoming").selectExpr(
            *self._keys, "before", f"CAST({merge_sql} AS {self._value_type}) AS after"
        )
        self.apply(batch_id, changes_df.where("NOT before <=> after"))
        return self._changes_of(batch_id)

    def upsert(self, batch_id: int, batch_df: DataFrame) -> None:
        """Insert or replace rows without reading the table. Their `before` is not recorded."""
        null_before_sql = f"CAST(NULL AS {self._value_type}) AS before"
        self.apply(
            batch_id,
            batch_df.selectExpr(
                *self._keys, null_before_sql, f"{self._value} AS after"
            ),
        )

    def apply(self, batch_id: int, changes_df: DataFrame) -> None:
        """Commit precomputed changes without looking up stored values, and snapshot if due."""
        latest_batch_id = self.next_batch() - 1
        if batch_id < latest_batch_id and not self.has_batch(batch_id):
            raise ValueError(f"batch {batch_id} cannot follow batch {latest_batch_id}")
        self._batches.write(
            batch_id, changes_df.selectExpr("*", f"{batch_id}L AS batch")
        )
        if (
            batch_id >= latest_batch_id
            and len(self._live_locations()) > self._snapshot_every
        ):
            columns = [*self._keys, f"{self._value} AS after", f"{batch_id}L AS batch"]
            self._snapshots.write(batch_id, self.read().selectExpr(*columns))

    def has_batch(self, batch_id: int) -> bool:
        return batch_id in self._batches.locations()

    def next_batch(self) -> int:
        return self._batches.next_number()

    def _with_stored_values(
        self, batch_df: DataFrame, keys_from: DataFrame | None
    ) -> DataFrame:
        locations = self._live_locations()
        if not locations:
            return batch_df.selectExpr(
                "*", f"CAST(NULL AS {self._value_type}) AS before"
            )
        entries_df = self._entries(locations)
        if not fits_broadcast(entries_df):
            if keys_from is None:
                batch_df = keys_from = materialize(batch_df)
            for key in self._id_keys:
                entries_df = entries_df.where(build_range_predicate(keys_from, key))
            entries_df = self._narrowed(entries_df, keys_from.select(*self._keys))
        return self._join(batch_df, self._newest(entries_df, "before"), "left")

    def _narrowed(self, entries_df: DataFrame, keys: DataFrame) -> DataFrame:
        """Filter entries to those matching `keys`, allowing Bloom filter false positives."""
        if fits_broadcast(keys):
            return self._join(entries_df, broadcast(keys.distinct()), "left_semi")
        typed_keys_df = keys.to(entries_df.select(*self._keys).schema)
        return KeyBloomFilter(
            typed_keys_df, _FILTER_BITS_PER_KEY * keys.count()
        ).possible(entries_df)

    def _changes_of(self, batch_id: int) -> DataFrame:
        location = self._batches.locations()[batch_id]
        return read_parquet(self._spark, self._schema, [location]).drop("batch")

    def _live_locations(self, before_batch: int | None = None) -> list[str]:
        """Return the paths of the latest snapshot, if any, and subsequent batches, oldest first."""
        end = math.inf if before_batch is None else before_batch
        snapshots = self._snapshots.locations()
        batches = self._batches.locations()
        snapshot_id = max(
            (batch_id for batch_id in snapshots if batch_id < end), default=-1
        )
        change_locations = [
            folder
            for batch_id, folder in batches.items()
            if snapshot_id < batch_id < end
        ]
        return (
            [snapshots[snapshot_id], *change_locations]
            if snapshot_id in snapshots
            else change_locations
        )

    def _entries(self, locations: list[str]) -> DataFrame:
        return read_parquet(self._spark, self._schema, locations).drop("before")

    def _newest(self, entries_df: DataFrame, alias: str) -> DataFrame:
        return summarize(entries_df, self._keys, f"max_by(after, batch) AS {alias}")

    def _join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        if self._id_keys == self._keys:
            return left.join(right, self._keys, how)
        return join_null_safe(left, right, self._keys, how)


def unpivot_changes(changes_df: DataFrame) -> DataFrame:
    """Unpivot non-null `before` and `after` values into rows, flagging `before` as `withdrawn`."""
    unpivoted_df = changes_df.selectExpr(
        "stack(2, true, before, false, after) AS (withdrawn, side)"
    )
    return unpivoted_df.where("side IS NOT NULL").selectExpr("withdrawn", "side.*")


def project_changes(
    changes_df: DataFrame, key: str, values: Sequence[str], condition: str = "true"
) -> DataFrame:
    """Derive the changes of a view that selects SQL `values` from rows matching `condition`.

    In both arguments, `{}` is a placeholder for the row, as in `trim({}.nome) AS nome`.
    """
    sql_template = f"IF({{}} IS NOT NULL AND {condition}, struct({', '.join(values)}), NULL) AS {{}}"
    projections = (
        sql_template.replace("{}", struct_col) for struct_col in ("before", "after")
    )
    return changes_df.selectExpr(key, *projections).where("NOT before <=> after")


def list_superseded_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the snapshot and batch folders no longer needed, even to replay the latest batch."""
    batches = Commits(spark, f"{folder}/changes").locations()
    snapshots = Commits(spark, f"{folder}/snapshots").locations()
    snapshot_id = max(
        (batch_id for batch_id in snapshots if batch_id < max(batches)), default=-1
    )
    return [
        *(
            location
            for batch_id, location in snapshots.items()
            if batch_id < snapshot_id
        ),
        *(
            location
            for batch_id, location in batches.items()
            if batch_id <= snapshot_id
        ),
    ]
