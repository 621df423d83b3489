"""A dimension with stable surrogate keys, so previously stored facts stay valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ourives.feeds import to_ddl
from ourives.operators.dimensions import extend_dimension
from ourives.operators.frames import summarize
from ourives.storage.commits import Commits, parquet_query


class StableDimension:
    """The distinct trimmed values of a bronze column, with surrogate keys in load order."""

    def __init__(
        self, spark: SparkSession, folder: str, label: str, id_column: str
    ) -> None:
        self._label = label
        self._id = id_column
        self._columns = {
            id_column: "int",
            label: "string",
            "first_seen": "timestamp_ntz",
        }
        self._additions = Commits(spark, folder)

    def extend(self, df: DataFrame) -> None:
        """Append new labels, assigning surrogate keys that follow the current maximum."""
        label, existing_df = self._label, self.read()
        incoming_df = summarize(
            df.where(f"{label} IS NOT NULL"),
            [f"trim({label}) AS {label}"],
            "min(updated) AS first_seen",
        )
        new_members = extend_dimension(
            existing_df, incoming_df, label, self._id, ["first_seen"]
        )
        self._additions.write(self._additions.next_number(), new_members)

    def read(self) -> DataFrame:
        return self._additions.read(to_ddl(self._columns))

    def query(self) -> str:
        return parquet_query(self._columns, list(self._additions.locations().values()))
