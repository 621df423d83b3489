"""Access to the three bronze tables, independent of their storage location."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ourives.feeds import Feed, to_ddl
from ourives.functions.dates import timestamp_ntz_literal
from ourives.storage.commits import read_parquet


class Bronze:
    """Typed, uncleaned tables indexed by feed, e.g. `bronze[VENDAS]`. Tables are opened lazily."""

    def __init__(self, reader: Callable[[Feed], DataFrame]) -> None:
        self._read = cache(reader)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Bronze:
        """Open the `bronze_<feed>.parquet` tables in `data_dir`, each a file or a folder."""

        def read_table(feed: Feed) -> DataFrame:
            return read_parquet(
                spark, to_ddl(feed.bronze_columns), [table_location(data_dir, feed)]
            )

        return cls(read_table)

    def __getitem__(self, feed: Feed) -> DataFrame:
        return self._read(feed)

    def valid(self, feed: Feed) -> DataFrame:
        """Return the rows that pass validation, including duplicates and superseded versions."""
        return self[feed].where(feed.validity)

    def split_at(self, cutoff: datetime) -> tuple[Bronze, Bronze]:
        """Split into rows loaded before `cutoff` (UTC) and rows loaded at or after it."""
        before_cutoff = col("updated") < timestamp_ntz_literal(cutoff)
        return (
            Bronze(lambda feed: self[feed].where(before_cutoff)),
            Bronze(lambda feed: self[feed].where(~before_cutoff)),
        )


def table_location(data_dir: str, feed: Feed) -> str:
    """Return the path of a feed's exported bronze table in `data_dir`."""
    return f"{data_dir}/{feed.table}.parquet"
