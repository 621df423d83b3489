"""Backfill a streaming table from exported bronze tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ourives.feeds import Feed, to_ddl
from ourives.functions.dates import timestamp_ntz_literal
from ourives.operators.frames import summarize, union_all
from ourives.session import UNSORTED_WRITES, concurrently, defaults
from ourives.sources.bronze import Bronze, table_location
from ourives.sources.parquet_stream import stream_parquet
from ourives.storage import files
from ourives.storage.scratch import new_folder

# Earlier runs list their chunks in a glob, which must stay short. The final run reads the rest.
_MAX_EXPLICIT_PATHS = 1000


class StreamingTable(Protocol):
    """A persisted table maintained from the bronze streams of one or more feeds."""

    feeds: Sequence[Feed]

    def catch_up(self, streams: Bronze) -> None:
        """Process all rows available since the last checkpoint, then stop."""

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""


def backfill(
    spark: SparkSession,
    table: StreamingTable,
    data_dir: str,
    instalments: int = 3,
    *,
    in_load_order: bool = False,
) -> DataFrame:
    """Stream all rows of the bronze tables in `data_dir` into a new `table`, and return it.

    The rows are split across `instalments` runs, ordered by load time only if `in_load_order` is
    set. The stream stops after each run and resumes from its checkpoint for the next.
    """
    piece = (
        _load_time_bucket(spark, data_dir, table.feeds, instalments)
        if in_load_order
        else None
    )
    splits = concurrently(
        spark,
        [
            partial(_split_feed, spark, data_dir, feed, instalments, piece)
            for feed in table.feeds
        ],
    )
    splits_by_feed = dict(zip(table.feeds, splits))

    def read_stream(feed: Feed, run_number: int) -> DataFrame:
        source_dir, chunk_names = splits_by_feed[feed]
        num_visible = (
            min(len(chunk_names), _MAX_EXPLICIT_PATHS) * run_number // instalments
        )
        visible_chunks = chunk_names[:num_visible] if run_number < instalments else None
        return stream_parquet(
            spark, to_ddl(feed.bronze_columns), source_dir, visible_chunks
        )

    for run_number in range(1, instalments + 1):
        table.catch_up(Bronze(partial(read_stream, run_number=run_number)))
    return table.read()


def _load_time_bucket(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed], num_buckets: int
) -> Column:
    """Return each row's bucket index, splitting the feeds' load time range into equal intervals."""
    bronze = Bronze.from_folder(spark, data_dir)
    load_times_df = union_all(bronze[feed].select("updated") for feed in feeds)
    min_ts, max_ts = summarize(
        load_times_df, [], "min(updated)", "max(updated)"
    ).first()
    bounds = (
        [min_ts + (max_ts - min_ts) * n / num_buckets for n in range(1, num_buckets)]
        if min_ts
        else []
    )
    return sum(
        (
            (col("updated") >= timestamp_ntz_literal(bound)).cast("int")
            for bound in bounds
        ),
        lit(0),
    )


def _split_feed(
    spark: SparkSession, data_dir: str, feed: Feed, pieces: int, piece: Column | None
) -> tuple[str, list[str]]:
    """Split a feed into at least `pieces` chunks, and return their parent directory and names.

    A directory with enough files or subdirectories is streamed in place, unless the partition
    expression `piece` is given. A batch cannot be smaller than one file, so an export with too few
    entries is first rewritten to scratch storage, hash-partitioned by source file and load time.
    """
    if piece is None:
        location = table_location(data_dir, feed)
        entries = files.find(spark, location, "[!_.]*")
        if len(entries) >= pieces:
            return location, [entry.rpartition("/")[2] for entry in entries]
        piece = expr(f"pmod(xxhash64(arquivo_origem, updated), {pieces})")

    scratch_dir = new_folder(spark, feed.table)
    df = Bronze.from_folder(spark, data_dir)[feed]
    with defaults(spark, UNSORTED_WRITES):
        df.withColumn("piece", piece).write.parquet(scratch_dir, partitionBy="piece")
    return scratch_dir, [f"piece={index}" for index in range(pieces)]
