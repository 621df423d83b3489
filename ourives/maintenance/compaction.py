"""Compaction of the small files that frequent loads create in the bronze layer."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row

from ourives.feeds import FEEDS
from ourives.ingest.bronze_table import BronzeTable
from ourives.operators.frames import union_all
from ourives.session import concurrently, defaults
from ourives.storage import files
from ourives.storage.commits import read_parquet
from ourives.storage.lake import Lake
from ourives.storage.scratch import new_folder

TARGET_FILE_BYTES = 256 * 2**20
# Rows per sorted run. Sorting uses runs because rows take over 10x their file size in memory.
_RUN_ROWS = 1_000_000
# Stop Spark from merging a union of single partitions into one task, which would write one file.
_SEPARATE_FILES_CONF = {"spark.sql.unionOutputPartitioning": "false"}


def compact_bronze(lake: Lake, file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact each bronze table's small files to about `file_bytes` each, clustered by load time.

    Loads and earlier compactions that already have large files are skipped. Rows and ingestion
    progress are unchanged. Streaming tables restart from scratch because they track source files.
    Returns `tabela`, `rows_kept`, `files_before`, `bytes_before` and `files_after`. Use
    `list_obsolete_folders` to find what can be deleted.
    """
    tables = [BronzeTable(lake, feed) for feed in FEEDS]
    return union_all(
        concurrently(
            lake.spark, [partial(_compact_table, t, file_bytes) for t in tables]
        )
    )


def _compact_table(table: BronzeTable, file_bytes: int) -> DataFrame:
    part_sizes = _get_part_sizes(table)
    small_parts = [
        part
        for part, (count, size) in part_sizes.items()
        if size <= count * file_bytes / 4
    ]
    count, size = _sum_sizes([part_sizes[part] for part in small_parts])
    target_file_count = max(1, math.ceil(size / file_bytes))
    if count > target_file_count:
        df = table.read_parts(small_parts)
        compacted = _partition_by_range(
            df, ["updated", table.feed.key], target_file_count
        )
        with defaults(df.sparkSession, _SEPARATE_FILES_CONF):
            table.rewrite(
                small_parts, compacted, check=partial(_validate_same_rows, df)
            )

    files_before, bytes_before = _sum_sizes(list(part_sizes.values()))
    files_after, _ = _sum_sizes(list(_get_part_sizes(table).values()))
    return table.read().selectExpr(
        f"'{table.feed.table}' AS tabela",
        "count(*) AS rows_kept",
        f"{files_before}L AS files_before",
        f"{bytes_before}L AS bytes_before",
        f"{files_after}L AS files_after",
    )


def _partition_by_range(
    df: DataFrame, order: Sequence[str], num_partitions: int
) -> DataFrame:
    """Range-partition `df` by `order` into at most `num_partitions`, each made of sorted runs."""
    spark = df.sparkSession
    runs_per_file = max(1, math.ceil(df.count() / num_partitions / _RUN_ROWS))
    runs = df.repartitionByRange(
        num_partitions * runs_per_file, *order
    ).sortWithinPartitions(*order)
    if runs_per_file == 1:
        return runs
    folder = new_folder(spark, "runs")
    runs.write.parquet(folder, compression="zstd")
    run_paths = sorted(
        files.find(spark, folder, "part-*"), key=lambda path: (len(path), path)
    )
    return union_all(
        read_parquet(
            spark, df.schema.toDDL(), run_paths[start : start + runs_per_file]
        ).coalesce(1)
        for start in range(0, len(run_paths), runs_per_file)
    )


def _get_part_sizes(table: BronzeTable) -> dict[str, tuple[int, int]]:
    return {part: files.data_size(table.lake.spark, part) for part in table.parts()}


def _sum_sizes(sizes: Sequence[tuple[int, int]]) -> tuple[int, int]:
    return sum(count for count, _ in sizes), sum(size for _, size in sizes)


def _validate_same_rows(old: DataFrame, new: DataFrame) -> None:
    if _compute_checksum(old) != _compute_checksum(new):
        raise OSError(
            "the merged files do not hold the same rows, so the old ones stay in use"
        )


def _compute_checksum(df: DataFrame) -> Row:
    """Return the row count and sum of row hashes, sensitive to duplicates but not to row order."""
    digest = "sum(CAST(xxhash64(to_json(struct(*)), updated) AS decimal(38)))"
    return df.selectExpr("count(*)", digest).first()
