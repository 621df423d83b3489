"""Test that table writes are atomic, persist across sessions and never delete existing files."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from ourives.maintenance.retention import list_obsolete_folders
from ourives.storage import scratch
from ourives.storage.commits import Commits
from ourives.storage.lake import Lake
from tests.support import collect_sorted_rows

WRITE_EXCEPTIONS = (Py4JJavaError, PySparkException)


def create_failing_df(spark):
    return spark.range(10, numPartitions=2).where("assert_true(id < 9) IS NULL")


def test_commits_are_idempotent_and_atomic(spark, tmp_path):
    commits = Commits(spark, str(tmp_path))
    commits.write(0, spark.range(2))
    commits.write(0, spark.range(50))
    with pytest.raises(WRITE_EXCEPTIONS):
        commits.write(1, create_failing_df(spark))
    assert collect_sorted_rows(commits.read("id bigint")) == [(0,), (1,)]

    commits.write(1, spark.range(2, 3))
    assert collect_sorted_rows(commits.read("id bigint")) == [(0,), (1,), (2,)]


def test_replace_table_is_atomic(spark, lake):
    original_df = lake.replace_table("gold", "numbers", spark.range(2))
    with pytest.raises(WRITE_EXCEPTIONS):
        lake.replace_table("gold", "numbers", create_failing_df(spark))
    assert collect_sorted_rows(lake.table("gold", "numbers")) == [(0,), (1,)]

    lake.replace_table(
        "gold", "numbers", original_df.selectExpr("id", "id * 2 AS twice")
    )
    assert collect_sorted_rows(spark.table(lake.sql_name("gold", "numbers"))) == [
        (0, 0),
        (1, 2),
    ]
    assert collect_sorted_rows(original_df) == [(0,), (1,)]
    old_version_path, _failed_write_path = list_obsolete_folders(lake)
    assert collect_sorted_rows(spark.read.parquet(old_version_path)) == [(0,), (1,)]


def test_other_catalog_reads_latest_table_version(spark, lake):
    other_lake = Lake(spark, lake.root, f"{lake.prefix}_other")
    with pytest.raises(LookupError):
        other_lake.table("silver", "numbers")
    for row_count in (1, 2):
        lake.replace_table("silver", "numbers", spark.range(row_count))
        assert other_lake.table("silver", "numbers").count() == row_count


def test_replace_table_does_not_overwrite_managed_table(spark, lake):
    lake.set_up()
    spark.range(3).write.saveAsTable(lake.sql_name("gold", "theirs"))
    with pytest.raises(ValueError, match="not an external table"):
        lake.replace_table("gold", "theirs", spark.range(1))
    assert spark.table(lake.sql_name("gold", "theirs")).count() == 3


def test_lake_rejects_invalid_prefix_and_glob_root(spark, tmp_path):
    with pytest.raises(ValueError, match="plain SQL name"):
        Lake(spark, str(tmp_path), "two words")
    with pytest.raises(ValueError, match="glob pattern"):
        Lake(spark, str(tmp_path / "lake[1]"))


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_uri,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(file_uri.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )
