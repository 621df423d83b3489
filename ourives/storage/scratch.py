"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

They outlive the loss of any executor. Returned DataFrames read from them lazily, so they are left
in place; give the folder an expiry rule.
"""

from __future__ import annotations

import tempfile
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ourives.storage import files


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path that every executor can access."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_dir(spark)}/ourives-{app_id}/{prefix}-{uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and return a DataFrame that reads them back.

    This truncates the lineage and, unlike a checkpoint, gives downstream steps column pruning and
    accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    scratch_dir = new_folder(spark, "step")
    rows.write.parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(files.escape_glob(scratch_dir))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="ourives-")).as_uri())
    return sc.getCheckpointDir()
