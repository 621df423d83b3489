"""Helpers for running streaming queries with the `availableNow` trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ourives.session import defaults

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available_now(
    stream_df: DataFrame,
    checkpoint_location: str,
    store_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Pass all currently available input to `store_batch` in micro-batches, then stop.

    The next call resumes from `checkpoint_location`. An interrupted batch is replayed with the
    same rows and batch id, so `store_batch` must be idempotent.
    """
    spark = stream_df.sparkSession
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(store_batch)
        .trigger(availableNow=True)
    )
    with defaults(spark, _small_file_defaults(spark)):
        # The query copies the session config on start, so the state settings are only needed here.
        with defaults(spark, _state_defaults(spark)):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def run_stateful_available_now(
    stream_df: DataFrame,
    checkpoint_location: str,
    store_batch: Callable[[DataFrame, int], object],
    is_stored: Callable[[int], bool],
    output_mode: str,
) -> None:
    """Run a stateful stream (aggregation or deduplication) with `run_available_now`.

    Spark commits a batch's state only when the batch is consumed. A replayed batch whose output is
    already stored is therefore still evaluated, by writing it to the `noop` sink.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_stored(batch_id):
            batch_df.write.format("noop").mode("append").save()
        else:
            store_batch(batch_df, batch_id)

    run_available_now(stream_df, checkpoint_location, process_batch, output_mode)


def _small_file_defaults(spark: SparkSession) -> dict[str, str]:
    """Return config defaults for reading many small files.

    By default, Spark launches one task per file to get its size, and reads 32 files per task. In
    local mode, listing a few thousand files on the driver is faster than launching a job.
    """
    sc = spark.sparkContext
    discovery_prefix = "spark.sql.sources.parallelPartitionDiscovery"
    return {
        f"{discovery_prefix}.threshold": (
            "4096" if sc.master.startswith("local") else "32"
        ),
        f"{discovery_prefix}.parallelism": str(sc.defaultParallelism),
        "spark.sql.files.openCostInBytes": "32k",
    }


def _state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return config defaults for the RocksDB state store.

    Late rows are never dropped, so state is never evicted and must be able to outgrow the heap.

    The state partition count is fixed on the first run. Spark's default of 200 is too high for one
    machine and too low for a large cluster, but a reasonable minimum for a cluster yet to scale up.
    """
    sc = spark.sparkContext
    min_partitions = 1 if sc.master.startswith("local") else 200
    return {
        "spark.sql.shuffle.partitions": str(max(min_partitions, sc.defaultParallelism)),
        f"{_STATE_STORE}.providerClass": _ROCKS_DB,
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    }
