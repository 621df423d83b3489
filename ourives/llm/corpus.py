"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from ourives.llm.text import SLICE_BYTES, valid_text
from ourives.session import set_where_unset

# Up to about 64 MB in memory for rows with a few numeric columns.
_MAX_BROADCAST_ROWS = 500_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `SLICE_BYTES` unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, which can reach 64 MB by default. The
    setting is not restored afterwards because the operators' results are evaluated lazily.
    """
    set_where_unset(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with intermediate columns."""
    return docs.select(col("doc_id").cast("bigint"), valid_text())


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions for a step that is costly for its input size."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small materialized table with a few numeric values per document.

    Joining it to the corpus would otherwise shuffle all the text, so broadcasting pays off well
    above the session's usual threshold. Rows are counted first, and tables with more than
    `_MAX_BROADCAST_ROWS` fall back to a shuffle join.
    """
    broadcast_enabled = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    should_broadcast = broadcast_enabled and df.count() <= _MAX_BROADCAST_ROWS
    return broadcast(df) if should_broadcast else df
