"""Union several feeds into one stream, so that each micro-batch is committed across all of them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ourives.drain import run_available_now
from ourives.feeds import Feed
from ourives.operators.frames import union_all
from ourives.sources.bronze import Bronze
from ourives.storage.files import escape_glob
from ourives.storage.scratch import new_folder


def drain_feeds(
    streams: Bronze,
    feeds: Sequence[Feed],
    checkpoint_dir: str,
    merge_fn: Callable[[int, Bronze], object],
) -> None:
    """Like `run_available_now`, but call `merge_fn` with each batch's ID and its rows per feed.

    The batch is materialized once and read back in the caller's session. Each feed's queries can
    then skip the other feeds' files, use size statistics and run with adaptive query execution.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = streams[feeds[0]].sparkSession
        scratch_dir = new_folder(spark, "batch")
        batch_df.write.parquet(scratch_dir)
        staged_df = spark.read.schema(batch_df.schema).parquet(escape_glob(scratch_dir))

        def read_feed(feed: Feed) -> DataFrame:
            return staged_df.where(f"feed = '{feed.name}'").selectExpr(
                *feed.bronze_columns
            )

        merge_fn(batch_id, Bronze(read_feed))

    tagged_streams = (
        streams[feed].selectExpr("*", f"'{feed.name}' AS feed") for feed in feeds
    )
    run_available_now(union_all(tagged_streams), checkpoint_dir, process_batch)
