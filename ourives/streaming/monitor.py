"""Monitor the load volume and share of invalid rows for each feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ourives.drain import run_stateful_available_now
from ourives.feeds import FEEDS
from ourives.incremental.change_table import ChangeTable
from ourives.operators.frames import summarize, union_all
from ourives.sources.bronze import Bronze

_OUTPUT_COLUMNS = (
    "* EXCEPT (last_load)",
    "invalid / total AS invalid_share",
    "last_load",
)


class LoadMonitor:
    """Total and invalid row counts per bronze table, over sliding windows of load time.

    A window starts every midnight. There is no watermark, so late rows are never dropped. The state
    holds one row per table and day.
    """

    feeds = FEEDS

    def __init__(self, spark: SparkSession, folder: str, window_days: int = 7) -> None:
        self._folder = folder
        self._window_days = window_days
        self._table = ChangeTable(
            spark,
            folder,
            keys={"tabela": "string", "window_start": "date"},
            values={
                "total": "bigint",
                "invalid": "bigint",
                "last_load": "timestamp_ntz",
            },
        )

    def catch_up(self, streams: Bronze) -> None:
        flagged_df = union_all(
            streams[feed].selectExpr(
                f"'{feed.table}' AS tabela",
                "updated",
                f"{feed.validity} IS NOT TRUE AS invalid",
            )
            for feed in FEEDS
        )
        windowed_df = summarize(
            flagged_df,
            ["tabela", f"window(updated, '{self._window_days} days', '1 day')"],
            "count(*) AS total",
            "count_if(invalid) AS invalid",
            "max(updated) AS last_load",
        )
        run_stateful_available_now(
            windowed_df.selectExpr("*", "date(window.start) AS window_start"),
            f"{self._folder}/progress",
            store_batch=lambda batch_df, batch_id: self._table.upsert(
                batch_id, batch_df
            ),
            is_stored=self._table.has_batch,
            output_mode="update",
        )

    def queries(self) -> dict[str, str]:
        return {
            "load_monitor": f"SELECT {', '.join(_OUTPUT_COLUMNS)} FROM ({self._table.query()})"
        }

    def read(self) -> DataFrame:
        return self._table.read().selectExpr(*_OUTPUT_COLUMNS)
