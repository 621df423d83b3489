"""End-to-end medallion pipeline: ingest landing files into bronze, then build silver and gold."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ourives.feeds import FEEDS
from ourives.ingest import layer as bronze_layer
from ourives.ingest.bronze_table import BronzeTable, LoadOptions, read_bronze
from ourives.operators.audit import row_counts
from ourives.operators.frames import union_all
from ourives.plans import gold, profile, silver
from ourives.plans.clean import StoredCleanData
from ourives.session import concurrently
from ourives.sources.bronze import table_location
from ourives.storage.lake import DEFAULT_PREFIX, Lake

logger = logging.getLogger(__name__)


class LayerBuildError(RuntimeError):
    """Raised when a run fails while building `layer`. Rerun on the same storage to recover."""

    def __init__(self, layer: str) -> None:
        super().__init__(f"the run stopped in the {layer} layer")
        self.layer = layer


@dataclass(frozen=True)
class RunReport:
    """The outputs of a successful pipeline run.

    Attributes:
        row_counts: `camada`, `tabela` and `total` for the 18 tables. Stored in gold.
        orphan_counts: `verificacao` and `qtd` for the four foreign key checks. Stored in silver.
        cliente_360: The customer 360 view.
    """

    row_counts: DataFrame
    orphan_counts: DataFrame
    cliente_360: DataFrame


def run(
    spark: SparkSession,
    root: str,
    prefix: str = DEFAULT_PREFIX,
    options: LoadOptions = LoadOptions(),
) -> RunReport:
    """Ingest new files from `<root>/landing/files`, then rebuild silver and gold from bronze.

    Missing objects are created as needed. A run is safe to retry after a failure at any point: no
    file is ingested twice, and silver and gold are fully overwritten.
    """
    return run_in_lake(Lake(spark, root, prefix), options)


def run_in_lake(lake: Lake, options: LoadOptions = LoadOptions()) -> RunReport:
    """Run the pipeline against an existing `Lake` instance. See `run`."""
    lake.set_up()
    with _wrap_layer_errors("bronze"):
        bronze_layer.refresh(lake, options)
        bronze = read_bronze(lake)
    with _wrap_layer_errors("silver"):
        silver_tables = silver.build(lake, bronze)
    with _wrap_layer_errors("gold"):
        gold_tables = gold.build(lake, StoredCleanData(lake, bronze))

    tables_by_layer = {
        "bronze": {feed.table: bronze[feed] for feed in FEEDS},
        "silver": silver_tables,
        "gold": {name: gold_tables[name] for name in gold.TABLES},
    }
    row_counts_df = union_all(
        row_counts(tables).selectExpr(f"'{layer}' AS camada", "*")
        for layer, tables in tables_by_layer.items()
    )
    row_counts_df, orphan_counts_df = concurrently(
        lake.spark,
        [
            partial(record, lake, "gold", "row_counts", row_counts_df),
            partial(
                record,
                lake,
                "silver",
                "orphan_counts",
                silver.count_orphans(silver_tables),
            ),
        ],
    )
    return RunReport(row_counts_df, orphan_counts_df, gold_tables[profile.VIEW])


def bootstrap_bronze(lake: Lake, data_dir: str) -> None:
    """Initialize the bronze tables from the exports in `data_dir`, without copying the data."""
    concurrently(
        lake.spark,
        [
            partial(BronzeTable(lake, feed).adopt, table_location(data_dir, feed))
            for feed in FEEDS
        ],
    )


def record(lake: Lake, layer: str, name: str, counts: DataFrame) -> DataFrame:
    """Write and log a report with one row per table or check, and return the persisted table."""
    report_df = lake.replace_table(layer, name, counts.coalesce(1))
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s: %s", name, [tuple(row) for row in report_df.collect()])
    return report_df


@contextmanager
def _wrap_layer_errors(layer: str) -> Iterator[None]:
    logger.info("Building the %s layer", layer)
    try:
        yield
    except Exception as error:
        logger.error("The %s layer failed: %s", layer, error)
        raise LayerBuildError(layer) from error
