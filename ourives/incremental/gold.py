"""Gold tables updated incrementally from the change feeds of the clean tables.

Each update's batch id is the number of clean batches processed so far. Every table therefore
tracks its own progress, and a run that fails partway through the tables can simply be retried.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ourives.feeds import CLIENTES, SUPORTE, VENDAS, Feed, to_ddl
from ourives.functions.dates import calendar_attributes
from ourives.incremental.change_table import ChangeTable
from ourives.incremental.clean_tables import CleanTables
from ourives.incremental.marts import IncrementalMart
from ourives.operators.dimensions import extend_dimension
from ourives.operators.frames import summarize, union_all
from ourives.plans import gold
from ourives.plans.measures import (
    SALES_TOTALS,
    SUPORTE_TIPO,
    VENDAS_PRODUTO,
    Mart,
    TypedExpression,
)
from ourives.plans.silver import with_label_id
from ourives.storage.commits import Commits, parquet_query, read_parquet
from ourives.storage.lake import Lake

# Count sales per date, because a date stays in the dimension only while it has at least one sale.
DIM_DATA = Mart(
    name="dim_data",
    feed=VENDAS,
    groups={"data": TypedExpression("data_venda", "date")},
    totals={"sales": TypedExpression("1")},
    figures=calendar_attributes("data"),
)
_BUYERS_MART = Mart(
    "buyers",
    VENDAS,
    {"id_cliente": TypedExpression("id_cliente")},
    SALES_TOTALS,
    [*SALES_TOTALS],
)
_STAR_SCHEMAS = {
    VENDAS: ("dim_produto", "id_produto", "fact_vendas", gold.fact_vendas),
    SUPORTE: ("dim_tipo_suporte", "id_tipo_suporte", "fact_suporte", gold.fact_suporte),
}


class TableDiff(NamedTuple):
    """The `old` and `new` row for each key an update may have affected. Null means no row."""

    pairs: DataFrame

    @classmethod
    def between(
        cls, keys: Sequence[str], old_df: DataFrame, new_df: DataFrame
    ) -> TableDiff:
        """Build a diff from snapshots of a table before and after an update."""
        snapshots = {"old": old_df, "new": new_df}
        combined = union_all(
            snapshots[s].selectExpr(*keys, f"struct(*) AS {s}") for s in snapshots
        )
        return cls(summarize(combined, keys, "max(old) AS old", "max(new) AS new"))

    @classmethod
    def of(cls, changes: DataFrame, *exprs: str) -> TableDiff:
        """Build a diff from `ChangeTable` changes, projected to the output SQL `exprs` if given."""
        if not exprs:
            return cls(changes.selectExpr("before AS old", "after AS new"))
        keys = changes.drop("before", "after").columns
        old_df, new_df = (
            changes.where(f"{side} IS NOT NULL").selectExpr(*keys, f"{side}.*")
            for side in ("before", "after")
        )
        return cls.between(
            keys, old_df.selectExpr(*keys, *exprs), new_df.selectExpr(*keys, *exprs)
        )

    def tally(self) -> DataFrame:
        """Return one row with the counts of `inserted`, `changed` and `deleted` keys."""
        return summarize(
            self.pairs.where("old IS NOT NULL OR new IS NOT NULL"),
            [],
            "count_if(old IS NULL) AS inserted",
            "count_if(old != new) AS changed",
            "count_if(new IS NULL) AS deleted",
        )


class TableUpdate(NamedTuple):
    """The SQL query that reads an updated table, and the diff produced by the update."""

    query: str
    difference: TableDiff


def update_mart(
    spark: SparkSession, folder: str, clean: CleanTables, mart: Mart
) -> TableUpdate:
    """Update a mart's aggregates by adding new facts and retracting replaced or deleted ones."""
    table = IncrementalMart(spark, folder, mart)
    changes = table.catch_up(clean)
    return TableUpdate(table.query(), TableDiff.of(changes, *mart.figures))


def update_ranking(spark: SparkSession, folder: str, clean: CleanTables) -> TableUpdate:
    """Re-rank all buyers by their running totals, since a single sale can change every rank."""
    snapshots = Commits(spark, f"{folder}/editions")
    batch_id = clean.next_batch()
    old_paths, new_paths = [], []
    if batch_id not in snapshots.locations():
        totals = spark.sql(
            update_mart(spark, f"{folder}/buyers", clean, _BUYERS_MART).query
        )
        old_paths = list(snapshots.locations().values())[-1:]
        new_paths = [
            snapshots.write(
                batch_id, gold.rank_buyers_by_totals(clean[CLIENTES].read(), totals)
            )
        ]
    query = parquet_query(gold.RANKING_COLUMNS, [snapshots.locations()[batch_id]])
    rankings = (
        read_parquet(spark, to_ddl(gold.RANKING_COLUMNS), paths)
        for paths in (old_paths, new_paths)
    )
    return TableUpdate(query, TableDiff.between(["id_cliente"], *rankings))


MARTS = {
    VENDAS_PRODUTO.name: partial(update_mart, mart=VENDAS_PRODUTO),
    "gold_ranking_clientes": update_ranking,
    SUPORTE_TIPO.name: partial(update_mart, mart=SUPORTE_TIPO),
}


def update_star(
    lake: Lake, folder: str, ids_folder: str, clean: CleanTables, feed: Feed
) -> dict[str, TableUpdate]:
    """Assign surrogate keys to new dimension labels, then update the fact table.

    The dimension is seeded from the lake's gold dimension, if one exists. It is then stored in
    `ids_folder`, so its keys stay stable across rebuilds and fact table resets.
    """
    dimension_name, id_column, fact_name, build_facts = _STAR_SCHEMAS[feed]
    dim_columns = {id_column: "int", feed.label: "string"}
    dim_commits = Commits(lake.spark, f"{ids_folder}/{dimension_name}")
    if not dim_commits.locations() and lake.has_table("gold", dimension_name):
        dim_commits.write(0, lake.table("gold", dimension_name))
    old_dim = new_dim = dim_commits.read(to_ddl(dim_columns))
    fact_columns = dict(
        build_facts(clean[feed].read().limit(0), old_dim.limit(0)).drop(feed.key).dtypes
    )
    facts = ChangeTable(
        lake.spark, f"{folder}/{fact_name}", {feed.key: "bigint"}, fact_columns
    )

    start_batch_id = facts.next_batch()
    batch_id = clean.next_batch()
    if start_batch_id <= batch_id:
        changes = clean[feed].changes_since(start_batch_id - 1)
        incoming_labels = changes.where("after IS NOT NULL").select(
            f"after.{feed.label}"
        )
        new_members = extend_dimension(
            old_dim, incoming_labels.distinct(), feed.label, id_column
        )
        if not new_members.isEmpty():
            dim_commits.write(dim_commits.next_number(), new_members)
            new_dim = dim_commits.read(to_ddl(dim_columns))
        for side in ("before", "after"):
            changes = _with_dimension_key(changes, side, feed, new_dim, fact_columns)
        facts.apply(batch_id, changes)
    query = parquet_query(dim_columns, list(dim_commits.locations().values()))
    return {
        dimension_name: TableUpdate(
            query, TableDiff.between([feed.label], old_dim, new_dim)
        ),
        fact_name: TableUpdate(
            facts.query(), TableDiff.of(facts.changes_since(start_batch_id))
        ),
    }


def _with_dimension_key(
    changes: DataFrame,
    side: str,
    feed: Feed,
    dimension: DataFrame,
    fact_columns: Iterable[str],
) -> DataFrame:
    """Convert the `before` or `after` struct to a star schema fact with its dimension key."""
    labelled_df = changes.selectExpr("*", f"{side}.{feed.label}")
    labelled_df = with_label_id(labelled_df, feed, dimension, "left")
    fields = ", ".join(
        f"{side}.{name}" if name in feed.columns else name for name in fact_columns
    )
    keyed_df = labelled_df.withColumn(
        side, expr(f"IF({side} IS NULL, NULL, struct({fields}))")
    )
    return keyed_df.select(*changes.columns)
