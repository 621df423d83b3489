"""Clean customers, sales and tickets: the input to every layer and report downstream of bronze.

Step order affects the result. Invalid rows are dropped first, so an invalid correction leaves the
previous version current. Label and customer are checked last, so a valid correction that fails
either check removes the record.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ourives.feeds import CLIENTES, SUPORTE, VENDAS, Feed
from ourives.operators.frames import summarize, trim_columns
from ourives.operators.joins import broadcast_if_small, drop_orphans, join_parent
from ourives.operators.versions import latest_per_key
from ourives.sources.bronze import Bronze
from ourives.storage.lake import Lake


def get_latest_valid_versions(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest valid bronze row for each record, unmodified."""
    return latest_per_key(df.where(feed.validity), [feed.key], feed.precedence)


def clean_records(df: DataFrame, feed: Feed, *extra_cols: str) -> DataFrame:
    """Select the feed's columns, trimmed, plus `extra_cols`. Drop facts with a null label."""
    if feed.label:
        df = df.where(f"{feed.label} IS NOT NULL")
    return trim_columns(df.selectExpr(*feed.columns, *extra_cols), feed.text_columns)


def clean_records_sql(query: str, feed: Feed, *extra_cols: str) -> str:
    """Wrap `query` in the SQL equivalent of `clean_records`."""
    columns = [
        f"trim({c}) AS {c}" if c in feed.text_columns else c for c in feed.columns
    ]
    where_clause = f" WHERE {feed.label} IS NOT NULL" if feed.label else ""
    return f"SELECT {', '.join([*columns, *extra_cols])} FROM ({query}){where_clause}"


def known_customer_ids(bronze: Bronze) -> DataFrame:
    """Return the clean customer ids. Any valid version suffices, so the latest is not needed."""
    return bronze.valid(CLIENTES).select("id_cliente").distinct()


def flag_known_customers(
    df: DataFrame,
    customer_ids: DataFrame,
    *,
    spread_by: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add a `known` column indicating whether the row's customer is in `customer_ids`."""
    known_df = customer_ids.selectExpr("id_cliente", "true AS known")
    flagged_df = join_parent(
        df, known_df, ["id_cliente"], "left", spread_by=spread_by, keys_like=keys_like
    )
    return flagged_df.selectExpr(*df.columns, "known IS NOT NULL AS known")


class CleanData:
    """Clean data derived from bronze on demand."""

    def __init__(self, bronze: Bronze) -> None:
        self.bronze = bronze
        self._winners: dict[Feed, DataFrame] = {}

    @staticmethod
    def from_folder(spark: SparkSession, data_dir: str) -> CleanData:
        return CleanData(Bronze.from_folder(spark, data_dir))

    @cached_property
    def clientes(self) -> DataFrame:
        return self.candidates(CLIENTES)

    @cached_property
    def vendas(self) -> DataFrame:
        return self.facts(VENDAS)

    @cached_property
    def suporte(self) -> DataFrame:
        return self.facts(SUPORTE)

    def winners(self, feed: Feed) -> DataFrame:
        """Return a feed's latest valid bronze rows, memoized so duplicate detection runs once."""
        if feed not in self._winners:
            self._winners[feed] = get_latest_valid_versions(self.bronze[feed], feed)
        return self._winners[feed]

    def candidates(self, feed: Feed) -> DataFrame:
        """Return a feed's clean rows, which may still include facts with unknown customers.

        Intended for plans that later join to customers, which drops orphans at no extra cost.
        """
        return clean_records(self.winners(feed), feed)

    def facts(self, feed: Feed) -> DataFrame:
        """Return the clean sales or tickets."""
        return self.facts_of(feed, known_customer_ids(self.bronze))

    def facts_with(self, feed: Feed, *customer_columns: str) -> DataFrame:
        """Return clean sales or tickets enriched with columns from the current customer record."""
        return self.facts_of(feed, self.clientes, customer_columns)

    def facts_of(
        self, feed: Feed, customers: DataFrame, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the clean sales or tickets for `customers`, with `columns` from that table."""
        facts_df = self.candidates(feed)
        if not columns:
            source_df = self._origin(feed)
            matched_df = drop_orphans(
                facts_df, customers, "id_cliente", spread_by=feed.key, origin=source_df
            )
            return matched_df.selectExpr(*feed.columns)
        joined_df = join_parent(
            facts_df,
            customers.select("id_cliente", *columns),
            ["id_cliente"],
            "inner",
            spread_by=feed.key,
            keys_like=self.bronze[feed],
        )
        return joined_df.selectExpr(*feed.columns, *columns)

    def per_customer(
        self, feed: Feed, group_by: Sequence[str], *agg_exprs: str
    ) -> DataFrame:
        """Compute SQL aggregates of the clean sales or tickets by `id_cliente` and `group_by`.

        Aggregation runs before the customer check, so hot customers do not skew the join.
        """
        totals_df = summarize(
            self.candidates(feed), ["id_cliente", *group_by], *agg_exprs
        )
        known_df = broadcast_if_small(known_customer_ids(self.bronze))
        return totals_df.join(known_df, "id_cliente", "left_semi")

    def _origin(self, feed: Feed) -> DataFrame:
        """Return the source table that `candidates` is derived from."""
        return self.bronze[feed]


class StoredCleanData(CleanData):
    """Clean data read from the lake's latest silver build, to avoid recomputing it."""

    def __init__(self, lake: Lake, bronze: Bronze) -> None:
        super().__init__(bronze)
        self._lake = lake

    def candidates(self, feed: Feed) -> DataFrame:
        return self._lake.table("silver", feed.clean_table)

    def facts(self, feed: Feed) -> DataFrame:
        return self.candidates(feed)

    def per_customer(
        self, feed: Feed, group_by: Sequence[str], *agg_exprs: str
    ) -> DataFrame:
        return summarize(self.facts(feed), ["id_cliente", *group_by], *agg_exprs)

    def _origin(self, feed: Feed) -> DataFrame:
        return self.candidates(feed)
