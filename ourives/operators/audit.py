"""Row count and referential integrity checks for a set of tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ourives.operators.frames import union_all


class ForeignKey(NamedTuple):
    """A constraint that every `column` value in `child` exists in `parent`."""

    child: DataFrame
    parent: DataFrame
    column: str


def aggregate_tables(
    tables: Mapping[str, DataFrame], name_col: str, *measures: str
) -> DataFrame:
    """Return one row per table, even if empty, with its name in `name_col` and SQL aggregates."""
    aggregates = [expr(measure) for measure in measures]
    return union_all(
        df.agg(lit(name).alias(name_col), *aggregates) for name, df in tables.items()
    )


def row_counts(tables: Mapping[str, DataFrame], count_col: str = "total") -> DataFrame:
    """Return one row per table with its name in `tabela` and its row count in `count_col`."""
    return aggregate_tables(tables, "tabela", f"count(*) AS {count_col}")


def orphan_counts(
    checks: Mapping[str, ForeignKey], count_col: str = "qtd"
) -> DataFrame:
    """Count orphaned child rows, including null keys, for each check (named in `verificacao`).

    Child rows are pre-aggregated by key, so a hot key reaches the join as a single row.
    """
    orphans = {
        name: child.groupBy(column)
        .count()
        .join(parent.select(column), column, "left_anti")
        for name, (child, parent, column) in checks.items()
    }
    return aggregate_tables(
        orphans, "verificacao", f"coalesce(sum(count), 0) AS {count_col}"
    )
