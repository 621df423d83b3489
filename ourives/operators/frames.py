"""Helpers for common DataFrame transformations."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def summarize(df: DataFrame, group_by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by SQL expressions and compute SQL aggregates. An empty `group_by` returns one row."""
    return df.groupBy(*map(expr, group_by)).agg(*map(expr, agg_exprs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def trim_columns(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Trim leading and trailing spaces in `columns`. Tabs and non-breaking spaces are preserved."""
    return df.selectExpr(
        *(f"trim({name}) AS {name}" if name in columns else name for name in df.columns)
    )
