"""Builders for star schema dimension tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ourives.functions.dates import calendar_attributes
from ourives.operators.frames import summarize, trim_columns
from ourives.operators.ordering import with_row_number


def build_dimension(df: DataFrame, labels: Sequence[str], id_column: str) -> DataFrame:
    """Return the distinct combinations of trimmed, non-null `labels`, each with a surrogate key.

    Keys are consecutive from 1 in code point order, so they shift when a label is added.
    """
    non_null_df = df.where(" AND ".join(f"{label} IS NOT NULL" for label in labels))
    distinct_df = trim_columns(non_null_df.select(*labels), labels).distinct()
    numbered_df = with_row_number(distinct_df, labels, id_column)
    return numbered_df.selectExpr(f"int({id_column}) AS {id_column}", *labels)


def extend_dimension(
    dim_df: DataFrame,
    batch_df: DataFrame,
    label: str,
    id_column: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of `batch_df` whose label is not in `dim_df`, with new surrogate keys.

    `batch_df` must have one row per label. New keys continue from the maximum existing key and
    are assigned by `order`, then by label.
    """
    new_df = batch_df.join(dim_df, label, "left_anti")
    (max_id,) = summarize(dim_df, [], f"coalesce(max({id_column}), 0)").first()
    numbered_df = with_row_number(new_df, [*order, label], id_column)
    return numbered_df.selectExpr(
        f"int({max_id} + {id_column}) AS {id_column}", *batch_df.columns
    )


def build_date_dimension(df: DataFrame, date_expr: str, output_col: str) -> DataFrame:
    """Return each distinct value of `date_expr` as `output_col`, with its calendar attributes."""
    dates_df = df.selectExpr(f"{date_expr} AS {output_col}").distinct()
    return dates_df.selectExpr(output_col, *calendar_attributes(output_col))
