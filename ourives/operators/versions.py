"""Select or flag the latest version of each record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from ourives.operators.frames import summarize, union_all
from ourives.operators.repeats import split_repeats


def latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `precedence`. Nulls sort lowest.

    The remaining columns break ties. For large tables, only rows with duplicate keys are shuffled
    in full and sorted. A heavily duplicated record shuffles just one row per task.
    """
    columns = df.columns
    order = [
        name for name in dict.fromkeys([*precedence, *columns]) if name not in keys
    ]
    latest_expr = f"max(struct({', '.join(order)})) AS _winner"
    projection = [name if name in keys else f"_winner.{name}" for name in columns]
    unique_df, duplicate_dfs = split_repeats(df, keys)
    latest_dfs = [
        summarize(part, keys, latest_expr).selectExpr(*projection)
        for part in duplicate_dfs
    ]
    return union_all([unique_df, *latest_dfs])


def flag_latest(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str], flag_col: str
) -> DataFrame:
    """Keep all rows and set `flag_col` on exactly one per key: that with the highest `precedence`.

    Rows are first ranked within their input partition. Only each partition's latest row for a key
    goes to the final ranking task, so duplicates of a hot key stay distributed.
    """
    order = [desc_nulls_last(name) for name in precedence]
    is_latest = (
        row_number().over(Window.partitionBy(*keys, "_heat").orderBy(*order)) == 1
    )
    final_group = lit(-1)
    return (
        df.withColumn("_heat", spark_partition_id())
        .withColumn("_heat", when(is_latest, final_group).otherwise(col("_heat")))
        .withColumn(flag_col, is_latest & (col("_heat") == final_group))
        .drop("_heat")
    )
