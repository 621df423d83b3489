"""Global row numbers, running totals and ranks.

An unpartitioned window would move every row into one task. These operators instead range-partition
the table, collect one summary row per partition, and apply an offset to each partition based on
the preceding ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from decimal import localcontext

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from ourives.operators.frames import summarize
from ourives.storage.scratch import materialize

_MAX_DECIMAL_DIGITS = 38


def with_row_number(
    df: DataFrame, order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add consecutive bigint row numbers starting at 1."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # These ids are consecutive within a partition, so each range only needs a constant offset.
    id_columns = {
        "_range": spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    ranged_df = materialize(sorted_df.withColumns(id_columns))
    stats_df = summarize(ranged_df, ["_range"], f"min({output_col})", "count(*)")
    offsets, rows_before = {}, 0
    for range_id, min_id, row_count in sorted(stats_df.collect()):
        offsets[range_id] = rows_before + 1 - min_id
        rows_before += row_count
    return ranged_df.withColumn(
        output_col, col(output_col) + _lookup_by_range(offsets, "bigint")
    ).drop("_range")


def with_running_total(
    df: DataFrame, order: Sequence[str | Column], value_expr: str, output_col: str
) -> DataFrame:
    """Add the inclusive cumulative sum of the non-null SQL expression `value_expr`."""
    ranged_df = _partition_by_range(df, order)
    totals_df = summarize(ranged_df, ["_range"], f"sum({value_expr}) AS total")
    sum_type = dict(totals_df.dtypes)["total"]
    offsets, cumulative_sum = {}, 0
    with localcontext() as context:
        context.prec = _MAX_DECIMAL_DIGITS
        for range_id, total in sorted(totals_df.collect()):
            offsets[range_id] = cumulative_sum
            cumulative_sum += total
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = _lookup_by_range(offsets, sum_type) + F.sum(expr(value_expr)).over(
        window
    )
    return (
        _repartition_by_range_id(ranged_df, offsets)
        .withColumn(output_col, running_total.cast(sum_type))
        .drop("_range")
    )


def with_rank(
    df: DataFrame, measure: str, output_col: str, *, spread_by: str
) -> DataFrame:
    """Rank by a non-null numeric column, descending. Ties share a rank and leave gaps: 1, 1, 3.

    `spread_by` names a column that distinguishes rows, so even a tie covering most of the table is
    distributed across ranges. The last value and rank of each range are carried into the next.
    """
    ranged_df = _partition_by_range(df, [desc(measure), spread_by])
    ties_df = summarize(ranged_df, ["_range", measure], "count(*) AS tied")
    stats_df = summarize(
        ties_df, ["_range"], "sum(tied)", f"min({measure})", f"min_by(tied, {measure})"
    )

    offsets, prev_values, prev_ranks = {}, {}, {}
    rows_before, prev_value, prev_rank = 0, None, None
    for range_id, row_count, last_value, last_tie_count in sorted(stats_df.collect()):
        offsets[range_id] = rows_before
        prev_values[range_id], prev_ranks[range_id] = prev_value, prev_rank
        rows_before += row_count
        if last_value != prev_value:
            prev_value = last_value
            prev_rank = rows_before - last_tie_count + 1

    local_rank = F.rank().over(Window.partitionBy("_range").orderBy(desc(measure)))
    continues_tie = col(measure) == _lookup_by_range(
        prev_values, dict(df.dtypes)[measure]
    )
    rank = when(continues_tie, _lookup_by_range(prev_ranks, "bigint")).otherwise(
        _lookup_by_range(offsets, "bigint") + local_rank
    )
    return (
        _repartition_by_range_id(ranged_df, offsets)
        .withColumn(output_col, rank)
        .drop("_range")
    )


def _partition_by_range(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    # Spark resamples range boundaries on every action, so materialize the partition assignment.
    return materialize(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )


def _repartition_by_range_id(
    ranged_df: DataFrame, range_ids: Iterable[int]
) -> DataFrame:
    """Put each range in its own partition. Hashing would give some tasks several and many none."""
    return ranged_df.repartitionById(max([1, *range_ids]) + 1, "_range")


def _lookup_by_range(range_values: Mapping[int, object], sql_type: str) -> Column:
    """Build an expression that looks up the value for a row's range id."""
    values = (
        range_values.get(range_id)
        for range_id in range(max(range_values, default=0) + 1)
    )
    literals = ", ".join("NULL" if value is None else f"'{value}'" for value in values)
    return expr(f"CAST(array({literals}) AS array<{sql_type}>)[_range]")
