"""Exact quantiles per group, without sorting or holding an entire group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ourives.operators.frames import summarize
from ourives.operators.joins import join_null_safe

# Each bin spans 2 ** 16 consecutive integers, so 32-bit values need at most 2 ** 16 bins.
_BIN_BITS = 16


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    percentiles: Mapping[str, int],
    count: str = "n",
) -> DataFrame:
    """Compute the non-null count and named percentiles of an integer column for each group.

    Uses the nearest-rank method: percentile p (1 to 100) is the value at rank ceil(p * n / 100)
    in ascending order, with no interpolation. Null grouping keys form their own group.

    Value counts are aggregated into bins. A window over each group's bins finds those containing
    a target rank, and a second window within each of those bins finds the value.
    """
    group_sql = ", ".join(group_by)
    histogram_df = summarize(
        df.where(f"{column} IS NOT NULL"), [*group_by, column], "count(*) AS _rows"
    )
    histogram_df = histogram_df.selectExpr(
        "*", f"shiftright({column}, {_BIN_BITS}) AS _bin"
    )

    bins_df = summarize(
        histogram_df, [*group_by, "_bin"], "sum(_rows) AS _size"
    ).selectExpr(
        "*",
        f"sum(_size) OVER (PARTITION BY {group_sql} ORDER BY _bin) - _size AS _before",
        f"sum(_size) OVER (PARTITION BY {group_sql}) AS _total",
    )
    ranks = {
        name: f"(_total * {percent} + 99) div 100"
        for name, percent in percentiles.items()
    }
    is_target_bin = " OR ".join(
        f"{rank} - _before BETWEEN 1 AND _size" for rank in ranks.values()
    )

    cumulative_df = join_null_safe(
        histogram_df, bins_df.where(is_target_bin), [*group_by, "_bin"], "inner"
    ).selectExpr(
        "*",
        f"_before + sum(_rows) OVER (PARTITION BY {group_sql}, _bin ORDER BY {column}) AS _upto",
    )
    return summarize(
        cumulative_df,
        group_by,
        f"max(_total) AS {count}",
        *(
            f"min({column}) FILTER (WHERE _upto >= {rank}) AS {name}"
            for name, rank in ranks.items()
        ),
    )
