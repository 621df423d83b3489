"""Approximate aggregations using bounded-size sketches."""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ourives.operators.frames import summarize

# A frequent-items sketch tracking M values over N rows has an error of at most this times N / M.
_FREQUENT_ITEMS_ERROR = 3.5
# Sketches are first merged in this many groups, so no single task has to merge all of them.
_MERGE_GROUPS = 256


def heavy_hitters(df: DataFrame, value_expr: str, min_share: float) -> DataFrame:
    """Return the values of a SQL expression that make up a large share of its non-null values.

    Includes every value above `min_share` and none below half of it. The result has `value`, its
    approximate count `estimate` and the exact non-null `total`. The estimation error is under a
    quarter of `min_share * total`. Input rows are not shuffled.
    """
    max_tracked = 2 ** math.ceil(math.log2(4 * _FREQUENT_ITEMS_ERROR / min_share))
    values_df = df.selectExpr(f"{value_expr} AS value").where("value IS NOT NULL")
    sketches_df = summarize(
        values_df.selectExpr(
            "value", f"pmod(spark_partition_id(), {_MERGE_GROUPS}) AS merge_group"
        ),
        ["merge_group"],
        f"approx_top_k_accumulate(value, {max_tracked}) AS sketch",
        "count(*) AS total",
    )
    # Spark fails when merging zero sketches. Grouping by a constant skips the merge on empty input.
    merged_df = summarize(
        sketches_df,
        ["true AS whole"],
        f"approx_top_k_combine(sketch, {max_tracked}) AS sketch",
        "sum(total) AS total",
    )
    top_k_df = merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})) AS (value, estimate)",
        "total",
    )
    return top_k_df.where(f"estimate > {0.75 * min_share} * total")


def with_approximate_rank(
    df: DataFrame, measure: str, output_col: str, error: float
) -> DataFrame:
    """Add an approximate descending rank by a non-null numeric column to a materialized table.

    Ranks are accurate to within `error` times the row count. One pass computes evenly spaced
    quantiles, and each row is ranked by how many lie above it. Rows are neither sorted nor
    shuffled. Equal values get equal ranks, and order is never inverted.
    """
    num_quantiles = math.ceil(4 / error)
    fractions = ", ".join(f"{(i + 1) / num_quantiles}D" for i in range(num_quantiles))
    values_df = df.selectExpr("*", f"double({measure}) AS _number")
    total, quantiles = summarize(
        values_df,
        [],
        "count(*)",
        f"percentile_approx(_number, array({fractions}), {2 * num_quantiles})",
    ).first()
    if not total:
        return df.withColumn(output_col, lit(1).cast("bigint"))

    quantile_counts = Counter(quantiles)
    cumulative_counts = accumulate(quantile_counts.values(), initial=0)
    ranks = ", ".join(
        f"{min(total, 1 + total * (num_quantiles - count) // num_quantiles)}L"
        for count in cumulative_counts
    )
    splits = [-math.inf, *quantile_counts, math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="_number", outputCol="_place"
    ).transform(values_df)
    return bucketed_df.selectExpr(
        *df.columns, f"array({ranks})[int(_place)] AS {output_col}"
    )
