"""Detect records whose latest version is chosen by a tie-breaker rather than by load timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ourives.feeds import Feed
from ourives.operators.frames import summarize, trim_columns, union_all
from ourives.operators.joins import join_parent
from ourives.operators.repeats import split_repeats
from ourives.sources.bronze import Bronze
from ourives.storage.scratch import materialize


def tied_versions(bronze: Bronze, feed: Feed) -> DataFrame:
    """Return records whose latest valid rows conflict after trimming, with the differing columns.

    Ties are detected from keys and load timestamps alone, so only the few tied records need a
    full comparison.
    """
    valid_df = bronze.valid(feed)
    version_keys = [feed.key, "updated"]
    _, duplicate_dfs = split_repeats(valid_df, [feed.key])
    latest_loads = union_all(
        summarize(
            summarize(df, version_keys, "count(*) AS copies"),
            [feed.key],
            "max(updated) AS updated",
            "max_by(copies, updated) AS tied_rows",
        )
        for df in duplicate_dfs
    )
    tied_keys = materialize(latest_loads.where("tied_rows > 1"))

    tied_df = join_parent(
        union_all(duplicate_dfs),
        tied_keys,
        version_keys,
        "inner",
        spread_by="spark_partition_id()",
        keys_like=valid_df,
    )
    variants = trim_columns(
        tied_df.drop("arquivo_origem"), feed.text_columns
    ).distinct()
    # Wrap values in a struct so min and max don't ignore nulls.
    diff_sql = ", ".join(
        f"IF(min(struct({name})) != max(struct({name})), '{name}', NULL)"
        for name in feed.attributes
    )
    conflicts = summarize(
        variants,
        [f"{feed.key} AS record_id", "updated", "tied_rows"],
        "count(*) AS variants",
        f"concat_ws(',', {diff_sql}) AS differing_columns",
    )
    return conflicts.where("variants > 1").selectExpr(f"'{feed.table}' AS tabela", "*")
