"""Type 2 slowly changing dimensions (SCD2), which keep every version of a record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ourives.operators.frames import summarize
from ourives.operators.joins import join_parent
from ourives.operators.ordering import with_row_number
from ourives.storage.scratch import materialize


def with_validity_periods(
    df: DataFrame,
    key: str,
    attributes: Sequence[str],
    time_col: str,
    *,
    split_keys: bool = False,
) -> DataFrame:
    """Add an SCD2 validity period to each record version.

    `df` must have one row per key and time. A version identical to the previous one is dropped.
    The rest get `version_no`, `valid_from` and an exclusive `valid_to` (null if current).

    By default, all versions of a key are processed in one task. If a key can have too many for
    that, `split_keys` distributes them across range partitions at the cost of extra shuffles.
    """
    states_df = df.selectExpr(
        key, f"struct({', '.join(attributes)}) AS state", f"{time_col} AS valid_from"
    )
    periods_df = (
        _build_periods_with_self_join(states_df, key)
        if split_keys
        else _build_periods_with_window(states_df, key)
    )
    return periods_df.selectExpr(key, "state.*", "version_no", "valid_from", "valid_to")


def _build_periods_with_window(states_df: DataFrame, key: str) -> DataFrame:
    window = f"OVER (PARTITION BY {key} ORDER BY valid_from)"
    flagged_df = states_df.selectExpr("*", f"state <=> lag(state) {window} AS repeats")
    return flagged_df.where("NOT repeats").selectExpr(
        "*",
        f"row_number() {window} AS version_no",
        f"lead(valid_from) {window} AS valid_to",
    )


def _build_periods_with_self_join(states_df: DataFrame, key: str) -> DataFrame:
    """Assign global row numbers and self-join on them to find the previous and next versions."""

    def with_position(df: DataFrame) -> DataFrame:
        return materialize(with_row_number(df, [key, "valid_from"], "position"))

    states_df = with_position(states_df)
    lag_df = states_df.selectExpr("position + 1 AS position", key, "state")
    changes_df = with_position(
        states_df.join(lag_df, lag_df.columns, "left_anti").drop("position")
    )

    lead_df = changes_df.selectExpr(
        "position - 1 AS position", key, "valid_from AS valid_to"
    )
    start_positions_df = summarize(changes_df, [key], "min(position) AS start")
    return (
        join_parent(
            changes_df, start_positions_df, [key], "inner", spread_by="position"
        )
        .join(lead_df, ["position", key], "left")
        .selectExpr("*", "int(position - start + 1) AS version_no")
    )
