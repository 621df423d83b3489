"""Data-skipping predicates that limit a large table scan to the key ranges of a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ourives.operators.frames import summarize

# Log-scale bands per power of two. 64-bit keys occupy at most 128 times this many bands.
_BANDS_PER_DOUBLING = 256


def build_range_predicate(df: DataFrame, key: str, max_ranges: int = 32) -> str:
    """Build a SQL predicate of up to `max_ranges` ranges covering every non-null integer `key`.

    Ids generally increase over time and most corrections affect recent ids, so filtering a stored
    table with this predicate lets Parquet skip most rows, even if a few very old ids reappear.
    """
    band = (
        f"bigint(signum({key}) * log2(abs(double({key})) + 1) * {_BANDS_PER_DOUBLING})"
    )
    bands_df = summarize(
        df.where(f"{key} IS NOT NULL"), [band], f"min({key})", f"max({key})"
    )
    bounds = sorted((low, high) for _, low, high in bands_df.collect())
    if not bounds:
        return "false"

    gaps = [(prev[1], curr[0]) for prev, curr in zip(bounds, bounds[1:])]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    starts = [bounds[0][0], *(gap_end for _, gap_end in widest_gaps)]
    ends = [*(gap_start for gap_start, _ in widest_gaps), bounds[-1][1]]
    return " OR ".join(
        f"{key} BETWEEN {start}L AND {end}L" for start, end in zip(starts, ends)
    )
