"""Separate rows with duplicate keys from unique rows, so that only duplicates are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from ourives.operators.joins import fits_broadcast, estimate_key_skew
from ourives.operators.key_filter import KeyBloomFilter

_ROWS_PER_TASK = 1_000_000


def split_repeats(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[DataFrame]]:
    """Split `rows` into unique-key rows and DataFrames of possible duplicates ready for grouping.

    Each key appears in exactly one output, and the possible duplicates may include some unique
    rows. Duplicates are detected by shuffling only the keys, then repartitioned by key into tasks
    of bounded size. Rows with hot keys are not repartitioned, so map-side aggregation can reduce
    them. A small table is returned whole as a single DataFrame of possible duplicates.

    `rows` is read several times and must not change between reads.
    """
    if fits_broadcast(rows):
        return rows.limit(0), [rows]
    key_hash = f"xxhash64({', '.join(keys)})"
    estimated_rows, hot_keys = estimate_key_skew(rows, key_hash)
    is_hot = expr(key_hash).isin(
        [value for hashes in hot_keys.values() for value in hashes]
    )
    non_hot_df = rows.where(~is_hot)

    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(estimated_rows / _ROWS_PER_TASK))
    grouped_keys = (
        non_hot_df.select(*keys).repartition(num_partitions, *keys).groupBy(*keys)
    )
    duplicate_keys_df = grouped_keys.agg(count("*").alias("_copies")).where(
        "_copies > 1"
    )
    bloom = KeyBloomFilter(duplicate_keys_df.select(*keys), bits=estimated_rows)
    possible_duplicates_df = bloom.possible(non_hot_df).repartition(
        num_partitions, *keys
    )
    return bloom.ruled_out(non_hot_df), [possible_duplicates_df, rows.where(is_hot)]
