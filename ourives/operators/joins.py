"""Skew-aware many-to-one joins."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from ourives.operators.key_filter import KeyBloomFilter
from ourives.storage.scratch import materialize

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
# Keys beyond this limit each have under 0.01% of the rows and are left to Spark's skew handling.
_MAX_HOT_KEYS = 10_000
# Maximum size of a hot key's salt bucket, as a fraction of an evenly sized shuffle partition.
_SALT_BUCKET_SHARE = 0.25
_FILTER_BITS_PER_ORPHAN = 32


def join_parent(
    df: DataFrame,
    parent_df: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a parent table with one or a few rows per key. Null keys never match.

    The parent is broadcast if it is within the session's broadcast threshold. Otherwise, hot keys
    are detected by sampling, their rows are salted across tasks, and their parent rows are
    replicated once per salt. Sampling affects only load balancing, never the result.

    Args:
        how: `inner`, `left`, `left_semi` or `left_anti`.
        spread_by: A SQL expression to derive the salt from. It should vary within a key, as a
            row id does.
        keys_like: A table with a similar key distribution that is cheaper to sample than `df`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a parent cannot be joined as {how!r}")
    keys = list(keys)
    if fits_broadcast(parent_df):
        return df.join(broadcast(parent_df), keys, how)

    dtypes = dict(df.dtypes)
    key_hash = (
        "xxhash64("
        + ", ".join(f"try_cast({key} AS {dtypes[key]})" for key in keys)
        + ")"
    )
    _, hot_keys = estimate_key_skew(df if keys_like is None else keys_like, key_hash)
    if not hot_keys:
        return df.join(parent_df, keys, how)

    when_clauses = " ".join(
        f"WHEN {key_hash} IN ({', '.join(map(str, hashes))}) THEN {num_buckets}"
        for num_buckets, hashes in hot_keys.items()
    )
    buckets_expr = f"CASE {when_clauses} ELSE 1 END"
    salted_df = df.selectExpr(
        "*", f"int(pmod(xxhash64({spread_by}), {buckets_expr})) AS _salt"
    )
    replicated_df = parent_df.selectExpr(
        "*", f"explode(sequence(0, {buckets_expr} - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def drop_orphans(
    df: DataFrame, parent_df: DataFrame, key: str, *, spread_by: str, origin: DataFrame
) -> DataFrame:
    """Keep rows whose key exists in `parent_df`, like a semi join that shuffles very few rows.

    Only distinct keys are shuffled to find the orphan keys. If there are too many to broadcast,
    a Bloom filter selects the possible orphan rows, and only those are joined.

    Args:
        spread_by: See `join_parent`.
        origin: A table that has every key of `df`, with the same type, and is cheaper to read.
    """
    parent_df = parent_df.select(key)
    if fits_broadcast(origin) and fits_broadcast(parent_df):
        return df.join(broadcast(parent_df), key, "left_semi").select(*df.columns)
    orphans_df = _find_orphan_keys(origin, parent_df, key)
    df = df.where(f"{key} IS NOT NULL")
    if fits_broadcast(orphans_df):
        return df.join(broadcast(orphans_df), key, "left_anti").select(*df.columns)

    bloom = KeyBloomFilter(orphans_df, _FILTER_BITS_PER_ORPHAN * orphans_df.count())
    false_positives_df = join_parent(
        bloom.possible(df),
        orphans_df,
        [key],
        "left_anti",
        spread_by=spread_by,
        keys_like=origin,
    )
    return bloom.ruled_out(df).unionByName(false_positives_df)


def find_broadcastable_orphans(
    df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame | None:
    """Return non-null keys of `df` missing from `parent_df`, to broadcast instead of a large join.

    Only distinct keys are shuffled. Return None if there are too many orphan keys to broadcast,
    or if both tables are small enough that a direct join is cheaper.
    """
    parent_df = parent_df.select(key)
    if fits_broadcast(df) and fits_broadcast(parent_df):
        return None
    orphans_df = _find_orphan_keys(df, parent_df, key)
    return broadcast(orphans_df) if fits_broadcast(orphans_df) else None


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on `keys`."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is within the broadcast threshold.

    Spark pushes a semi join below an aggregate when it expects to broadcast. If it then switched
    join strategy at runtime, it would shuffle the unaggregated rows by their skewed keys.
    """
    return broadcast(df) if fits_broadcast(df) else df


def estimate_key_skew(df: DataFrame, key_hash: str) -> tuple[int, dict[int, list[int]]]:
    """Return the estimated row count and the hot key hashes, grouped by salt bucket count."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_buckets = math.ceil(num_partitions / _SALT_BUCKET_SHARE)
    sample_df = df.selectExpr(f"{key_hash} AS key_hash").sample(
        _SAMPLE_FRACTION, seed=0
    )
    frequent_df = (
        sample_df.rollup("key_hash").count().where(f"count >= {_MIN_SAMPLED_ROWS}")
    )
    counts = dict(
        frequent_df.orderBy(desc("count")).head(min(total_buckets, _MAX_HOT_KEYS) + 1)
    )
    sample_size = counts.pop(None, 0)
    hot_keys = defaultdict(list)
    for hash_value, count in counts.items():
        num_buckets = count * total_buckets / sample_size
        if num_buckets > 1:
            hot_keys[2 ** math.ceil(math.log2(num_buckets))].append(hash_value)
    return round(sample_size / _SAMPLE_FRACTION), hot_keys


def _find_orphan_keys(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    keys_df = df.select(key).where(f"{key} IS NOT NULL").distinct()
    known_df = parent_df.selectExpr(key, "true AS _known").hint("merge")
    # With a small parent, Spark pushes an anti join below the distinct regardless of the hint, and
    # then shuffles and sorts every row by key. An outer join is not pushed down.
    return materialize(
        keys_df.join(known_df, key, "left").where("_known IS NULL").select(key)
    )
