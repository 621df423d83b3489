"""Frequent itemset mining for market basket analysis.

Baskets are never exploded into pairs or subsets. For pairs, each task builds an inverted index over
a block of baskets and counts co-occurrences locally, so only partial counts are shuffled. Larger
itemsets are built one item at a time (Apriori), and each block counts candidate support using one
bitmap per item.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, desc, when

from ourives.operators.frames import summarize, union_all
from ourives.operators.joins import join_parent
from ourives.storage.scratch import materialize

_BLOCK_ITEMS = 2_000_000
_BITMAP_BASKETS = 65_536
_CANDIDATES_PER_TASK = 50_000
_COUNTS_SCHEMA = "item_a string, item_b string, baskets bigint"


def count_frequent_pairs(df: DataFrame, min_baskets: int) -> DataFrame:
    """Return the item pairs that occur in at least `min_baskets` baskets.

    `df` must be materialized, with distinct rows of an integer `basket` and a string `item`. The
    result has `item_a` < `item_b`, plus `baskets_a`, `baskets_b` and `baskets_both`.

    A pair cannot reach the threshold from the `min_baskets - 1` largest baskets alone, so those
    are never collected into arrays. They are only checked for pairs found in the other baskets.
    """
    sizes_df = df.groupBy("basket").count().orderBy(desc("count"), "basket")
    in_largest = col("basket").isin(
        [row.basket for row in sizes_df.head(min_baskets - 1)]
    )
    items_df = df.groupBy("item").agg(
        count("*").alias("baskets"),
        collect_list(when(in_largest, col("basket"))).alias("largest"),
    )
    items_df = materialize(items_df.where(f"baskets >= {min_baskets}"))

    pairs_df = _count_pairs(_collect_baskets(df.where(~in_largest), items_df))
    for side in "ab":
        item_stats_df = items_df.toDF(*(f"{name}_{side}" for name in items_df.columns))
        pairs_df = pairs_df.join(item_stats_df, f"item_{side}")
    return pairs_df.selectExpr(
        "item_a",
        "item_b",
        "baskets_a",
        "baskets_b",
        "baskets + size(array_intersect(largest_a, largest_b)) AS baskets_both",
    ).where(f"baskets_both >= {min_baskets}")


def frequent_itemsets(
    df: DataFrame, min_baskets: int, min_support: Fraction
) -> DataFrame:
    """Return all itemsets of two or more items that meet both `min_baskets` and `min_support`.

    `df` is as in `count_frequent_pairs`, and `min_support` is a fraction of all baskets. The
    result has the sorted `items` and their support count, `baskets`.

    The number of frequent items is at most the mean basket size divided by `min_support`,
    regardless of catalogue size, which bounds the bitmaps per block. Each basket costs one bit
    per candidate, however large it is.
    """
    num_baskets = df.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(num_baskets * min_support))
    items_df = materialize(df.groupBy("item").count().where(f"count >= {min_count}"))
    num_blocks = max(1, math.ceil(num_baskets / _BITMAP_BASKETS))
    bitmaps_df = materialize(_build_bitmaps(df, items_df, num_blocks))

    levels = [items_df.selectExpr("array(item) AS items", "count AS baskets")]
    while num_candidates := (
        candidates_df := materialize(_generate_candidates(levels[-1]))
    ).count():
        counts_df = _count_itemset_support(
            candidates_df,
            math.ceil(num_candidates / _CANDIDATES_PER_TASK),
            bitmaps_df,
            num_blocks,
        )
        levels.append(materialize(counts_df.where(f"baskets >= {min_count}")))
    return union_all(levels).where("size(items) > 1")


def _build_bitmaps(df: DataFrame, items_df: DataFrame, num_blocks: int) -> DataFrame:
    """Build a `holders` bitmap, one bit per basket, for each frequent item in each `block`."""

    def pack_bitmaps(table: pa.Table) -> pa.Table:
        encoded = table["item"].combine_chunks().dictionary_encode()
        _, basket_idx = np.unique(table["basket"].to_numpy(), return_inverse=True)
        bits = np.zeros((len(encoded.dictionary), basket_idx.max() // 8 + 1), np.uint8)
        masks = (1 << basket_idx % 8).astype(np.uint8)
        np.bitwise_or.at(bits, (encoded.indices.to_numpy(), basket_idx // 8), masks)
        block = pa.repeat(table["block"][0], len(bits))
        bitmaps = [row.tobytes() for row in bits]
        return pa.table(
            {"block": block, "item": encoded.dictionary, "holders": bitmaps}
        )

    frequent_df = join_parent(
        df, items_df.select("item"), ["item"], "left_semi", spread_by="basket"
    )
    frequent_df = frequent_df.selectExpr(
        "basket", "item", f"int(pmod(xxhash64(basket), {num_blocks})) AS block"
    )
    return frequent_df.groupBy("block").applyInArrow(
        pack_bitmaps, "block int, item string, holders binary"
    )


def _generate_candidates(itemsets_df: DataFrame) -> DataFrame:
    """Return the union of each pair of sorted itemsets that differ only in their last item."""
    split_df = itemsets_df.selectExpr(
        "slice(items, 1, size(items) - 1)", "element_at(items, -1)"
    )
    pairs_df = split_df.toDF("stem", "one").join(split_df.toDF("stem", "other"), "stem")
    return pairs_df.where("one < other").selectExpr(
        "concat(stem, array(one, other)) AS items"
    )


def _count_itemset_support(
    itemsets_df: DataFrame, num_shards: int, bitmaps_df: DataFrame, num_blocks: int
) -> DataFrame:
    """Count support for equal-sized itemsets by cogrouping each shard of them with each block."""

    def count_support(itemsets: pa.Table, block: pa.Table) -> pa.Table:
        counts = np.zeros(len(itemsets), np.int64)
        if len(itemsets) and len(block):
            bits = np.array(
                [np.frombuffer(row, np.uint8) for row in block["holders"].to_pylist()]
            )
            item_idx = pc.index_in(
                pc.list_flatten(itemsets["items"]), block["item"].combine_chunks()
            )
            item_idx = item_idx.fill_null(-1).to_numpy().reshape(len(itemsets), -1)
            for i in np.flatnonzero((item_idx >= 0).all(axis=1)):
                intersection = np.bitwise_and.reduce(bits[item_idx[i]])
                counts[i] = np.count_nonzero(np.unpackbits(intersection))
        return pa.table({"items": itemsets["items"], "baskets": counts}).filter(
            counts > 0
        )

    shards_df = itemsets_df.selectExpr(
        f"explode(sequence(0, {num_blocks - 1})) AS block",
        f"int(pmod(xxhash64(items), {num_shards})) AS share",
        "items",
    )
    replicated_df = bitmaps_df.selectExpr(
        "*", f"explode(sequence(0, {num_shards - 1})) AS share"
    )
    cogrouped = shards_df.groupBy("block", "share").cogroup(
        replicated_df.groupBy("block", "share")
    )
    partial_counts_df = cogrouped.applyInArrow(
        count_support, "items array<string>, baskets bigint"
    )
    return summarize(partial_counts_df, ["items"], "sum(baskets) AS baskets")


def _collect_baskets(df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return a sorted array of frequent items for each basket that has at least two."""
    frequent_df = join_parent(
        df, items_df.select("item"), ["item"], "left_semi", spread_by="basket"
    )
    baskets_df = summarize(
        frequent_df, ["basket"], "sort_array(collect_list(item)) AS items"
    )
    return baskets_df.where("size(items) > 1").select("items")


def _count_pairs(baskets_df: DataFrame) -> DataFrame:
    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _coalesce_batches(batch["items"] for batch in batches):
            yield from _count_block_pairs(block)

    partial_counts_df = baskets_df.mapInArrow(count_partition_pairs, _COUNTS_SCHEMA)
    return summarize(partial_counts_df, ["item_a", "item_b"], "sum(baskets) AS baskets")


def _coalesce_batches(batches: Iterable[pa.ListArray]) -> Iterator[pa.ListArray]:
    """Concatenate small batches of baskets, since larger blocks produce fewer partial counts."""
    pending, num_items = [], 0
    for baskets in batches:
        pending.append(baskets)
        num_items += len(baskets.values)
        if num_items >= _BLOCK_ITEMS:
            yield pa.concat_arrays(pending)
            pending, num_items = [], 0
    if num_items:
        yield pa.concat_arrays(pending)


def _count_block_pairs(baskets: pa.ListArray) -> Iterator[pa.RecordBatch]:
    encoded = baskets.flatten().dictionary_encode()
    labels = encoded.dictionary
    codes = encoded.indices.to_numpy()
    sizes = baskets.value_lengths().to_numpy()
    # End offset of the enclosing basket for each position in the flattened item array.
    ends = np.repeat(np.cumsum(sizes), sizes)
    inverted_index = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )

    for item, positions in zip(labels, inverted_index):
        tail_sizes = ends[positions] - positions - 1
        tail_idx = np.repeat(
            ends[positions] - np.cumsum(tail_sizes), tail_sizes
        ) + np.arange(tail_sizes.sum())
        paired_codes, counts = np.unique(codes[tail_idx], return_counts=True)
        if len(paired_codes):
            items_a = pa.repeat(item, len(paired_codes))
            items_b = labels.take(paired_codes)
            yield pa.record_batch(
                {"item_a": items_a, "item_b": items_b, "baskets": counts}
            )
