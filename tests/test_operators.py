"""Test operators against brute-force results on data with nulls, ties and hot keys."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from ourives.operators.audit import ForeignKey, orphan_counts
from ourives.operators.components import connected_components
from ourives.operators.history import with_validity_periods
from ourives.operators.itemsets import frequent_itemsets, count_frequent_pairs
from ourives.operators.joins import join_parent
from ourives.operators.ordering import with_rank, with_row_number, with_running_total
from ourives.operators.pruning import build_range_predicate
from ourives.operators.quantiles import exact_quantiles
from ourives.operators.versions import flag_latest, latest_per_key
from tests.support import make_dataframe, collect_sorted_rows


def get_max_partition_size(df):
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


def test_latest_per_key_ranks_nulls_lowest_and_keeps_rows_intact(spark):
    versions = [
        (1, 1, "z"),
        (1, 2, None),
        (2, 5, None),
        (2, 5, ""),
        (2, None, "z"),
        (2, 5, ""),
    ]
    df = make_dataframe(spark, versions, key="int", time="int", text="string")
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["time"])) == [
        (1, 2, None),
        (2, 5, ""),
    ]


def test_flag_latest_flags_one_duplicate_without_partition_skew(spread_spark):
    duplicates_df = spread_spark.range(6000, numPartitions=24).selectExpr(
        "1 AS key", "id % 3 AS time"
    )
    flagged_df = flag_latest(duplicates_df, ["key"], ["time"], "kept")
    assert Counter(collect_sorted_rows(flagged_df)) == {
        (1, 0, False): 2000,
        (1, 1, False): 2000,
        (1, 2, False): 1999,
        (1, 2, True): 1,
    }
    assert get_max_partition_size(flagged_df.where("NOT kept")) < 4000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spread_spark, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN 3 WHEN 2 THEN NULL ELSE id div 4 END AS key"
    child_df = spread_spark.range(20_000).selectExpr("id", key_expr)
    parent_df = spread_spark.range(0, 5000, 2).selectExpr(
        "int(id) AS key", "-id AS detail"
    )
    joined_df = join_parent(child_df, parent_df, ["key"], how, spread_by="id")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        child_df.join(parent_df, "key", how)
    )


def test_salted_results_are_unchanged_after_shuffle_output_loss(spread_spark):
    child_df = spread_spark.range(20_000, numPartitions=8).selectExpr(
        "id % 2 AS key", "id % 7 AS time"
    )
    parent_df = spread_spark.range(5).toDF("key")
    joined_df = join_parent(
        child_df, parent_df, ["key"], "inner", spread_by="spark_partition_id()"
    )
    flagged_df = flag_latest(joined_df, ["key"], ["time"], "kept")
    baseline_rows = collect_sorted_rows(flagged_df)

    spark_env = spread_spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_rows(flagged_df) == baseline_rows
    assert [row for row in baseline_rows if row[-1]] == [(0, 6, True), (1, 6, True)]


def test_salted_join_distributes_hot_key_across_partitions(spread_spark):
    child_df = spread_spark.range(30_000).selectExpr(
        "id", "IF(id % 10 = 0, id, 1) AS key"
    )
    parent_df = spread_spark.range(30_000).toDF("key")
    assert get_max_partition_size(child_df.join(parent_df, "key")) >= 27_000
    assert (
        get_max_partition_size(
            join_parent(child_df, parent_df, ["key"], "inner", spread_by="id")
        )
        < 18_000
    )


def test_rank_preserves_ties_across_range_partitions(spread_spark):
    scores = [9, 9, 8] + [5] * 300 + [4, 4, 0, -1]
    df = make_dataframe(spread_spark, enumerate(scores), id="int", score="int")
    assert collect_sorted_rows(with_rank(df, "score", "rank", spread_by="id")) == [
        (id, score, 1 + sum(other > score for other in scores))
        for id, score in enumerate(scores)
    ]


def test_rank_keeps_partitions_balanced(spread_spark):
    df = spread_spark.range(30_000).selectExpr("id", "1 AS score")
    ranked_df = with_rank(df, "score", "rank", spread_by="id")
    assert get_max_partition_size(ranked_df.where("rank = 1")) < 14_000


def test_running_total_and_row_number_continue_across_range_partitions(spread_spark):
    values = random.Random(1).choices(range(-50, 100), k=200)
    df = make_dataframe(spread_spark, enumerate(values), id="int", value="int")
    running_total_df = with_running_total(df, ["id"], "value", "total")
    assert collect_sorted_rows(running_total_df.drop("value")) == list(
        enumerate(accumulate(values))
    )
    numbered_df = with_row_number(df, [desc("id")], "number")
    assert collect_sorted_rows(numbered_df.drop("value")) == [
        (id, 200 - id) for id in range(200)
    ]


@pytest.mark.parametrize("split_keys", [False, True])
def test_validity_periods_match_sequential_scan_per_key(spread_spark, split_keys):
    rng = random.Random(5)
    cities = {
        1: ["A"],
        2: ["A", *rng.choices(["A", "", None], k=300), None],
        3: [None, None],
    }
    rows = [
        (key, time, city)
        for key, history in cities.items()
        for time, city in enumerate(history)
    ]
    expected = []
    for key, history in cities.items():
        changes = [
            next(run)
            for _, run in groupby(enumerate(history), key=lambda entry: entry[1])
        ]
        end_times = [time for time, _ in changes[1:]] + [None]
        expected += [
            (key, city, i + 1, time, end_times[i])
            for i, (time, city) in enumerate(changes)
        ]

    versions_df = make_dataframe(
        spread_spark, rows, key="int", time="int", city="string"
    )
    periods_df = with_validity_periods(
        versions_df, "key", ["city"], "time", split_keys=split_keys
    )
    assert Counter(collect_sorted_rows(periods_df)) == Counter(expected)


def test_exact_quantiles_match_sorting(spread_spark):
    rng = random.Random(2)
    groups = {
        None: [rng.randrange(-(2**40), 2**40) for _ in range(333)],
        "edges": [65_535, 65_536, -1, 0, -65_537] * 20,
        "one": [7],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    percentiles = {"p1": 1, "p20": 20, "p50": 50, "p100": 100}
    df = make_dataframe(spread_spark, rows, kind="string", value="bigint")
    assert collect_sorted_rows(exact_quantiles(df, ["kind"], "value", percentiles)) == [
        (group, len(values))
        + tuple(
            sorted(values)[math.ceil(len(values) * p / 100) - 1]
            for p in percentiles.values()
        )
        for group, values in groups.items()
    ]


def test_range_predicate_covers_all_keys_and_excludes_largest_gaps(spark):
    keys = [-(2**63), 0, 7, 500, *range(9000, 9500, 3), 2**63 - 1]
    batch_df = make_dataframe(spark, [(key,) for key in [*keys, None]], id="bigint")
    predicate = build_range_predicate(batch_df, "id", max_ranges=5)
    assert batch_df.where(predicate).count() == len(keys)
    assert spark.range(10_000).where(predicate).count() == 8 + 1 + 499
    assert (
        spark.range(10)
        .where(build_range_predicate(batch_df.where("id IS NULL"), "id"))
        .isEmpty()
    )


def test_orphan_counts_include_null_and_duplicate_keys(spark):
    child_df = make_dataframe(spark, [(1,), (2,), (2,), (None,)], key="int")
    parent_df = make_dataframe(spark, [(1,), (1,), (None,)], key="int")
    checks = {
        "broken": ForeignKey(child_df, parent_df, "key"),
        "whole": ForeignKey(child_df.where("key = 1"), parent_df, "key"),
    }
    assert collect_sorted_rows(orphan_counts(checks)) == [("broken", 3), ("whole", 0)]


def test_connected_components_handle_long_chain_and_large_hub(spark):
    chain = random.Random(3).sample(range(-20, 44), 64)
    links = [
        (node, f"chain {index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    ]
    links += [(node, "hub") for node in range(100, 3100)] * 2 + [(5000, "alone")]
    roots_df = connected_components(
        make_dataframe(spark, links, node="bigint", link="string")
    )
    assert collect_sorted_rows(roots_df) == [(node, -20) for node in range(-19, 44)] + [
        (node, 100) for node in range(101, 3100)
    ]


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(4)
    common = ["", "a", "A", "b", "\N{FULLWIDTH LATIN CAPITAL LETTER Z}", "\N{BREAD}"]
    rare = [f"rare {index}" for index in range(5)]
    random_baskets = [
        rng.sample(common, rng.randint(1, 6)) + [rng.choice(rare)] for _ in range(25)
    ]
    return [sorted(basket) for basket in random_baskets + [common + rare] * 2 + [["a"]]]


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return make_dataframe(spark, rows, basket="bigint", item="string")


def count_itemsets(baskets, sizes):
    return Counter(
        itemset
        for basket in baskets
        for size in sizes
        for itemset in combinations(basket, size)
    )


@pytest.mark.parametrize("threshold", [1, 3])
def test_pair_counts_match_enumeration(spread_spark, baskets, threshold):
    item_counts = count_itemsets(baskets, [1])
    pair_counts = count_itemsets(baskets, [2])
    assert collect_sorted_rows(
        count_frequent_pairs(create_basket_items_df(spread_spark, baskets), threshold)
    ) == sorted(
        (a, b, item_counts[a,], item_counts[b,], n)
        for (a, b), n in pair_counts.items()
        if n >= threshold
    )


def test_frequent_itemsets_match_enumeration(spark, baskets):
    counts = count_itemsets(baskets, range(2, 12))
    expected = sorted(
        (list(items), count) for items, count in counts.items() if count >= 7
    )
    assert max(len(items) for items, _ in expected) >= 4
    itemsets_df = frequent_itemsets(
        create_basket_items_df(spark, baskets), 2, Fraction(1, 4)
    )
    assert collect_sorted_rows(itemsets_df) == expected


@pytest.mark.parametrize(
    ("min_baskets", "min_share"), [(3, Fraction(1, 50)), (1, Fraction(1, 4))]
)
def test_dense_itemset_exactly_at_either_support_threshold_is_frequent(
    spark, min_baskets, min_share
):
    baskets = [list("abcdefghij")] * 3 + [list("xy")] * 2 + [["x"]] * 3 + [["y"]] * 4
    itemsets_df = frequent_itemsets(
        create_basket_items_df(spark, baskets), min_baskets, min_share
    )
    expected = count_itemsets(baskets[:3], range(2, 11))
    assert collect_sorted_rows(itemsets_df) == sorted(
        (list(items), count) for items, count in expected.items()
    )


def test_itemset_counts_aggregate_across_bitmap_blocks_and_candidate_shards(
    spread_spark, baskets, monkeypatch
):
    monkeypatch.setattr("ourives.operators.itemsets._BITMAP_BASKETS", 4)
    monkeypatch.setattr("ourives.operators.itemsets._CANDIDATES_PER_TASK", 10)
    counts = count_itemsets(baskets, range(2, 12))
    itemsets_df = frequent_itemsets(
        create_basket_items_df(spread_spark, baskets), 9, Fraction(1, 50)
    )
    assert collect_sorted_rows(itemsets_df) == sorted(
        (list(items), n) for items, n in counts.items() if n >= 9
    )
