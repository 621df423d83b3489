"""Tests for merging batches that are too large to broadcast."""

from ourives.feeds import VENDAS
from ourives.incremental.change_table import ChangeTable
from ourives.incremental.gold import TableDiff
from ourives.incremental.versions import LatestVersions
from ourives.plans.clean import known_customer_ids
from tests.shuffles import SALES, make_large_bronze, count_shuffled_rows
from tests.support import collect_sorted_rows


def test_changes_are_counted_without_shuffling_rows(spark):
    changes = spark.range(600).selectExpr(
        "id",
        "IF(id < 100, NULL, struct(int(NULL) AS amount)) AS before",
        "IF(id < 300, struct(1 AS amount), NULL) AS after",
    )
    change_counts = TableDiff.of(changes).tally()
    assert count_shuffled_rows(change_counts, "amount") == 0
    assert collect_sorted_rows(change_counts) == [(100, 200, 300)]


def test_merge_avoids_shuffling_unchanged_rows(spread_spark, tmp_path, monkeypatch):
    table = ChangeTable(
        spread_spark, str(tmp_path), {"id": "bigint"}, {"amount": "int"}
    )
    table.merge(0, spread_spark.range(SALES).selectExpr("id", "1 AS amount"))
    real_apply, shuffled_row_counts = table.apply, []

    def spy_apply(batch_id, changes):
        shuffled_row_counts.append(count_shuffled_rows(changes, "amount"))
        real_apply(batch_id, changes)

    monkeypatch.setattr(table, "apply", spy_apply)
    changes = table.merge(
        1, spread_spark.range(0, SALES, 40).selectExpr("id", "2 AS amount")
    )
    amounts = changes.selectExpr("id", "before.amount AS old", "after.amount AS new")
    assert collect_sorted_rows(amounts) == [(n, 1, 2) for n in range(0, SALES, 40)]
    assert shuffled_row_counts[0] < SALES / 10


def test_orphan_sales_are_flagged_using_small_set_of_unknown_customers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr("ourives.incremental.versions.flag_known_customers")
    bronze = make_large_bronze(spark, tmp_path)
    session = bronze[VENDAS].sparkSession
    folder = str(tmp_path / "versions")
    versions = LatestVersions(session, folder, VENDAS, checks_customers=True)
    versions.merge(0, bronze[VENDAS], known_customer_ids(bronze))
    expected = [(n, not 0 < n < 10 and n % 10_000 < 9980) for n in range(SALES)]
    assert collect_sorted_rows(versions.read().select("id_venda", "known")) == expected
