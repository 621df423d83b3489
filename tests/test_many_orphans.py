"""Most fact rows avoid a shuffle even when there are too many unknown customers to broadcast."""

from unittest.mock import patch

import pytest

from ourives.operators import versions
from ourives.operators.joins import drop_orphans
from ourives.plans.clean import CleanData
from ourives.quality.jobs import revenue_reconciliation
from ourives.specification import duckdb_sql
from tests.shuffles import count_shuffled_rows
from tests.support import assert_matches_sql, collect_sorted_rows, write_tables

FACTS = 20_000
CUSTOMERS = 10_000


def get_customer_id(fact_id):
    """Return a fact's customer ID: 10% get a unique orphan ID and 10% share one valid hot key."""
    return {0: -fact_id - 1, 1: 1}.get(fact_id % 10, fact_id % CUSTOMERS)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    # All customers, sales and tickets are synthetic.
    lineage = ("a.csv", "2024-01-02")
    later_lineage = ("b.csv", "2024-01-03")
    customer_fields = ("Ana", "F", "1990-01-01", "X", "SP", "2020-01-01")
    sales = [
        (n, get_customer_id(n), "2024-01-01", "Chá", 1, "2.00", *lineage)
        for n in range(FACTS)
    ]
    sales += [
        (n, get_customer_id(n + 1), "2024-01-02", "Chá", 1, "40.00", *later_lineage)
        for n in range(50)
    ]
    return write_tables(
        tmp_path_factory.mktemp("orphans"),
        bronze_clientes=[(n, *customer_fields, *lineage) for n in range(CUSTOMERS)],
        bronze_vendas=sales,
        bronze_suporte=[
            (n, get_customer_id(n), "Chat", "Troca", 5, 4, *lineage)
            for n in range(FACTS)
        ],
    )


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    return session


@pytest.mark.parametrize(
    ("feed", "column"), [("vendas", "valor_total"), ("suporte", "canal")]
)
def test_only_candidate_orphan_facts_are_shuffled(session, data_dir, feed, column):
    facts = getattr(CleanData.from_folder(session, data_dir), feed)
    assert 0 < count_shuffled_rows(facts, column) < FACTS / 5
    assert_matches_sql(facts, data_dir, duckdb_sql(f"silver_{feed}"))


@pytest.mark.parametrize("limit", ["10m", "64k", "-1"])
def test_drop_orphans_matches_semi_join_with_null_skewed_and_duplicate_keys(
    spark, limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    key_expr = (
        "CASE id % 10 WHEN 0 THEN NULL WHEN 1 THEN -1 WHEN 2 THEN 1 ELSE id END AS key"
    )
    child_df = session.range(30_000).selectExpr("id div 20 AS part", key_expr)
    parent_df = session.range(60_000).selectExpr(
        "IF(id div 2 % 7 = 0, NULL, id div 2) AS key"
    )
    matched_df = drop_orphans(
        child_df, parent_df, "key", spread_by="part", origin=child_df
    )
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(
        child_df.join(parent_df, "key", "left_semi").select(*child_df.columns)
    )


def test_reconciliation_checks_each_feed_for_duplicates_once(session, data_dir):
    with patch.object(
        versions, "split_repeats", wraps=versions.split_repeats
    ) as split_spy:
        stages = revenue_reconciliation(session, data_dir)
    dedup_keys = sorted(call.args[1] for call in split_spy.call_args_list)
    assert dedup_keys == [["id_cliente"], ["id_interacao"], ["id_venda"]]
    assert_matches_sql(stages, data_dir, duckdb_sql("revenue_reconciliation"))
