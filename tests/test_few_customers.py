"""Tests that orphan key detection shuffles only distinct IDs, even with a small customer table."""

import pytest

from ourives.operators.joins import find_broadcastable_orphans
from ourives.plans import jobs
from ourives.quality.jobs import sale_price_outliers
from ourives.specification import duckdb_sql
from tests.few_customers import FACTS, run_on_few_customers
from tests.support import assert_matches_sql, collect_sorted_rows

JOBS = [
    jobs.medallion_full_run,
    jobs.silver_integrity_audit,
    jobs.silver_layer_build,
    jobs.gold_layer_build,
    jobs.gold_fact_vendas,
    sale_price_outliers,
    jobs.silver_vendas,
    jobs.gold_dim_data,
    jobs.gold_cliente_360,
]


@pytest.mark.parametrize("job", JOBS)
def test_orphan_detection_does_not_shuffle_facts_by_customer(spark, tmp_path, job):
    result_df, shuffled_rows = run_on_few_customers(job, spark, tmp_path)
    assert 0 < shuffled_rows < FACTS / 20
    assert_matches_sql(result_df, str(tmp_path), duckdb_sql(job.__name__))


def test_returns_distinct_orphans_with_null_and_duplicate_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    child_df = session.range(FACTS).selectExpr("nullif(id % 10, 9) AS key")
    parent_df = session.range(12).selectExpr("nullif(id div 2, 3) AS key")
    assert collect_sorted_rows(
        find_broadcastable_orphans(child_df, parent_df, "key")
    ) == [(3,), (6,), (7,), (8,)]


def test_customer_360_sample_shuffles_only_distinct_ids(spark, tmp_path):
    sample_df, shuffled_rows = run_on_few_customers(
        jobs.cliente_360_sample, spark, tmp_path
    )
    assert 0 < shuffled_rows < FACTS / 20
    assert len(set(collect_sorted_rows(sample_df))) == 10
