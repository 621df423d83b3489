"""Tests for detecting tied record versions in tables that are too large to broadcast."""

from ourives.feeds import VENDAS
from ourives.quality.conflicts import tied_versions
from ourives.specification import duckdb_sql
from tests.shuffles import SALES, make_large_bronze, count_shuffled_rows
from tests.support import assert_matches_sql


def test_compares_only_records_with_duplicate_keys(spark, tmp_path):
    bronze = make_large_bronze(spark, tmp_path)
    bronze[VENDAS].sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    conflicts_df = tied_versions(bronze, VENDAS)
    assert 0 < count_shuffled_rows(conflicts_df, "valor_total") < SALES / 10
    assert_matches_sql(
        conflicts_df, str(tmp_path), duckdb_sql("tied_version_conflicts")
    )
