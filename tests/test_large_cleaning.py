"""Tables that are too large to broadcast are cleaned correctly with minimal shuffling."""

import pyarrow.parquet as pq
import pytest

from ourives.operators.versions import latest_per_key
from ourives.plans.clean import CleanData
from ourives.specification import duckdb_sql
from ourives.storage.lake import Lake
from tests.shuffles import SALES, make_large_bronze, count_shuffled_rows
from tests.support import assert_matches_sql, collect_sorted_rows


def test_single_version_sales_are_cleaned_without_shuffle(spark, tmp_path):
    sales = CleanData(make_large_bronze(spark, tmp_path)).vendas
    assert 0 < count_shuffled_rows(sales, "valor_total") < SALES / 10
    assert_matches_sql(sales, str(tmp_path), duckdb_sql("silver_vendas"))


def test_latest_per_key_handles_skew_null_keys_and_saturated_filter(spread_spark):
    key_expr = "CASE WHEN id < 3 THEN NULL WHEN id % 3 = 0 THEN -1 WHEN id < 20000 THEN id div 4 ELSE id"
    df = spread_spark.range(30_000).selectExpr(f"{key_expr} END AS key", "id AS time")
    expected = collect_sorted_rows(df.groupBy("key").max("time"))
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["time"])) == expected


@pytest.mark.parametrize(("chosen", "used"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_compression_defaults_to_zstd_unless_codec_is_configured(
    spark, tmp_path, chosen, used
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    lake = Lake(session, str(tmp_path), f"test_{used.lower()}")
    lake.replace_table("gold", "numbers", session.range(10, numPartitions=1))
    (part_file,) = tmp_path.glob("gold/numbers/*/part-*")
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == used
