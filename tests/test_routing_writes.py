"""Partitioned writes of routed sales must not force a task to sort and buffer all of its rows."""

from pyspark.sql import DataFrameWriter

from ourives.streaming.jobs import held_sales_release
from ourives.streaming.routing import ROUTES
from tests.support import collect_sorted_rows, write_tables

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_partitioned_writes_use_concurrent_writers(spark, tmp_path, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def parquet_spy(writer, path, **options):
        if options.get("partitionBy"):
            writer_limits.append(int(spark.conf.get(MAX_CONCURRENT_WRITERS_KEY)))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    sale = (1, 1, "2024-01-01", "Chá", 1, "2.00", "a.csv", "2024-01-02")
    routed_df = held_sales_release(spark, write_tables(tmp_path, bronze_vendas=[sale]))
    assert collect_sorted_rows(routed_df.select("id_venda", "route")) == [(1, "held")]
    assert len(writer_limits) > 2 and min(writer_limits) > len(ROUTES)
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None
