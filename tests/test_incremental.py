"""Incremental merges are idempotent and produce the same tables as a full rebuild."""

from datetime import datetime

import pytest

from ourives.feeds import VENDAS
from ourives.incremental import jobs
from ourives.incremental.change_table import ChangeTable, list_superseded_folders
from ourives.incremental.clean_tables import CleanTables
from ourives.incremental.dimensions import StableDimension
from ourives.incremental.marts import IncrementalMart
from ourives.plans.measures import VENDAS_PRODUTO
from ourives.sources.bronze import Bronze
from ourives.specification import duckdb_sql
from ourives.storage import files
from ourives.storage.lake import Lake
from tests.awkward import write_awkward_tables
from tests.support import (
    assert_matches_sql,
    make_dataframe,
    collect_sorted_rows,
    write_tables,
)


def test_change_table_handles_snapshots_deletes_and_null_keys(spark, tmp_path):
    table = ChangeTable(
        spark, str(tmp_path), {"key": "string"}, {"n": "int"}, snapshot_every=2
    )

    def merge(batch_id, *rows):
        incoming = make_dataframe(spark, rows, key="string", n="int")
        changes = table.merge(batch_id, incoming, "IF(n = 0, NULL, incoming)")
        return collect_sorted_rows(
            changes.selectExpr("key", "before.n AS old", "after.n AS new")
        )

    assert merge(0, (None, 1), ("a", 1)) == [(None, None, 1), ("a", None, 1)]
    assert merge(1, (None, 2), ("a", 1), ("b", 0)) == [(None, 1, 2)]
    assert merge(3, ("a", 0)) == [("a", 1, None)]
    assert merge(4, ("a", 5), (None, 0)) == [(None, 2, None), ("a", None, 5)]
    assert merge(1, ("ignored", 9)) == [(None, 1, 2)]
    with pytest.raises(ValueError, match="cannot follow"):
        merge(2, ("late", 9))

    assert len(list(tmp_path.glob("snapshots/*"))) == 1
    assert collect_sorted_rows(table.read()) == [("a", 5)]
    assert collect_sorted_rows(table.read(before_batch=3)) == [(None, 2), ("a", 1)]
    assert collect_sorted_rows(spark.sql(table.query())) == [("a", 5)]
    assert collect_sorted_rows(
        table.changes_since(3).selectExpr("key", "before.n AS old", "after.n")
    ) == [
        (None, 2, None),
        ("a", 1, 5),
    ]
    superseded_folders = list_superseded_folders(spark, str(tmp_path))
    assert len(superseded_folders) == 3
    assert not any(folder[-19:] in table.query() for folder in superseded_folders)


def test_merge_lists_each_folder_once(spark, tmp_path, monkeypatch):
    def open_table():
        return ChangeTable(spark, str(tmp_path), {"id": "bigint"}, {"n": "int"})

    open_table().merge(0, spark.range(3).selectExpr("id", "1 AS n"))
    listed_paths, real_find = [], files.find
    monkeypatch.setattr(
        files, "find", lambda *args: listed_paths.append(args[1]) or real_find(*args)
    )
    open_table().merge(1, spark.range(5).selectExpr("id", "2 AS n"))
    assert sorted(listed_paths) == [f"{tmp_path}/changes", f"{tmp_path}/snapshots"]


def test_sales_and_mart_match_full_rebuild_after_out_of_order_loads(spark, tmp_path):
    data_dir = write_awkward_tables(tmp_path / "input", seed=5)
    bronze = Bronze.from_folder(spark, data_dir)
    clean_tables = CleanTables(spark, str(tmp_path / "clean"), [VENDAS])
    mart = IncrementalMart(spark, str(tmp_path / "mart"), VENDAS_PRODUTO)
    for batch_id, batch in enumerate(reversed(bronze.split_at(datetime(2024, 10, 1)))):
        clean_tables.merge(batch_id, batch)
    mart.catch_up(clean_tables)

    clean_tables.merge(2, bronze)
    assert clean_tables[VENDAS].changes_since(2).isEmpty()
    assert mart.catch_up(clean_tables).isEmpty()
    assert_matches_sql(
        clean_tables[VENDAS].read(), data_dir, duckdb_sql("silver_vendas")
    )
    assert_matches_sql(mart.read(), data_dir, duckdb_sql("gold_vendas_produto"))


def test_stable_dimension_preserves_surrogate_keys_on_append(spark, tmp_path):
    def make_batch(load_time, *products):
        rows = [(product, load_time) for product in products]
        return make_dataframe(spark, rows, produto="string", updated="timestamp_ntz")

    dimension = StableDimension(spark, str(tmp_path), VENDAS.label, "id_produto")
    dimension.extend(make_batch("2024-01-01", "Mouse", " Cabo", None))
    for _ in range(2):
        dimension.extend(make_batch("2024-02-01", "Cabo ", "Antena", " "))
    january = datetime(2024, 1, 1)
    february = datetime(2024, 2, 1)
    assert collect_sorted_rows(dimension.read()) == [
        (1, "Cabo", january),
        (2, "Mouse", january),
        (3, "", february),
        (4, "Antena", february),
    ]


def test_merged_tables_accumulate_across_sessions(spark, lake, tmp_path):
    def write_export(id, product):
        lineage = (f"{id}.csv", f"2024-1{id}-01")
        return write_tables(
            tmp_path / product,
            bronze_clientes=[
                (id, "Ana", "F", "1990-01-01", None, None, "2020-01-01", *lineage)
            ],
            bronze_vendas=[(id, 2, "2024-01-01", product, 1, "2.00", *lineage)],
        )

    reopened_lake = Lake(spark, lake.root, f"{lake.prefix}_later")
    merge_jobs = [
        jobs.dim_produto_stable_keys,
        jobs.clientes_upsert,
        jobs.vendas_produto_restatement,
    ]
    for target, data_dir in [
        (lake, write_export(1, "Mouse")),
        (reopened_lake, write_export(2, "Cabo")),
    ]:
        for job in merge_jobs:
            job(spark, data_dir, target)

    def read_merged_rows(name, *columns):
        return collect_sorted_rows(
            spark.table(reopened_lake.sql_name("merged", name)).select(*columns)
        )

    assert read_merged_rows("dim_produto", "id_produto", "produto") == [
        (1, "Mouse"),
        (2, "Cabo"),
    ]
    assert read_merged_rows("clientes", "id_cliente") == [(1,), (2,)]
    assert read_merged_rows("vendas_produto", "produto", "qtd_vendas") == [
        ("Cabo", 1),
        ("Mouse", 1),
    ]
