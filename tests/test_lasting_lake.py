"""Tests for a persistent lake: updates, late-arriving customers, compaction, erasure and retention.

All customer data is synthetic.
"""

import shutil
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ourives.feeds import CLIENTES, FEEDS, VENDAS
from ourives.functions.dates import utc_now
from ourives.incremental.jobs import clientes_history, clientes_upsert
from ourives.ingest import layer
from ourives.ingest.bronze_table import BronzeTable
from ourives.maintenance.compaction import compact_bronze
from ourives.maintenance.erasure import erase_inactive_customers
from ourives.maintenance.inspection import open_lake
from ourives.maintenance.retention import list_obsolete_folders
from ourives.plans import medallion
from ourives.session import concurrently
from ourives.streaming import warehouse
from ourives.streaming.tables import follow
from tests.support import collect_sorted_rows, write_tables

ANA = "1,Ana,F,1990-03-05,Recife,PE,2023-01-10"
BRUNO = "2,Bruno,M,1985-12-31,Natal,RN,2023-02-01"


@pytest.fixture
def load(lake, landing):
    """Return a function that writes a landing CSV for each given feed and loads it into bronze."""

    def write_and_ingest(**lines_by_feed):
        for feed in (feed for feed in FEEDS if feed.name in lines_by_feed):
            path = landing / f"{feed.name}_{len(list(landing.iterdir())):03d}.csv"
            path.write_text(
                "\n".join([",".join(feed.columns), *lines_by_feed[feed.name]])
            )
        layer.refresh(lake)

    return write_and_ingest


def to_local_path(location):
    return Path(location.removeprefix("file:"))


def delete_folders(folders):
    for folder in folders:
        shutil.rmtree(to_local_path(folder))


def test_early_arriving_facts_are_released_when_customer_arrives(spark, lake, load):
    def run_streams():
        stream_names = ["vendas_produto", "suporte_tipo", "released_vendas"]
        concurrently(spark, [partial(follow, lake, name) for name in stream_names])

    load(clientes=[ANA])
    load(
        vendas=["1,1,2024-01-07,Chá,1,10.00", *["2,2,2024-01-08,Chá,1,90.00"] * 2],
        suporte=["1,2,Chat,Troca,5,4"],
    )
    run_streams()
    assert collect_sorted_rows(lake.table("streams", "vendas_held")[["id_venda"]]) == [
        (2,),
        (2,),
    ]
    for _ in range(2):
        load(clientes=[BRUNO])
        run_streams()

    medallion.run_in_lake(lake)
    reopened_lake = open_lake(spark, lake.root, f"{lake.prefix}_again")

    def read_stream_table(name):
        return spark.table(reopened_lake.sql_name("streams", name))

    for mart in ("gold_vendas_produto", "gold_suporte_tipo"):
        assert (
            collect_sorted_rows(read_stream_table(mart))
            == collect_sorted_rows(lake.table("gold", mart))
            != []
        )
    assert read_stream_table("vendas_held").isEmpty()
    accepted_df = read_stream_table("vendas_accepted").selectExpr(
        "id_venda", "released_at > updated"
    )
    assert collect_sorted_rows(accepted_df) == [(1, None), (2, True), (2, True)]


def test_surrogate_keys_are_stable_across_sessions_rebuild_and_compaction(
    spark, lake, load
):
    def update_warehouse(session_name):
        report = warehouse.update(spark, lake.root, f"{lake.prefix}_{session_name}")
        return {name: tuple(counts) for name, *counts in collect_sorted_rows(report)}

    load(
        clientes=[ANA],
        vendas=["1,1,2024-01-07,Mouse,1,10.00", "2,2,2024-01-08,Cabo,1,90.00"],
    )
    assert update_warehouse("first")["fact_vendas"] == (1, 0, 0, 1)
    load(clientes=[BRUNO], vendas=["1,1,2024-01-09,Teclado,1,10.00"])
    medallion.run_in_lake(lake)
    second_report = update_warehouse("second")
    assert (
        second_report["fact_vendas"]
        == second_report["gold_ranking_clientes"]
        == (1, 1, 0, 2)
    )
    assert (
        second_report["dim_data"]
        == second_report["gold_vendas_produto"]
        == (2, 0, 1, 2)
    )

    compact_bronze(lake)
    load(vendas=["3,1,2024-02-01,Antena,1,5.00"])
    update_warehouse("third")
    delete_folders(list_obsolete_folders(lake))
    gold_schema = f"{lake.prefix}_third_gold"
    products = collect_sorted_rows(spark.table(f"{gold_schema}.dim_produto"))
    assert products == [(1, "Mouse"), (2, "Cabo"), (3, "Teclado"), (4, "Antena")]
    facts = spark.table(f"{gold_schema}.fact_vendas").select("id_venda", "id_produto")
    assert collect_sorted_rows(facts) == [(1, 3), (2, 2), (3, 4)]
    profiles = spark.table(f"{gold_schema}.vw_cliente_360").select(
        "nome", "receita_total"
    )
    assert collect_sorted_rows(profiles) == [
        ("Ana", Decimal(15)),
        ("Bruno", Decimal(90)),
    ]


def test_compaction_preserves_rows_and_checkpoint(spark, lake, load):
    for _ in range(3):
        load(vendas=["1,1,2024-01-07, Chá ,1,10.00", ",,,,,"])
    table = BronzeTable(lake, VENDAS)
    rows_before = collect_sorted_rows(table.read())
    assert (
        compact_bronze(lake, file_bytes=100)
        .where("files_after != files_before")
        .isEmpty()
    )

    (report,) = compact_bronze(lake).where("tabela = 'bronze_vendas'").collect()
    assert (report.rows_kept, report.files_before, report.files_after) == (6, 3, 1)
    assert len(list_obsolete_folders(lake)) == 3
    delete_folders(list_obsolete_folders(lake))
    assert (
        collect_sorted_rows(spark.table(table.sql_name).drop("load_id")) == rows_before
    )

    load(vendas=["2,1,2024-01-07,Chá,1,10.00"])
    assert spark.table(table.sql_name).count() == 7


def test_rewrite_leaves_table_unchanged_when_validation_fails(lake, load):
    def fail_validation(_):
        raise OSError("rows were lost")

    load(vendas=["1,1,2024-01-07,Chá,1,10.00"])
    table = BronzeTable(lake, VENDAS)
    with pytest.raises(OSError, match="lost"):
        table.rewrite(table.parts(), table.read().limit(0), fail_validation)
    assert table.read().count() == 1
    assert ["/rewritten/" in folder for folder in list_obsolete_folders(lake)] == [True]


def test_erased_names_are_purged_from_disk_after_deleting_listed_folders(
    spark, lake, load, tmp_path
):
    def find_names_on_disk():
        paths = to_local_path(lake.root).rglob("*.parquet")
        contents = " ".join(
            str(pq.ParquetFile(path).read().to_pylist()) for path in paths
        )
        return {name for name in ("Ana", "Bruno") if name in contents}

    load(clientes=[ANA, BRUNO], vendas=["1,1,2024-01-07,Mouse,1,10.00"])
    medallion.run_in_lake(lake)
    customer_rows = collect_sorted_rows(BronzeTable(lake, CLIENTES).read())
    export_dir = write_tables(tmp_path / "export", bronze_clientes=customer_rows)
    for job in (clientes_history, clientes_upsert):
        job(spark, export_dir, lake)
    cutoff = utc_now()
    load(vendas=["2,2,2024-01-08,Cabo,1,90.00"])
    warehouse.update(spark, lake.root, lake.prefix)
    follow(lake, "cliente_360")
    facts_before = collect_sorted_rows(lake.table("gold", "fact_vendas"))

    erasure = erase_inactive_customers(lake, cutoff)
    assert find_names_on_disk() == {"Ana", "Bruno"}
    delete_folders(erasure.to_remove)
    assert find_names_on_disk() == {"Bruno"}
    lake = open_lake(spark, lake.root, f"{lake.prefix}_again")

    assert collect_sorted_rows(
        erasure.clientes.select("nome", "cidade", "estado", "erased")
    ) == [
        ("Bruno", "Natal", "RN", False),
        ("Não Informado", None, "PE", True),
    ]
    assert collect_sorted_rows(lake.table("gold", "fact_vendas")) == facts_before
    for table_name in [
        "gold.vw_cliente_360",
        "streams.cliente_360",
        f"bronze.{CLIENTES.table}",
    ]:
        names_df = spark.table(f"{lake.prefix}_{table_name}").select("nome")
        assert collect_sorted_rows(names_df) == [("Bruno",), ("Não Informado",)]
