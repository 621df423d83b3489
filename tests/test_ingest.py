"""Landing files are ingested exactly once, including across failures and restarts.

All file contents, including the malformed ones, are synthetic.
"""

import gzip
import os
from datetime import datetime

import pytest
from pyspark.errors import PythonException, StreamingQueryException

from ourives.feeds import VENDAS
from ourives.ingest import jobs, layer
from ourives.ingest.bronze_table import BronzeTable, LoadOptions
from ourives.maintenance.retention import list_obsolete_folders
from ourives.sources.archive import restore_files
from ourives.sources.bronze import table_location
from ourives.sources.landing import Routing
from ourives.storage.lake import Lake
from ourives.streaming.tables import follow
from tests.support import make_dataframe, collect_sorted_rows, write_tables

HEADER = ",".join(VENDAS.columns)
OLD_SALE = (9, 1, "2024-01-01", "Chá", 1, "2.00", "old.csv", "2090-01-01 00:00:00")


def make_sales_csv(*ids):
    return "\n".join([HEADER, *(f"{id},1,2025-01-01,Chá,1,2.00" for id in ids)])


def read_stored_sales(table):
    return collect_sorted_rows(table.read().select("id_venda", "arquivo_origem"))


def read_saved_names(table):
    schema_df = (
        table.saved_schema.read().where("NOT noise").select("version", "place", "name")
    )
    return [name for _, _, name in collect_sorted_rows(schema_df)]


def reopen_lake(lake):
    """Simulate a new session by opening the same storage with an empty catalog."""
    return Lake(lake.spark, lake.root, f"{lake.prefix}_again")


def test_each_file_is_loaded_once(spark, lake, landing):
    (landing / "vendas_1.csv").write_text(make_sales_csv(1, 1))
    (landing / "clientes_1.csv").write_text("id_cliente\n5")
    BronzeTable(lake, VENDAS).refresh()

    (landing / "vendas_1.csv").write_text(make_sales_csv(7))
    (landing / "vendas_2.csv").write_text(make_sales_csv(2))
    one_year_ago = datetime.now().timestamp() - 365 * 86_400
    os.utime(landing / "vendas_2.csv", (one_year_ago, one_year_ago))
    table = BronzeTable(reopen_lake(lake), VENDAS)
    table.refresh()
    table.refresh()

    assert read_stored_sales(table) == [
        (1, "vendas_1.csv"),
        (1, "vendas_1.csv"),
        (2, "vendas_2.csv"),
    ]
    table_name = table.lake.sql_name("bronze", VENDAS.table)
    load_times = dict(
        collect_sorted_rows(spark.table(table_name).select("id_venda", "updated"))
    )
    assert load_times[1] < load_times[2]
    assert "vendas" in spark.catalog.getTable(table_name).description


def test_glob_characters_in_file_name_do_not_cause_duplicates(lake, landing):
    (landing / "vendas_1.csv").write_text(make_sales_csv(1))
    (landing / "vendas [copy] 50%+.csv").write_text(make_sales_csv(2))
    table = BronzeTable(lake, VENDAS)
    table.refresh()
    assert read_stored_sales(table) == [
        (1, "vendas_1.csv"),
        (2, "vendas [copy] 50%+.csv"),
    ]


def test_prefix_routed_batches_share_one_load_time(lake, landing):
    for sale_id, file_name in enumerate(["vendas.txt", "vendas.csv.bak", "Vendas.csv"]):
        (landing / file_name).write_text(make_sales_csv(sale_id))
    table = BronzeTable(lake, VENDAS, LoadOptions(Routing.PREFIX, files_per_batch=1))
    table.refresh()
    assert read_stored_sales(table) == [(0, "vendas.txt"), (1, "vendas.csv.bak")]
    assert table.read().select("updated").distinct().count() == 1


@pytest.mark.parametrize("blank_lines", [0, 3000])
def test_header_applies_to_every_split_of_large_file(spark, lake, landing, blank_lines):
    lines = ["valor_total,id_venda", *(f"2.00,{id}" for id in range(3000))]
    (landing / "vendas.csv").write_text(" \n" * blank_lines + "\r\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    table = BronzeTable(Lake(session, lake.root, lake.prefix), VENDAS)
    table.refresh()
    assert len(table.read().inputFiles()) > 5
    assert read_stored_sales(table) == [(id, "vendas.csv") for id in range(3000)]


def test_small_files_are_coalesced_and_large_file_stays_split(lake, landing):
    (landing / "vendas_large.csv").write_text(make_sales_csv(*range(600_000)))
    for sale_id in range(300):
        (landing / f"vendas_{sale_id}.csv").write_text(make_sales_csv(sale_id))
    table = BronzeTable(lake, VENDAS)
    table.refresh()
    row_counts = [
        count
        for _, count in table.read().groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(row_counts) == 600_300
    assert len(row_counts) < 12
    assert max(row_counts) < 300_000


def test_strict_load_rejects_entire_invalid_file_and_loads_the_rest(lake, landing):
    (landing / "vendas_good.csv").write_text(make_sales_csv(1))
    (landing / "vendas_bad.csv").write_text(make_sales_csv(2, "n/d"))
    table = BronzeTable(lake, VENDAS, LoadOptions(strict=True))
    table.refresh()
    assert read_stored_sales(table) == [(1, "vendas_good.csv")]
    assert collect_sorted_rows(layer.list_rejected_files(lake)) == [
        ("vendas_bad.csv", "bad_value", 2)
    ]


class FailsWhileWriting(BronzeTable):
    def append(self, df, batch_id):
        super().append(df.where("assert_true(id_venda != 3) IS NULL"), batch_id)


class FailsAfterWriting(BronzeTable):
    def append(self, df, batch_id):
        super().append(df, batch_id)
        raise OSError("stopped before the progress was recorded")


@pytest.mark.parametrize(
    ("failing", "visible"), [(FailsWhileWriting, 0), (FailsAfterWriting, 3)]
)
def test_load_once_resumes_interrupted_initial_load(lake, landing, failing, visible):
    (landing / "vendas_1.csv").write_text(make_sales_csv(1))
    (landing / "vendas_2.csv").write_text(make_sales_csv(2, 3))
    with pytest.raises(StreamingQueryException):
        failing(lake, VENDAS).load_once()

    table = BronzeTable(reopen_lake(lake), VENDAS)
    assert table.read().count() == visible
    assert table.load_once()
    assert read_stored_sales(table) == [
        (1, "vendas_1.csv"),
        (2, "vendas_2.csv"),
        (3, "vendas_2.csv"),
    ]


def test_load_once_skips_existing_empty_table(lake, landing):
    assert BronzeTable(lake, VENDAS).load_once()
    (landing / "vendas_1.csv").write_text(make_sales_csv(1))
    table = BronzeTable(reopen_lake(lake), VENDAS)
    assert not table.load_once()
    assert read_stored_sales(table) == []


def test_load_once_skips_externally_created_table_and_reports_row_count(
    spark, lake, landing
):
    lake.set_up()
    spark.range(4).write.saveAsTable(lake.sql_name("bronze", VENDAS.table))
    (landing / "vendas_1.csv").write_text(make_sales_csv(1))
    assert collect_sorted_rows(layer.load_once(lake)) == [
        ("bronze_clientes", "loaded", 0),
        ("bronze_suporte", "loaded", 0),
        ("bronze_vendas", "skipped", 4),
    ]


def test_stream_processes_history_incremental_loads_and_reload(lake, landing, tmp_path):
    history_dir = write_tables(tmp_path / "history", bronze_vendas=[OLD_SALE])
    table = BronzeTable(lake, VENDAS)
    table.adopt(table_location(history_dir, VENDAS))
    for id in (1, 2):
        (landing / f"vendas_{id}.csv").write_text(make_sales_csv(id))
        table.refresh()
        routed_df = follow(lake, "vendas_integrity")
    assert collect_sorted_rows(routed_df.select("id_venda")) == [(1,), (2,), (9,)]

    table.reload()
    assert collect_sorted_rows(follow(lake, "vendas_integrity").select("id_venda")) == [
        (1,),
        (2,),
    ]


def test_reload_discards_history_checkpoint_and_schema(spark, lake, landing, tmp_path):
    history_dir = write_tables(tmp_path / "history", bronze_vendas=[OLD_SALE])
    (landing / "vendas_1.csv").write_text("lote,id_venda\nL1,1")
    table = BronzeTable(lake, VENDAS)
    table.adopt(table_location(history_dir, VENDAS))
    table.refresh()
    published_df = spark.table(lake.sql_name("bronze", VENDAS.table))
    assert [row.id_venda for row in published_df.orderBy("updated").collect()] == [9, 1]
    assert read_saved_names(table) == ["lote", "id_venda"]

    (landing / "vendas_1.csv").write_text(make_sales_csv(7))
    table.reload()
    (landing / "vendas_2.csv").write_text(make_sales_csv(8))
    table = BronzeTable(lake, VENDAS)
    table.refresh()

    assert read_stored_sales(table) == [(7, "vendas_1.csv"), (8, "vendas_2.csv")]
    assert spark.table(lake.sql_name("bronze", VENDAS.table)).count() == 2
    assert read_saved_names(table) == list(VENDAS.columns)
    assert os.path.exists(table_location(history_dir, VENDAS))
    assert list_obsolete_folders(lake) == [
        lake.folder("bronze", VENDAS.table) + "/0000"
    ]
    with pytest.raises(ValueError, match="exists already"):
        table.adopt(table_location(history_dir, VENDAS))


def test_load_reports_schema_drift(spark, lake, landing, tmp_path, caplog):
    archive_dir = write_tables(
        tmp_path, landing_files=[("vendas_1.csv", "2025-01-01", make_sales_csv(1))]
    )
    jobs.landing_schema_discovery(spark, archive_dir, lake)
    (landing / "vendas_2.csv").write_text("id_venda,cupom\n2,X")
    (landing / "vendas_3.csv").write_text("3,no header here")
    table = BronzeTable(lake, VENDAS)
    table.refresh()
    assert read_saved_names(table) == [*VENDAS.columns, "cupom"]
    assert "['cupom']" in caplog.text


def test_restore_files_preserves_content_and_rejects_path_traversal(spark, landing):
    def make_archive(file_name, text):
        return make_dataframe(
            spark, [(file_name, text)], file_name="string", file_text="string"
        )

    text = "\N{BYTE ORDER MARK}ação\r\nno line end"
    restore_files(make_archive("a b.csv", text), str(landing))
    restore_files(make_archive("a b.csv", "other"), str(landing))
    with pytest.raises(PythonException, match="not the base name"):
        restore_files(make_archive("../outside.csv", ""), str(landing))
    restored_files = {path.name: path.read_bytes() for path in landing.iterdir()}
    assert restored_files == {"a b.csv": text.encode()}


def test_archived_files_with_spark_unsafe_names_load_under_original_names(spark, lake):
    file_names = [
        "vendas_10:30.csv",
        "vendas_2.csv.gz",
        "vendas~~3A.csv",
        "vendas._COPYING_",
    ]
    rows = [(name, make_sales_csv(id)) for id, name in enumerate(file_names)]
    restore_files(
        make_dataframe(spark, rows, file_name="string", file_text="string"),
        lake.landing_folder,
    )
    table = BronzeTable(lake, VENDAS, LoadOptions(Routing.PREFIX))
    table.refresh()
    assert read_stored_sales(table) == list(enumerate(file_names))


@pytest.mark.parametrize("strict", [False, True])
def test_unreadable_files_are_rejected_without_failing_the_load(lake, landing, strict):
    (landing / "vendas_1.csv").write_text(make_sales_csv(1))
    (landing / "vendas_10:30.csv").write_text(make_sales_csv(2))
    (landing / "vendas_plain.gz").write_text(make_sales_csv(3))
    (landing / "vendas_packed.gz").write_bytes(
        gzip.compress(make_sales_csv(4).encode())
    )
    table = BronzeTable(lake, VENDAS, LoadOptions(Routing.PREFIX, strict))
    table.refresh()
    table.refresh()
    assert read_stored_sales(table) == [(1, "vendas_1.csv"), (4, "vendas_packed.gz")]
    assert collect_sorted_rows(layer.list_rejected_files(lake)) == [
        ("vendas_10:30.csv", "unreadable", None),
        ("vendas_plain.gz", "unreadable", None),
    ]


def test_interrupted_refresh_resumes_with_original_load_time(lake, landing):
    for id in (1, 2):
        (landing / f"vendas_{id}.csv").write_text(make_sales_csv(id))
    options = LoadOptions(files_per_batch=1)
    with pytest.raises(StreamingQueryException):
        FailsAfterWriting(lake, VENDAS, options).refresh()
    table = BronzeTable(reopen_lake(lake), VENDAS, options)
    table.refresh()
    (landing / "vendas_3.csv").write_text(make_sales_csv(3))
    table.refresh()
    load_times = dict(collect_sorted_rows(table.read().select("id_venda", "updated")))
    assert load_times[1] == load_times[2] < load_times[3]


def test_schema_discovery_saves_all_reported_columns_even_without_line_feeds(
    spark, lake, tmp_path
):
    contents = [
        make_sales_csv(*range(5000)).replace("\n", "\r"),
        make_sales_csv(1).replace(",", ";"),
    ]
    rows = [(f"vendas_{i}.csv", "2025-01-01", text) for i, text in enumerate(contents)]
    report = jobs.landing_schema_discovery(
        spark, write_tables(tmp_path, landing_files=rows), lake
    )
    schema_df = BronzeTable(lake, VENDAS).saved_schema.read()
    assert schema_df.count() > 5000
    assert collect_sorted_rows(schema_df.select("name")) == collect_sorted_rows(
        report.select("column_name")
    )
    assert collect_sorted_rows(schema_df.where("noise").select("name")) == [
        (HEADER.replace(",", ";"),)
    ]


def test_keep_undeclared_stays_enabled_for_subsequent_loads(spark, lake, landing):
    contents = [
        "id_venda,lote\n1,L1",
        'lote,id_venda,x\n" L,2",2,,beyond',
        "id_venda,filial\n3,Sul",
    ]
    for i, text in enumerate(contents):
        (landing / f"vendas_{i}.csv").write_text(text)
        BronzeTable(lake, VENDAS, LoadOptions(keep_undeclared=i == 1)).refresh()
    published_df = spark.table(lake.sql_name("bronze", VENDAS.table)).select(
        "id_venda", "undeclared"
    )
    assert dict(published_df.collect()) == {
        1: None,
        2: {"lote": " L,2"},
        3: {"filial": "Sul"},
    }
