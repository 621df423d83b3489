"""End-to-end tests from CSV files to the customer view, with hand-computed expected results.

All customers and records in the sample shop are fictional.
"""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from ourives import cli
from ourives.feeds import VENDAS
from ourives.functions.dates import utc_now
from ourives.ingest.bronze_table import read_bronze
from ourives.maintenance.inspection import inspect_lake
from ourives.plans import gold, jobs, medallion, profile, silver
from ourives.plans.clean import CleanData, StoredCleanData
from ourives.registry import JOBS, LAKE_JOBS
from ourives.reports.revenue import by_age_and_sex, rolling_buyers
from ourives.specification import duckdb_sql
from ourives.storage.lake import Lake
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    collect_sorted_rows,
    sample_dir,
)

CUSTOMERS_CSV_HEADER = (
    "id_cliente,nome,sexo,data_nascimento,cidade,estado,data_cadastro"
)
SALES_CSV_HEADER = "id_venda,id_cliente,data_venda,produto,quantidade,valor_total"
TICKETS_CSV_HEADER = (
    "id_interacao,id_cliente,canal,tipo_problema,tempo_resolucao,satisfacao_cliente"
)

INITIAL_LOAD_FILES = {
    "clientes_001.csv": f"""{CUSTOMERS_CSV_HEADER}
1," Ana ",F,1990-03-05,Recife,PE,2023-01-10
2," Bruno ",M,1985-12-31," Natal ",RN,2023-02-01
3,Carla,F,2000-02-29,Recife,PE,2023-03-15
4,Davi,M,,Belém,PA,2023-04-01
,Eva,F,1970-01-01,Manaus,AM,2023-05-01
5,"  ",,1999-07-07,,SP,2023-06-01
""",
    "vendas_001.csv": f"""{SALES_CSV_HEADER}
10,1,2024-01-07,Mouse,2,100.00
11,1,2024-01-31," Mouse ",1,50.50
12,2,2024-04-01,Teclado,1,200.50
13,3,2024-04-01,Mouse,1,25.00
13,3,2024-04-01,Mouse,1,30.00
14,4,2024-02-01,Monitor,1,900.00
15,2,2024-02-02,Cabo,0,10.00
16,2,2024-02-03,Mouse,1,-5.00
17,3,2024-02-04,,1,20.00
18,3,,Mouse,1,20.00
19,3,2024-03-01,Mouse,1,70.00
""",
    "suporte_001.csv": f"""{TICKETS_CSV_HEADER}
100,1,Chat,Entrega,135,4
101,1," Chat "," Entrega ",45,
102,2,Email,Pagamento,-61,9
103,2,,Pagamento,,
104,99,Chat,Cadastro,10,5
105,3,Chat,,10,5
""",
}
# Includes valid corrections (customer 1, sale 10), invalid ones that must be rejected (customer 2,
# sale 12), and one that removes a sale by referencing an unknown customer (sale 19).
CORRECTION_FILES = {
    "clientes_002.csv": f"""{CUSTOMERS_CSV_HEADER}
1,Ana Lima,F,1990-03-05,Olinda,PE,2023-01-10
2,,M,1985-12-31,Natal,RN,2023-02-01
""",
    "vendas_002.csv": f"""{SALES_CSV_HEADER}
10,1,2024-01-07,Mouse,3,150.00
12,2,2024-04-01,Teclado,0,200.50
19,99,2024-03-01,Mouse,1,70.00
""",
}

BEST, LEAST = Decimal("200.50"), Decimal("30.00")
EXPECTED_TABLES = {
    "silver.dim_clientes": [
        (1, "Ana Lima", "F", "05-03-1990", "10-01-2023"),
        (2, "Bruno", "M", "31-12-1985", "01-02-2023"),
        (3, "Carla", "F", "29-02-2000", "15-03-2023"),
        (5, "", None, "07-07-1999", "01-06-2023"),
    ],
    "silver.dim_geografia": [
        (1, "Belém", "PA"),
        (2, "Manaus", "AM"),
        (3, "Natal", "RN"),
        (4, "Olinda", "PE"),
        (5, "Recife", "PE"),
    ],
    "silver.dim_tipo_suporte": [(1, "Cadastro"), (2, "Entrega"), (3, "Pagamento")],
    "silver.dim_produto": [(1, "Cabo"), (2, "Monitor"), (3, "Mouse"), (4, "Teclado")],
    "silver.fat_vendas": [
        (10, 1, "07-01-2024", 3, "Mouse", 3, "R$ 150.00"),
        (11, 1, "31-01-2024", 3, "Mouse", 1, "R$ 50.50"),
        (12, 2, "01-04-2024", 4, "Teclado", 1, "R$ 200.50"),
        (13, 3, "01-04-2024", 3, "Mouse", 1, "R$ 30.00"),
    ],
    "silver.fat_suporte": [
        (100, 1, "Chat", 2, "Entrega", 135, 2, 15),
        (101, 1, "Chat", 2, "Entrega", 45, 0, 45),
        (102, 2, "Email", 3, "Pagamento", -61, -2, -1),
        (103, 2, None, 3, "Pagamento", None, None, None),
    ],
    "gold.dim_data": [
        (date(2024, 1, 7), 2024, 1, 1, "January", 1, "Sunday"),
        (date(2024, 1, 31), 2024, 1, 1, "January", 4, "Wednesday"),
        (date(2024, 4, 1), 2024, 4, 2, "April", 2, "Monday"),
    ],
    "gold.dim_produto": [(1, "Mouse"), (2, "Teclado")],
    "gold.dim_tipo_suporte": [(1, "Entrega"), (2, "Pagamento")],
    "gold.gold_vendas_produto": [
        (2024, 1, "Mouse", 2, 4, BEST, 100.25),
        (2024, 4, "Mouse", 1, 1, LEAST, 30.0),
        (2024, 4, "Teclado", 1, 1, BEST, 200.5),
    ],
    "gold.gold_ranking_clientes": [
        (1, "Ana Lima", "PE", 2, BEST, 100.25, 1),
        (2, "Bruno", "RN", 1, BEST, 200.5, 1),
        (3, "Carla", "PE", 1, LEAST, 30.0, 3),
    ],
    "gold.gold_suporte_tipo": [
        ("Entrega", "Chat", 2, 90.0, 4.0),
        ("Pagamento", None, 1, None, None),
        ("Pagamento", "Email", 1, -61.0, 9.0),
    ],
}
EXPECTED_PROFILE_METRICS = [
    (1, 2, BEST, 100.25, 2, 90.0, 4.0),
    (2, 1, BEST, 200.5, 2, -61.0, 9.0),
    (3, 1, LEAST, 30.0, 0, 0, 0),
    (5, 0, 0, 0, 0, 0, 0),
]
ALL, SPRING = 2 * BEST + LEAST, BEST + LEAST
# Load timestamps are excluded.
EXPECTED_REPORTS = {
    "orphan_customer_ids": [(4, "rejected", 1, 0, 900), (99, "absent", 1, 1, 70)],
    "row_fate_by_source_file": [
        ("bronze_clientes", "clientes_001.csv", 6, 2, 1, 0, 3),
        ("bronze_clientes", "clientes_002.csv", 2, 1, 0, 0, 1),
        ("bronze_suporte", "suporte_001.csv", 6, 0, 0, 2, 4),
        ("bronze_vendas", "vendas_001.csv", 11, 3, 3, 2, 3),
        ("bronze_vendas", "vendas_002.csv", 3, 1, 0, 1, 1),
    ],
    "tied_version_conflicts": [("bronze_vendas", 13, 2, 2, "valor_total")],
    "ticket_range_audit": [
        (None, 1, 1, 0, 1, 0, None, None),
        ("Chat", 2, 0, 0, 1, 0, 90.0, 4.0),
        ("Email", 1, 0, 1, 0, 1, None, None),
    ],
    "surrogate_key_crosswalk": [
        ("produto", "Cabo", 1, None),
        ("produto", "Monitor", 2, None),
        ("produto", "Mouse", 3, 1),
        ("produto", "Teclado", 4, 2),
        ("tipo_problema", "Cadastro", 1, None),
        ("tipo_problema", "Entrega", 2, 1),
        ("tipo_problema", "Pagamento", 3, 2),
    ],
    "star_revenue_rollup": [
        ("ano", 2024, None, None, 4, 6, ALL, 3),
        ("estado", 2024, 1, "PE", 2, 4, BEST, 1),
        ("estado", 2024, 2, "PE", 1, 1, LEAST, 1),
        ("estado", 2024, 2, "RN", 1, 1, BEST, 1),
        ("total", None, None, None, 4, 6, ALL, 3),
        ("trimestre", 2024, 1, None, 2, 4, BEST, 1),
        ("trimestre", 2024, 2, None, 2, 2, SPRING, 2),
    ],
    "revenue_by_geography": [
        (None, None, None, 1, 0, 0, 0),
        (1, "Belém", "PA", 0, 0, 0, 0),
        (2, "Manaus", "AM", 0, 0, 0, 0),
        (3, "Natal", "RN", 1, 1, BEST, 2),
        (4, "Olinda", "PE", 1, 2, BEST, 2),
        (5, "Recife", "PE", 1, 1, LEAST, 0),
    ],
    "top_products_by_state": [
        (2024, "PE", "Mouse", 3, BEST + LEAST, 1, 1.0),
        (2024, "RN", "Teclado", 1, BEST, 1, 1.0),
    ],
    "product_monthly_growth": [
        ("Mouse", 2024, 1, BEST, 0, 0, None, None, BEST),
        ("Mouse", 2024, 4, LEAST, 0, 0, None, None, BEST + LEAST),
        ("Teclado", 2024, 4, BEST, 0, 0, None, None, BEST),
    ],
    "customer_abc_classes": [
        (1, BEST, BEST, "A"),
        (2, BEST, 2 * BEST, "A"),
        (3, LEAST, ALL, "B"),
    ],
    "repurchase_intervals": [(1, 2, date(2024, 1, 7), date(2024, 1, 31), 24.0, 24)],
    "resolution_time_percentiles": [("Entrega", "Chat", 2, 45, 135, 135, 135)],
}


class FailingFactWriteLake(Lake):
    def replace_table(self, layer, name, df):
        if name == "fat_vendas":
            raise OSError("no space left")
        return super().replace_table(layer, name, df)


def get_profile_metrics(profiles_df):
    return [(row[0], *row[7:]) for row in collect_sorted_rows(profiles_df)]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Build a lake from one run that fails in silver and a rerun that also ingests corrections."""
    root = tmp_path_factory.mktemp("shop") / "loja d'Ana"
    lake = Lake(spark, str(root), "shop")
    lake.set_up()

    def write_landing_files(files):
        for name, text in files.items():
            (root / "landing" / "files" / name).write_text(text, encoding="utf-8")

    write_landing_files(INITIAL_LOAD_FILES)
    with pytest.raises(medallion.LayerBuildError, match="silver"):
        medallion.run_in_lake(FailingFactWriteLake(spark, str(root), "failed_shop"))
    write_landing_files(CORRECTION_FILES)
    medallion.run(spark, str(root), "shop")
    return lake


@pytest.mark.parametrize("table", EXPECTED_TABLES)
def test_published_table_matches_expected_rows(spark, shop, table):
    assert (
        collect_sorted_rows(spark.table(f"shop_{table}").drop("updated"))
        == EXPECTED_TABLES[table]
    )


@pytest.mark.parametrize("name", ["dim_clientes", "fat_vendas", "fat_suporte"])
def test_display_table_sets_updated_to_rebuild_time(spark, shop, lake, name):
    ((updated_at,),) = collect_sorted_rows(
        shop.table("silver", name).select("updated").distinct()
    )
    assert (
        max(collect_sorted_rows(read_bronze(shop)[VENDAS].select("updated")))
        < (updated_at,)
        < (utc_now(),)
    )

    started_at = utc_now()
    JOBS[f"silver_{name}"](spark, sample_dir("sf0.001"), lake)
    ((updated_at,),) = collect_sorted_rows(
        lake.table("silver", name).select("updated").distinct()
    )
    assert started_at < updated_at < utc_now()


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (jobs.gold_vendas_produto, ["ano", "mes", "produto"]),
        (jobs.gold_suporte_tipo, ["tipo_problema", "canal"]),
        (jobs.gold_ranking_clientes, ["ranking_receita", "id_cliente"]),
    ],
)
def test_mart_is_sorted_ascending(spread_spark, job, order):
    mart_df = job(spread_spark, sample_dir("sf0.001"))
    sort_keys = [tuple(row[name] for name in order) for row in mart_df.collect()]
    assert len(sort_keys) > 10
    assert sort_keys == collect_sorted_rows(mart_df.select(*order))


def test_inspection_and_previews_do_not_modify_lake(spark, shop):
    def get_file_mtimes():
        root_dir = Path(shop.root.removeprefix("file:"))
        return {path: path.stat().st_mtime_ns for path in root_dir.rglob("*")}

    mtimes_before = get_file_mtimes()
    reader_lake = Lake(spark, shop.root, "visitor")
    report = inspect_lake(spark, shop.root, "inspector").collect()
    assert jobs.bronze_lineage_sample(spark, reader_lake).count() == 5
    assert (
        get_profile_metrics(jobs.cliente_360_sample(spark, reader_lake))
        == EXPECTED_PROFILE_METRICS
    )
    assert get_file_mtimes() == mtimes_before

    row_counts = {(row.camada, row.tabela, row.total) for row in report}
    assert row_counts == {
        *collect_sorted_rows(shop.table("gold", "row_counts")),
        ("gold", profile.VIEW, 4),
    }
    sales = [
        json.loads(row.row_json) for row in report if row.tabela == "bronze_vendas"
    ]
    assert [list(sale) for sale in sales] == [list(VENDAS.bronze_columns)] * 5
    load_times = collect_sorted_rows(read_bronze(shop)[VENDAS].select("updated"))
    assert (datetime.fromisoformat(sales[0]["updated"]),) in load_times


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_lake_report_matches_expected_rows(spark, shop, name):
    assert (
        collect_sorted_rows(LAKE_JOBS[name](spark, shop).drop("updated", "first_seen"))
        == EXPECTED_REPORTS[name]
    )


def test_quarantined_sales_report_first_rejection_reason(spark, shop):
    rejected_df = LAKE_JOBS["rejected_sales_quarantine"](spark, shop)
    assert collect_sorted_rows(
        rejected_df.select("id_venda", "valor_total", "reason")
    ) == [
        (10, 100, "superseded"),
        (12, BEST, "bad_quantity"),
        (13, 25, "superseded"),
        (14, 900, "unknown_customer"),
        (15, 10, "bad_quantity"),
        (16, -5, "bad_amount"),
        (17, 20, "null_product"),
        (18, 20, "null_date"),
        (19, 70, "superseded"),
        (19, 70, "unknown_customer"),
    ]


def test_pipeline_reports_row_counts_and_no_orphans(shop):
    counts = {
        row[:2]: row[2] for row in collect_sorted_rows(shop.table("gold", "row_counts"))
    }
    assert len(counts) == 18
    assert [total for (layer, _), total in counts.items() if layer == "bronze"] == [
        8,
        6,
        14,
    ]
    assert [counts["silver", name] for name in silver.TABLES] == [4, 5, 3, 4, 4, 4]
    assert [counts["gold", name] for name in gold.TABLES] == [4, 3, 2, 2, 4, 4, 3, 3, 3]
    assert [
        count for _, count in collect_sorted_rows(shop.table("silver", "orphan_counts"))
    ] == [0] * 4


def test_view_fills_missing_metrics_with_zero(spark, shop):
    assert (
        get_profile_metrics(spark.table("shop_gold.vw_cliente_360"))
        == EXPECTED_PROFILE_METRICS
    )


def test_view_reflects_rebuilt_table_without_republishing(spark, shop, lake):
    for name in ("silver_clientes", "silver_vendas", "silver_suporte"):
        lake.replace_table("silver", name, shop.table("silver", name))
    profile.publish_view(lake)
    filtered_sales_df = lake.table("silver", "silver_vendas").where("id_cliente = 3")
    lake.replace_table("silver", "silver_vendas", filtered_sales_df)
    view_df = spark.table(lake.sql_name("gold", profile.VIEW))
    assert collect_sorted_rows(view_df.select("id_cliente", "qtd_vendas")) == [
        (1, 0),
        (2, 0),
        (3, 1),
        (5, 0),
    ]


@pytest.mark.parametrize("report", [by_age_and_sex, rolling_buyers])
def test_reports_match_on_stored_and_derived_clean_data(shop, report):
    bronze = read_bronze(shop)
    assert collect_sorted_rows(
        report(StoredCleanData(shop, bronze))
    ) == collect_sorted_rows(report(CleanData(bronze)))


def test_cli_skips_ingested_files_and_streams_from_bronze(shop, capsys):
    lake_args = ["--root", shop.root, "--prefix", shop.prefix]
    cli.main(["ingest", *lake_args])
    assert "|bronze_vendas|0|14|" in capsys.readouterr().out.replace(" ", "")
    cli.main(["follow", "vendas_produto", *lake_args])
    assert "|2024|1|Mouse|2|4|200.50|100.25|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_cli_reconciles_stored_tables(spark, shop, tmp_path):
    output_path = str(tmp_path / "stages")
    cli.main(
        [
            "report",
            "revenue_reconciliation",
            "--root",
            shop.root,
            "--output",
            output_path,
        ]
    )
    stages = {
        stage: tuple(totals)
        for stage, *totals in collect_sorted_rows(spark.read.parquet(output_path))
    }
    assert [stages.pop(stage)[0] for stage in ("bronze", "valid", "latest")] == [
        14,
        10,
        7,
    ]
    assert list(stages.values()) == [(4, 2 * BEST + LEAST)] * 6


def test_cli_lists_and_runs_jobs(spark, tmp_path, capsys):
    cli.main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    output_path = str(tmp_path / "counts")
    cli.main(
        [
            "job",
            "bronze_row_counts",
            "--data",
            sample_dir("sf0.001"),
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() == 3


def test_previews_return_rows_from_source_tables(spark):
    data_dir = sample_dir("sf0.001")
    sample_rows = collect_sorted_rows(jobs.bronze_lineage_sample(spark, data_dir))
    with connect_duckdb(data_dir) as connection:
        columns = "id_cliente, nome, arquivo_origem, updated"
        source_rows = connection.sql(
            f"SELECT {columns} FROM bronze_clientes"
        ).fetchall()
    assert len(sample_rows) == 5
    assert set(sample_rows) <= set(source_rows)

    profiles_df = spark.createDataFrame(
        jobs.cliente_360_sample(spark, data_dir).toArrow()
    )
    customer_ids = tuple(row.id_cliente for row in profiles_df.collect())
    assert len(customer_ids) == 10
    query = (
        f"FROM ({duckdb_sql('gold_cliente_360')}) WHERE id_cliente IN {customer_ids}"
    )
    assert_matches_sql(profiles_df, data_dir, query)
