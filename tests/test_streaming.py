"""Test exactly-once processing, including when a batch is written but not checkpointed."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from ourives.feeds import CLIENTES
from ourives.operators.frames import union_all
from ourives.sources.bronze import Bronze, table_location
from ourives.specification import duckdb_sql
from ourives.storage.lake import Lake
from ourives.streaming.backfill import backfill
from ourives.streaming.customers import LatestCustomers
from ourives.streaming.tables import STREAMING_TABLES, publish
from tests.awkward import write_awkward_tables
from tests.support import assert_matches_sql, collect_sorted_rows

STATEMENTS = {
    "latest_clientes": "stream_latest_clientes",
    "clean_vendas": "silver_vendas",
    "distinct_vendas": "stream_distinct_vendas",
    "cliente_360": "gold_cliente_360",
    "load_monitor": "stream_load_monitor",
    "vendas_integrity": "stream_vendas_integrity",
    "vendas_produto": "gold_vendas_produto",
    "suporte_tipo": "gold_suporte_tipo",
    "released_vendas": "held_sales_release",
    "gold_marts": "stream_gold_marts",
}


class LostCheckpointCommitTable:
    """Reopens a table for each run, then deletes the latest checkpoint commit to force a replay."""

    def __init__(self, open_table, folder):
        self._open = open_table
        self._finished = folder / "progress" / "commits"
        self.feeds = open_table().feeds

    def catch_up(self, streams):
        self._open().catch_up(streams)
        latest_batch_id = max(int(path.name) for path in self._finished.glob("[0-9]*"))
        (self._finished / str(latest_batch_id)).unlink()
        (self._finished / f".{latest_batch_id}.crc").unlink(missing_ok=True)

    def read(self):
        return self._open().read()


@pytest.fixture(scope="module")
def replays(spark, tmp_path_factory):
    data_dir = write_awkward_tables(tmp_path_factory.mktemp("input"), seed=6)
    bronze = Bronze.from_folder(spark, data_dir)

    def replay_and_verify(name, table_dir):
        open_table = partial(STREAMING_TABLES[name], spark, str(table_dir), bronze)
        table = LostCheckpointCommitTable(open_table, table_dir)
        in_load_order = name == "released_vendas"
        result_df = backfill(
            spark, table, data_dir, instalments=2, in_load_order=in_load_order
        )
        assert_matches_sql(result_df, data_dir, duckdb_sql(STATEMENTS[name]))

        published_df = union_all(
            publish(Lake.temporary(spark), open_table().queries()).values()
        )
        assert collect_sorted_rows(published_df) == collect_sorted_rows(
            result_df.select(*published_df.columns)
        )

    with ThreadPoolExecutor() as pool:
        return {
            name: pool.submit(replay_and_verify, name, tmp_path_factory.mktemp(name))
            for name in STREAMING_TABLES
        }


@pytest.mark.parametrize("name", STREAMING_TABLES)
def test_batch_replay_is_idempotent(replays, name):
    replays[name].result()


def test_backfill_streams_multi_file_export_in_place(spark, tmp_path):
    data_dir = write_awkward_tables(tmp_path / "input")
    export_dir = str(tmp_path / "an export")
    customers_df = Bronze.from_folder(spark, data_dir)[CLIENTES]
    customers_df.repartition(5).write.parquet(table_location(export_dir, CLIENTES))

    result_df = backfill(
        spark,
        LatestCustomers(spark, str(tmp_path / "table")),
        export_dir,
        instalments=2,
    )
    assert_matches_sql(result_df, data_dir, duckdb_sql("stream_latest_clientes"))
    source_logs = sorted(tmp_path.glob("table/progress/sources/0/[0-9]*"))
    assert [log_file.read_text().count("an%20export") for log_file in source_logs] == [
        2,
        3,
    ]
