"""Tests for compacting files that exceed the per-task sort row limit."""

import pyarrow.parquet as pq

from ourives.feeds import FEEDS, VENDAS
from ourives.ingest.bronze_table import BronzeTable
from ourives.maintenance.compaction import compact_bronze
from ourives.sources.bronze import Bronze
from ourives.storage import files
from tests.support import collect_sorted_rows, write_tables


def test_merges_small_sorted_runs_into_large_files(spark, lake, tmp_path, monkeypatch):
    runs_dir = tmp_path / "runs"
    monkeypatch.setattr("ourives.maintenance.compaction._RUN_ROWS", 250)
    monkeypatch.setattr(
        "ourives.maintenance.compaction.new_folder", lambda *_: str(runs_dir)
    )
    load_dates = [f"2024-01-{1 + n % 28:02d}" for n in range(2000)]
    sales = [
        (n, 1, None, " Chá", 1, "2.00", "a.csv", load_date)
        for n, load_date in enumerate(load_dates)
    ]
    source = Bronze.from_folder(
        spark, write_tables(tmp_path / "given", bronze_vendas=sales)
    )
    for feed in FEEDS:
        BronzeTable(lake, feed).append(source[feed].repartition(12), 0)
    (part,) = BronzeTable(lake, VENDAS).parts()

    compact_bronze(lake, file_bytes=files.data_size(spark, part)[1] // 2 + 1)

    assert collect_sorted_rows(BronzeTable(lake, VENDAS).read()) == collect_sorted_rows(
        source[VENDAS]
    )
    assert (
        max(pq.read_metadata(path).num_rows for path in runs_dir.glob("part-*")) < 400
    )
    compacted_files = (tmp_path / "lake").glob("**/rewritten/**/part-*")
    timestamps_per_file = [
        pq.ParquetFile(path).read()["updated"].to_pylist() for path in compacted_files
    ]
    earlier, later = sorted(filter(None, timestamps_per_file), key=min)
    assert max(earlier) <= min(later)
