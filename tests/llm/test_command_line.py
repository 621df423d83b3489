"""Every job runs from the command line, even on tables that hold nothing but nulls."""

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq

from ourives.llm import jobs
from ourives.llm.__main__ import JOBS, main
from ourives.session import concurrently

COLUMNS = {
    "documents": ("doc_id", "text", pa.string()),
    "benchmark": ("item_id", "text", pa.string()),
    "labels": ("doc_id", "toxic", pa.int32()),
    "embeddings": ("vec_id", "embedding", pa.list_(pa.float32())),
}


def test_every_job_answers_for_each_null_text(spark, tmp_path):
    for table, (key, column, kind) in COLUMNS.items():
        rows = pa.table({key: [0, 1, None], column: pa.nulls(3, kind)})
        pq.write_table(rows, tmp_path / f"{table}.parquet")

    def rows_written(name):
        main([name, "--data", str(tmp_path), "--output", str(tmp_path / name)])
        return spark.read.parquet(str(tmp_path / name)).count()

    counts = concurrently(spark, [partial(rows_written, job.__name__) for job in JOBS])
    assert counts == [0 if job is jobs.nearest_neighbours else 3 for job in JOBS]
