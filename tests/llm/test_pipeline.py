"""Tests for each corpus pipeline stage. The toxic text and email address are synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ourives.storage.scratch import materialize
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import make_arrow_table, collect_sorted_rows

BENCHMARK_ITEM = generate_text(30, 50)
CLEAN = [(doc_id, generate_text(80, doc_id)) for doc_id in range(100, 200)]
TOXIC = [
    (doc_id, f"{generate_text(40, doc_id)} stupid idiot") for doc_id in range(200, 230)
]
DUPLICATES = [(300, CLEAN[0][1]), (301, f"{CLEAN[0][1]} again")]
LEAK = (302, f"{generate_text(60, 51)} {BENCHMARK_ITEM}")
PRIVATE = (303, "write to kim@example.org today")
DOCUMENTS = [*CLEAN, *TOXIC, *DUPLICATES, LEAK, PRIVATE]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _ in CLEAN[::2] + TOXIC[::2]]
    tables = {
        "documents": make_arrow_table(
            {"doc_id": "bigint", "text": "string"}, DOCUMENTS
        ),
        "labels": make_arrow_table({"doc_id": "bigint", "toxic": "int"}, labels),
        "benchmark": make_arrow_table(
            {"item_id": "bigint", "text": "string"}, [(0, BENCHMARK_ITEM)]
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_takes_effect_and_preserves_edge_case_rows(spark, data_dir):
    docs_df = input_df = make_corpus(spark, [*DOCUMENTS, *EDGE_CASE_ROWS])
    row_counts = [docs_df.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        row_counts.append(docs_df.count())
    num_duplicate_ids = 2
    dropped_counts = [
        before - after for before, after in zip(row_counts, row_counts[1:])
    ]
    assert dropped_counts == [len(TOXIC), len(DUPLICATES) + num_duplicate_ids, 1, 0]
    assert docs_df.where("doc_id = 303").first().text == "write to [EMAIL] today"
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
    assert collect_sorted_rows(
        packed_df.where("piece = 0")[["doc_id"]]
    ) == collect_sorted_rows(docs_df[["doc_id"]])


def test_pipeline_packs_clean_documents(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert collect_sorted_rows(packed_df[["doc_id"]]) == [
        (doc_id,) for doc_id, _ in [*CLEAN, PRIVATE]
    ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_produces_empty_output(spark, data_dir, stage):
    assert stage(spark, make_corpus(spark, []), data_dir).isEmpty()
