"""Tests that token IDs match the library's full-text encoding and round-trip through Parquet."""

import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from ourives.llm import jobs
from ourives.llm.token_store import StorageLayout, TokenStore
from ourives.llm.tokens import Encoder, default_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    load_sample_texts,
)
from tests.support import collect_sorted_rows, sample_dir

FRAGMENTS = [*" \n\t\r.,'sa1é😀  　\u0085\x00", "'ll", "  ", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def forgetful_encoder():
    return Encoder(
        Path(default_tokenizer_path()).read_text(encoding="utf-8"), 0, memory=60
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join), min_size=1)
)
def test_splitting_at_word_boundaries_preserves_token_ids(
    whole, forgetful_encoder, texts
):
    encoded = forgetful_encoder.encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == [whole(text) for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    (ids,) = Encoder(Path(path).read_text(encoding="utf-8"), 7).encode(
        pa.array(["A  b, CD."])
    )
    expected = (
        Tokenizer.from_file(path).encode("A  b, CD.", add_special_tokens=False).ids
    )
    assert ids.tolist() == [*expected, 7]


def test_job_reads_back_all_documents_in_order(spark, whole):
    texts = sorted(load_sample_texts(sample_dir("sf0.001")).items())
    token_arrays = [np.array(whole(text), "<u4") for _, text in texts]
    starts = accumulate(map(len, token_arrays), initial=0)
    assert collect_sorted_rows(jobs.token_files(spark, sample_dir("sf0.001"))) == [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), start, ids in zip(texts, starts, token_arrays)
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_round_trip(spread_spark, tmp_path, whole, rows):
    store = TokenStore(spread_spark, str(tmp_path))
    store.write(make_corpus(spread_spark, rows), default_tokenizer_path())
    stored = collect_sorted_rows(store.read().select("start", "doc_id", "ids"))
    assert Counter((doc_id, *ids) for _, doc_id, ids in stored) == Counter(
        (doc_id, *whole(text)) for doc_id, text in rows
    )
    assert [row[0] for row in stored] == [
        *accumulate((len(r[2]) for r in stored), initial=0)
    ][:-1]
    assert [row[1] for row in stored[1:]] == sorted(row[1] for row in stored[1:])
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(make_corpus(spread_spark, rows), default_tokenizer_path())


@pytest.mark.parametrize(
    ("encoding", "written"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_match_storage_layout_and_support_range_reads(
    spread_spark, tmp_path, encoding, written
):
    store = TokenStore(spread_spark, str(tmp_path))
    docs_df = make_corpus(
        spread_spark, [(n, generate_text(300, n)) for n in range(600)]
    )
    store.write(
        docs_df,
        default_tokenizer_path(),
        layout=StorageLayout(encoding, 50_000, 8000, 8),
    )

    footers = [pq.read_metadata(path) for path in tmp_path.glob("tokens/*.parquet")]
    assert len(footers) == 3 and all(footer.num_row_groups > 1 for footer in footers)
    ids_column = footers[0].row_group(0).column(4)
    assert written in ids_column.encodings and ids_column.has_offset_index
    assert footers[0].row_group(0).column(0).has_column_index

    all_rows = collect_sorted_rows(store.read())
    total_tokens = all_rows[-1][1] + all_rows[-1][2]
    for start, end in [
        (0, 1),
        (all_rows[7][1], all_rows[9][1]),
        (5000, total_tokens - 5000),
    ]:
        expected = [row for row in all_rows if row[1] < end and row[1] + row[2] > start]
        assert collect_sorted_rows(store.read_range(start, end)) == expected
    assert store.read_range(total_tokens, total_tokens + 9).isEmpty()
