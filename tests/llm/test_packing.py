"""Tests that sequence packing keeps each token once, respects capacity and is near-optimal."""

import math
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ourives.llm import jobs
from ourives.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from ourives.llm.packing_plan import plan_sequences
from ourives.llm.tokens import default_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, make_corpus
from tests.support import make_dataframe, collect_sorted_rows, sample_dir


def count_sequences(plan):
    return sum(batch.sequences for batch in plan)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5) | st.integers(1, 10**12)),
    st.sampled_from([0.05, 1 / 3, 0.6]),
    st.integers(1, 30),
)
def test_plan_assigns_each_chunk_once_within_capacity(
    histogram, small_fraction, num_groups
):
    assigned_counts = Counter()
    for batch in plan_sequences(histogram, 60, small_fraction, num_groups):
        assert (
            0
            < sum(length * count for length, count in batch.contents)
            == 60 - batch.free
            <= 60
        )
        for length, count in batch.contents:
            assigned_counts[length] += count * batch.sequences
    assert assigned_counts == histogram


def test_configuration_packing_finds_optimum_missed_by_best_fit():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert count_sequences(plan_sequences(histogram, 100, 0.2, 10)) == 900
    assert count_sequences(plan_sequences(histogram, 100, 1, 10)) == 1100


def test_sample_packing_is_contiguous_and_near_lower_bound(spark):
    layout_df = jobs.packed_sequences(spark, sample_dir("sf0.01"))
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        layout_df.select("sequence_id", "offset", "length")
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    sizes = [sum(lengths) for lengths in sequences.values()]
    assert max(sizes) <= 2048
    assert list(sequences) == list(range(len(sizes)))
    assert len(sizes) <= math.ceil(1.005 * sum(sizes) / 2048)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_sequences_preserve_chunks_of_edge_case_rows(spread_spark, rows):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, *ids[max(end - 64, 0) : end]) for end in range(len(ids), 0, -64)
        )

    chunks_df = chunk_documents(
        make_corpus(spread_spark, rows), default_tokenizer_path(), capacity=64
    )
    packed_df = pack_chunks(chunks_df, capacity=64)
    actual = Counter()
    for _, token_bytes, doc_ids, offsets in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(token_bytes, "<i4")
        assert len(ids) <= 64
        chunks = np.split(ids, offsets[1:])
        actual.update(
            (doc_id, *chunk.tolist()) for doc_id, chunk in zip(doc_ids, chunks)
        )
    assert actual == expected

    longest_doc_chunks = collect_sorted_rows(
        packed_df.where(f"doc_id = {2**62}").select("piece", "start", "length")
    )
    starts = accumulate((length for _, _, length in longest_doc_chunks), initial=0)
    assert [row[:2] for row in longest_doc_chunks] == list(enumerate(starts))[:-1]


def test_rejects_chunk_exceeding_capacity(spark):
    chunks_df = make_dataframe(
        spark, [(1, 0, 65)], doc_id="bigint", piece="int", length="bigint"
    )
    with pytest.raises(ValueError, match="between 1 and 64"):
        pack_chunks(chunks_df, capacity=64)
