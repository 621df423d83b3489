"""Tests for detecting verbatim and edited benchmark items without flagging clean documents."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ourives.llm import decontamination, jobs
from ourives.llm.alignment import GAP, MATCH, MISMATCH, align
from ourives.llm.decontamination import find_leaks, leak_report, drop_contaminated
from ourives.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    load_sample_texts,
)
from tests.support import make_dataframe, collect_sorted_rows, sample_dir

WORDS = st.lists(st.integers(0, 3), max_size=14)


def reference_score(left, right):
    scores = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        diagonal = scores[i, j] + (MATCH if left[i] == right[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    return scores.max()


def make_benchmark(spark, items):
    return make_dataframe(spark, items, item_id="bigint", text="string").selectExpr(
        "*", "1 AS words"
    )


@settings(max_examples=300, deadline=None, database=None)
@given(WORDS, WORDS)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item, int), np.array(passage, int))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


def test_detects_edited_copies_of_frequent_item(spread_spark):
    item = generate_text(40, 100).split()
    variants = {
        "verbatim": item,
        "shouted": [f"“{word.upper()}”!" for word in item],
        "reworded": ["other" if i % 6 == 3 else word for i, word in enumerate(item)],
        "shortened": [word for i, word in enumerate(item) if i % 7 != 3],
        "padded": [
            f"{word} indeed" if i % 6 == 2 else word for i, word in enumerate(item)
        ],
        "quoted": item[10:16],
        "reversed": item[::-1],
    }
    texts = [
        f"{generate_text(300, 7)} {' '.join(variant)} {generate_text(300, 8)}"
        for variant in variants.values()
    ]
    texts += [
        f"{generate_text(9, n)} {' '.join(item) * (n % 3 == 0)}" for n in range(10, 100)
    ]
    docs = make_corpus(spread_spark, enumerate(texts))
    items = make_benchmark(
        spread_spark,
        [(4, " ".join(item)), (3, " ".join(item)), (9, generate_text(30, 101))],
    )
    report = collect_sorted_rows(leak_report(docs, find_leaks(docs, items)))

    assert report[0][1:] == report[1][1:] == (True, 1.0, 1, 3, 300, 340)
    assert all(row[1] and 0.6 < row[2] < 1 for row in report[2:5])
    assert report[5][1:] == report[6][1:] == (False, 0.0, 0, None, None, None)
    assert [row[1] for row in report[7:]] == [n % 3 == 0 for n in range(10, 100)]


def test_salting_skewed_item_and_passage_finds_all_leaks(spread_spark):
    item = generate_text(20, 100)
    texts = [(item, f"page{n} {item}", f"page{n} is clean")[n % 3] for n in range(9000)]
    leaks = find_leaks(
        make_corpus(spread_spark, enumerate(texts)),
        make_benchmark(spread_spark, [(1, item)]),
    )
    expected = [(n, 1.0, n % 3) for n in range(9000) if n % 3 < 2]
    assert collect_sorted_rows(leaks.select("doc_id", "score", "start")) == expected


def test_long_item_does_not_widen_passages_of_other_items(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    short_item, long_item, filler = (
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in [("s", 16), ("l", 1500), ("f", 5000)]
    )
    texts = [
        f"{filler} {short_item} {filler}",
        f"{short_item} {filler} {short_item} {long_item} {filler}",
    ]
    leaks = find_leaks(
        make_corpus(spark, enumerate(texts)),
        make_benchmark(spark, [(1, short_item), (2, long_item)]),
    )
    expected = [(0, 1, 1.0, 5000, 5016), (1, 1, 1.0, 0, 16), (1, 1, 1.0, 5016, 5032)]
    assert collect_sorted_rows(leaks.drop("digest")) == [
        *expected,
        (1, 2, 1.0, 5032, 6532),
    ]
    (passages,) = (df for df in materialized_dfs if "hits" in df.columns)
    assert (
        sum(len(row.words) for row in passages.where("doc_id = 0").collect()) <= 5 * 16
    )


def test_edge_case_rows_are_flagged_by_text_not_id(spark):
    item = generate_text(25, 100)
    contaminated_rows = [
        (None, item),
        (6, item),
        (6, item),
        (8, f"{generate_text(50_000, 9)} {item}"),
    ]
    docs = make_corpus(spark, [*EDGE_CASE_ROWS, *contaminated_rows])
    leaks = find_leaks(
        docs, make_benchmark(spark, [(None, item), (1, None), (2, ""), (3, "one")])
    )
    assert collect_sorted_rows(drop_contaminated(docs, leaks)) == collect_sorted_rows(
        make_corpus(spark, EDGE_CASE_ROWS)
    )
    report = leak_report(docs, leaks).where("contaminated")
    actual = collect_sorted_rows(report.select("doc_id", "start_word", "n_items"))
    assert actual == [(None, 0, 1), (6, 0, 1), (6, 0, 1), (8, 50_000, 1)]


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, generate_text(20, 1))]), ([(1, generate_text(20, 1))], [])],
)
def test_empty_corpus_or_benchmark_has_no_leaks(spark, rows, items):
    assert find_leaks(make_corpus(spark, rows), make_benchmark(spark, items)).isEmpty()


def test_job_finds_all_verbatim_copies_in_sample_data(spark):
    data_dir = sample_dir("sf0.01")
    items = [
        row.text for row in jobs.read_table(spark, data_dir, "benchmark").collect()
    ]
    verbatim_ids = {
        doc_id
        for doc_id, text in load_sample_texts(data_dir).items()
        if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id for row in jobs.benchmark_leaks(spark, data_dir).collect() if row[1]
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 2 * len(verbatim_ids)
    )
