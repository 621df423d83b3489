"""Tests for the filtered containment join against brute force, and for licence detection."""

import re
import textwrap

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ourives.llm import jobs
from ourives.llm.containment import TemplateIndex
from ourives.llm.license_templates import PHRASES, TEMPLATES
from ourives.llm.licenses import find_licenses, license_report
from ourives.llm.ragged import RaggedArray
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    load_sample_texts,
)
from tests.support import collect_sorted_rows, sample_dir

SETS = st.sets(st.integers(0, 11)).map(sorted)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(SETS.filter(len), min_size=1), st.lists(SETS), st.integers(1, 10))
def test_containment_join_matches_brute_force(templates, blocks, threshold_tenths):
    index = TemplateIndex(list(map(np.array, templates)), 12, threshold_tenths / 10)
    ragged_blocks = RaggedArray.of_lengths(
        np.array(sum(blocks, []), int), list(map(len, blocks))
    )
    assert list(zip(*index.join(ragged_blocks))) == [
        (block_id, template_id, len({*block} & {*template}) / len(template))
        for block_id, block in enumerate(blocks)
        for template_id, template in enumerate(templates)
        if 10 * len({*block} & {*template}) >= threshold_tenths * len(template)
    ]


def test_detects_every_template_at_every_offset(spark):
    cases = [
        (label, text, offset)
        for label, text in TEMPLATES
        for offset in range(0, 140, 7)
    ]
    texts = [
        f"{generate_text(offset, 1)} {text} {generate_text(90, 2)}"
        for _, text, offset in cases
    ]
    report = license_report(find_licenses(make_corpus(spark, enumerate(texts))))
    for doc_id, labels, score in collect_sorted_rows(
        report.select("doc_id", "labels", "score")
    ):
        assert cases[doc_id][0] in labels.split(",") and score == 1


def test_tolerates_wrapping_and_edits_without_false_matches_across_lines(spark):
    mit_text = max((text for label, text in TEMPLATES if label == "mit"), key=len)
    texts = [
        textwrap.fill(mit_text.replace("merge", "blend").upper(), 40),
        "ALL RIGHTS\r\nreserved",
        "Released mit Freude.\nLicensed under the Apache License, Version 2.0.",
        " ".join(mit_text.split()[::2]),
    ]
    report = license_report(find_licenses(make_corpus(spark, enumerate(texts))))
    _, labels, scores = zip(
        *collect_sorted_rows(report.select("doc_id", "labels", "score"))
    )
    assert labels == ("mit", "all-rights-reserved", "apache", "")
    assert 0.9 <= scores[0] < 1 and scores[3] == 0


@pytest.mark.parametrize("rows", [[*EDGE_CASE_ROWS, (8, "mit"), (9, "license")], []])
def test_finds_no_licenses_in_edge_case_rows(spark, rows):
    report = license_report(
        find_licenses(make_corpus(spark, rows).orderBy("doc_id").coalesce(1))
    )
    assert collect_sorted_rows(report.drop("doc_id", "n_words")) == [
        (0, None, None, "", "", 0.0)
    ] * len(rows)


def test_job_reports_phrase_offsets_on_sample_data(spark):
    expected = []
    for doc_id, text in sorted(load_sample_texts(sample_dir("sf0.01")).items()):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        matches = [
            (start, label)
            for label, phrase in PHRASES
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        offset_bounds = [agg(matches)[0] if matches else None for agg in (min, max)]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append((doc_id, len(words), len(matches), *offset_bounds, labels))
    report = jobs.license_scan(spark, sample_dir("sf0.01"))
    assert collect_sorted_rows(report.drop("labels", "score")) == expected
