"""Tests for secret scanning. All credentials here are randomly generated or fake."""

import hashlib
import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ourives.llm import credentials, jobs, shapes
from ourives.llm.automata import infer_automaton
from ourives.llm.ragged import RaggedArray
from ourives.llm.spans import apply_rules, span_report
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    load_sample_texts,
)
from tests.support import collect_sorted_rows, sample_dir

ASSIGNMENT = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
FRAGMENTS = [
    *"=: \"'é\nzA",
    "Token",
    "api_KEY",
    "toKen",
    "AKIA",
    "ABCD1234",
    "0123456789ab",
]


def reference_matches(text):
    return [
        *(
            ("assign", *m.span())
            for m in re.finditer(ASSIGNMENT, text, re.I | re.A)
            if m[2][5:]
        ),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if m[0][19:]
        ),
        *(("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if m[0][23:]),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    texts = [
        f'{generate_text(40, n)} secret = "{shapes.sample_from_template("acme-{upper:18}", rng)}"'
        for n in range(60)
    ]
    docs = make_corpus(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    examples = credentials.generate_format_examples(spark).union(
        credentials.extract_assignment_examples(docs)
    )
    return credentials.learn_formats(examples, docs)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_rules_match_reference_regexes(text):
    (spans,) = apply_rules(credentials.RULES, pa.array([text]))
    assert [span[:3] for span in spans] == reference_matches(text)


def test_state_merging_recovers_prefix_and_loop():
    rng = Random(0)
    examples = [b"k-" + b"7" * (1 + int(rng.expovariate(0.3))) for _ in range(2000)]
    automaton = infer_automaton(examples)
    assert len(automaton.cost) == 4
    assert np.exp2(-automaton.cost).sum(axis=1) == pytest.approx(1)
    valid_bits, invalid_bits = automaton.code_lengths(
        RaggedArray.of_bytes(pa.array(["k-777", "7k-77"]))
    )
    assert valid_bits < 4 and invalid_bits > 20


def test_classifies_unseen_credentials_by_format(model):
    rng = Random(2)
    formats = credentials.PUBLISHED_FORMATS | {"credential": "acme-{upper:18}"}
    for label, template in formats.items():
        assert (
            model.classify(
                [shapes.sample_from_template(template, rng) for _ in range(200)]
            ).count(label)
            >= 190
        )


def test_benign_long_strings_are_not_flagged(model):
    rng = Random(3)
    benign_templates = [
        "{lower:16-40}",
        "{base62:16-60}",
        "usr/{lower:5-9}/{lower:8}.txt",
        "{digit:16-30}",
    ]
    strings = [
        shapes.sample_from_template(template, rng)
        for template in benign_templates
        for _ in range(200)
    ]
    assert set(model.classify([*strings, "AbstractSingletonProxyFactoryBean"])) == {
        None
    }


def test_learned_spans_use_code_point_offsets_and_supplement_rules(spark, model):
    token = shapes.sample_from_template(
        credentials.PUBLISHED_FORMATS["github"], Random(4)
    )
    text = f"😀é {token}. token={token}"
    ((spans,),) = credentials.find_secrets(make_corpus(spark, [(1, text)]), model)[
        ["spans"]
    ].collect()
    assert list(map(tuple, spans)) == [
        ("github", 3, 43, True),
        ("assign", 45, 91, False),
    ]


def test_finds_no_secrets_in_edge_case_rows_or_empty_corpus(spark, model):
    scanned_docs = credentials.find_secrets(make_corpus(spark, EDGE_CASE_ROWS), model)
    report = span_report(scanned_docs, credentials.RULES)
    assert [row.spans for row in report.collect()] == [""] * len(EDGE_CASE_ROWS)
    empty_docs = make_corpus(spark, [])
    untrained_model = credentials.learn_formats(
        credentials.extract_assignment_examples(empty_docs), empty_docs
    )
    assert credentials.find_secrets(empty_docs, untrained_model).isEmpty()


def test_job_reports_rule_matches_on_sample_data(spark):
    expected = []
    for doc_id, text in sorted(load_sample_texts(sample_dir("sf0.01")).items()):
        spans = sorted(reference_matches(text), key=lambda span: span[1])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialised_spans.encode()).hexdigest())
        )
    report = jobs.secret_scan(spark, sample_dir("sf0.01"))
    assert collect_sorted_rows(report.drop("spans", "n_learned")) == expected
