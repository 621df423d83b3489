"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ourives.llm import jobs, personal_data, shapes
from ourives.llm.bilstm_crf import Tagger
from ourives.llm.ragged import RaggedArray
from ourives.llm.spans import Span, apply_rules, redact_spans
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    load_sample_texts,
)
from tests.support import collect_sorted_rows, sample_dir

FRAGMENTS = [*"a@._-+ (é0", "b.c", "1.2", ".255", ".256", "4111 1111", "1111", "+1 555"]


def reference_matches(text):
    def digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        doubled = [digit * (1 + i % 2) for i, digit in enumerate(digits(value)[::-1])]
        return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) < 256,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 < len(digits(value)) < 20 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 < len(digits(value)) < 16,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    texts = [
        f"{generate_text(30, n)} {f'kim{n}@example.org' * (n % 4 == 0)} end"
        for n in range(400)
    ]
    docs_df = make_corpus(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    return personal_data.learn_tagger(personal_data.label_by_rules(docs_df))


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    network = Tagger.untrained(rng.normal(size=(5, 2)), hidden=3, tags=3)
    network.transition[:] = rng.normal(size=(3, 3))
    return network


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_rules_match_reference_implementation(text):
    (spans,) = apply_rules(personal_data.RULES, pa.array([text]))
    assert [span[:3] for span in spans] == reference_matches(text)


def test_rules_run_in_linear_time_on_long_character_runs():
    text = f"{'a' * 300_000} {'1' * 300_000} a@b.c {'0' * 9000}1.2.3.4"
    (spans,) = apply_rules(personal_data.RULES, pa.array([text]))
    assert [span.kind for span in spans] == ["email", "ip"]


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    batch = rng.integers(5, size=(6, 2)), rng.integers(3, size=(6, 2))
    loss, gradient = network.loss_and_gradient(*batch)
    for weights, grads in zip(vars(network).values(), vars(gradient).values()):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-6
            loss_delta = network.loss_and_gradient(*batch)[0] - loss
            weights[index] -= 1e-6
            assert loss_delta / 1e-6 == pytest.approx(grads[index], abs=1e-3)


def test_decoding_finds_best_path_and_respects_certainty_margin(network):
    scores = np.random.default_rng(2).normal(0, 4, (120, 3))
    sequences = RaggedArray.of_lengths(scores, [1, 2, 3, 4, 5] * 8)
    tags = network.best_paths(sequences)
    for emissions, decoded_path in zip(sequences, sequences.with_values(tags)):
        path_scores = {
            path: emissions[range(len(emissions)), path].sum()
            + network.transition[(0, *path), (*path, 0)].sum()
            for path in product(range(3), repeat=len(emissions))
        }
        assert tuple(decoded_path) == max(path_scores, key=path_scores.get)
    exceeds_margin = (
        scores[:, 0] - scores[:, 1:].max(axis=1) > network.certainty_margin()
    )
    assert exceeds_margin.any() and not tags[exceeds_margin].any()


@pytest.mark.parametrize("kind", personal_data.PII_TEMPLATES)
def test_tags_unseen_values_across_window_boundaries(tagger, kind):
    rng, prefix = Random(3), generate_text(200, 900)
    values = [
        shapes.sample_from_template(rng.choice(personal_data.PII_TEMPLATES[kind]), rng)
        for _ in range(400)
    ]
    texts = [
        f"{prefix[: 280 + n]} {value} {generate_text(20, n)}"
        for n, value in enumerate(values)
    ]
    expected = {
        (n, kind, 281 + n, 281 + n + len(value)) for n, value in enumerate(values)
    }
    actual = {(row, *span[:3]) for row, span, _ in tagger.find(pa.array(texts))}
    assert len(actual & expected) >= 0.95 * len(actual | expected)


def test_redaction_preserves_prose_dates_and_amounts(spark, tagger):
    rng = Random(4)
    hard_negatives = [
        shapes.sample_from_template(template, rng)
        for template in personal_data.HARD_NEGATIVE_TEMPLATES * 40
    ]
    texts = [
        f"{generate_text(9, n)} {value} {generate_text(90, -n)}"
        for n, value in enumerate(hard_negatives)
    ]
    docs_df = make_corpus(spark, enumerate(texts))
    assert (
        len(
            set(collect_sorted_rows(personal_data.redact(docs_df, tagger)))
            - set(collect_sorted_rows(docs_df))
        )
        <= 3
    )


def test_redaction_changes_only_pii_spans_in_edge_case_rows(spark, tagger):
    def make_corpus_with(text):
        return make_corpus(spark, [*EDGE_CASE_ROWS, (8, text)]).selectExpr(
            "*", "length(text) AS n_chars"
        )

    prefix = f"😀 {generate_text(9000, 6)}"
    docs_df = make_corpus_with(
        f"{prefix} kim@example.org or (020) 555-0142, card 4111111111111112."
    )
    redacted_df = personal_data.redact(docs_df, tagger)
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(redacted_df) == collect_sorted_rows(
        make_corpus_with(f"{prefix} [EMAIL] or [PHONE], card [CARD].")
    )
    assert personal_data.find_personal_data(make_corpus(spark, []), tagger).isEmpty()


def test_redaction_merges_overlapping_spans():
    assert redact_spans("abcdefg", [Span("ip", 3, 6), Span("card", 1, 4)]) == "a[CARD]g"


def test_scan_job_reports_rule_matches_on_sample(spark):
    report = collect_sorted_rows(jobs.personal_data_scan(spark, sample_dir("sf0.01")))
    texts = load_sample_texts(sample_dir("sf0.01"))
    assert [row[0] for row in report] == sorted(texts)
    for doc_id, *counts, digest, spans, _ in report:
        matches = sorted(reference_matches(texts[doc_id]), key=lambda span: span[1])
        serialized_spans = [":".join(map(str, span)) for span in matches]
        assert counts == [
            sum(m[0] == rule.kind for m in matches) for rule in personal_data.RULES
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(","))
        assert not spans or re.search(r"@|[0-9][0-9.-]{6}", texts[doc_id])
