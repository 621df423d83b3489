"""Tests that distributed language model scores match sequential reference implementations."""

import math
import zlib
from collections import Counter, defaultdict
from statistics import mean

import pytest

from ourives.llm import jobs
from ourives.llm.partial_matching import PartialMatchingModel
from ourives.llm.scoring import score_texts
from ourives.llm.unigrams import UnigramModel
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    load_sample_texts,
)
from tests.support import sample_dir

TRAINING = [generate_text(60, n) for n in range(20)] + ["", None, "abracadabra"]


def events(text, order):
    data = b"\xff" * order + (text or "").encode() + b"\xff"
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def build_reference_model(texts, order):
    """Build a sequential PPM scorer that backs off to shorter contexts with symbol exclusion."""
    context_counts = defaultdict(Counter)
    for context, byte in (event for text in texts for event in events(text, order)):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1

    def probability(context, byte):
        result, excluded = 1.0, set()
        for counts in filter(
            None, (context_counts.get(context[start:]) for start in range(order + 1))
        ):
            escape = len(counts) / 2
            total = escape + sum(
                n - 0.5 for symbol, n in counts.items() if symbol not in excluded
            )
            if byte in counts:
                return result * (counts[byte] - 0.5) / total
            result *= escape / total
            excluded |= counts.keys()
        return result / (256 - len(excluded))

    return lambda text: sum(
        n * math.log10(probability(*event))
        for event, n in Counter(events(text, order)).items()
    )


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.mark.parametrize(("order", "broadcast_keys"), [(0, 10**6), (3, 0), (6, 300)])
def test_edge_case_scores_match_reference_model(spread_spark, order, broadcast_keys):
    model = PartialMatchingModel(make_corpus(spread_spark, enumerate(TRAINING)), order)
    docs = make_corpus(spread_spark, EDGE_CASE_ROWS).selectExpr("*", "text AS original")
    scored_rows = score_texts(
        docs, broadcast_keys=broadcast_keys, score=model
    ).collect()
    reference_model = build_reference_model(TRAINING, order)
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    for row in scored_rows:
        assert row.score.score == pytest.approx(reference_model(row.original), rel=1e-9)
        assert row.sums == row.row == "theirs"


def test_probabilities_sum_to_one_per_context(spark):
    model = PartialMatchingModel(make_corpus(spark, enumerate(TRAINING)), 2)
    contexts = ", ".join(
        str(int.from_bytes(context, "big")) for context in (b"ra", b"?a", b"??")
    )
    keys = spark.range(256).selectExpr("id", f"explode(array({contexts})) AS row")
    log_probs = model.log_probabilities(keys.selectExpr("row", "row * 256 + id AS key"))
    sums = (
        log_probs.selectExpr("row", "power(10, log_p) AS p")
        .groupBy("row")
        .sum("p")
        .collect()
    )
    assert [total for _, total in sums] == pytest.approx([1, 1, 1])


def test_untrained_models_are_uniform(spark):
    empty_docs = make_corpus(spark, [])
    models = {
        "words": UnigramModel(empty_docs),
        "bytes": PartialMatchingModel(empty_docs),
    }
    (row,) = score_texts(make_corpus(spark, [(1, "a b")]), **models).collect()
    assert tuple(row.words) == (3, 0, 0.0)
    assert tuple(row.bytes) == (4, 0, pytest.approx(-4 * math.log10(256)))
    assert score_texts(empty_docs, **models).isEmpty()


def test_job_matches_reference_counts_and_generalises_to_held_out_data(spark):
    texts = load_sample_texts(sample_dir("sf0.001"))
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens(texts[doc_id])
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    rows = jobs.language_model_scores(spark, sample_dir("sf0.001")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        token_counts = [counts[token] for token in tokens(texts[row.doc_id])]
        assert row[1:5] == (
            row.doc_id in held_out,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 0.1) / smoothed_total) for n in token_counts)
        )
    assert mean(row.bits_per_byte for row in rows if row.held_out) < 3.2
