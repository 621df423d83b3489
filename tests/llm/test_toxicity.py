"""Tests for toxicity classifier chains, using synthetic toxic text."""

from random import Random

import numpy as np
import pytest

from ourives.llm import jobs, toxicity
from ourives.llm.chains import fit_chain, predict_chain
from ourives.llm.ragged import RaggedArray
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import make_dataframe, collect_sorted_rows, sample_dir

CATEGORIES = [*toxicity.SEED_WORDS, "toxic"]


def make_labeled_text(seed):
    """Return a text and its toxicity category (None if clean). Three in eight texts are toxic."""
    category = dict(enumerate(toxicity.SEED_WORDS)).get(seed % 8)
    toxic_words = (
        Random(seed).sample(toxicity.SEED_WORDS[category], 2) if category else []
    )
    return (
        " ".join([generate_text(20, seed), *toxic_words, generate_text(20, -seed)]),
        category,
    )


@pytest.fixture(scope="module")
def model(spark):
    samples = [make_labeled_text(seed) for seed in range(100, 900)]
    docs_df = make_corpus(
        spark, [*enumerate((text for text, _ in samples), 100), *EDGE_CASE_ROWS]
    )
    labels = [
        (doc_id, int(category is not None))
        for doc_id, (_, category) in enumerate(samples, 100)
    ]
    labels += [(None, 1), (1, 0), (2, None), (5, 0), (5, 0)]
    labels = make_dataframe(spark, labels, doc_id="bigint", toxic="int").selectExpr(
        "*", "1 AS text"
    )
    train_df = toxicity.label_by_seed_words(
        toxicity.labelled_sample(docs_df, labels, ["toxic"])
    )
    return toxicity.fit_toxicity(train_df, CATEGORIES)


def test_predicts_category_and_toxic_label_for_unseen_texts(spark, model):
    samples = [make_labeled_text(seed) for seed in range(1000, 1200)]
    docs_df = make_corpus(spark, enumerate(text.upper() for text, _ in samples))
    for doc_id, scores in collect_sorted_rows(
        toxicity.with_toxicity(docs_df, model)[["doc_id", "toxicity"]]
    ):
        category = samples[doc_id][1]
        assert [name for name, p in scores.items() if p > 0.5] == (
            [category, "toxic"] if category else []
        )


def test_chained_classifier_learns_from_earlier_predictions():
    word_ids = np.arange(2000) % 40
    first_labels = (word_ids < 20).astype(float)
    second_labels = np.where(np.arange(2000) < 40, first_labels, np.nan)
    examples = RaggedArray.of_matrix(word_ids[:, None])
    chain = fit_chain(
        examples, {"first": first_labels, "second": second_labels}, folds=3
    )
    assert not len(chain[1].words)
    assert ((predict_chain(chain, examples)[:, 1] > 0.5) == first_labels).all()


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_suffix(spark, model):
    docs_df = make_corpus(
        spark, [*EDGE_CASE_ROWS, (None, f"{generate_text(60_000, 5)} stupid idiot")]
    )
    assert collect_sorted_rows(
        toxicity.remove_toxic(docs_df, model)
    ) == collect_sorted_rows(make_corpus(spark, EDGE_CASE_ROWS))
    assert toxicity.with_toxicity(make_corpus(spark, []), model).isEmpty()


def test_zero_max_terms_drops_no_rows(spark):
    train_df = make_dataframe(spark, [("stupid idiot", 1)], text="string", toxic="int")
    untrained_model = toxicity.fit_toxicity(train_df, ["toxic"], max_terms=0)
    assert toxicity.remove_toxic(train_df, untrained_model).count() == 1


def test_precision_and_recall_on_held_out_sample(spark):
    docs_df, labels_df = (
        jobs.read_table(spark, sample_dir("sf0.1"), t) for t in ("documents", "labels")
    )
    train_df = toxicity.labelled_sample(
        docs_df, labels_df.where("doc_id % 4 > 0"), ["toxic"]
    )
    model = toxicity.fit_toxicity(toxicity.label_by_seed_words(train_df), CATEGORIES)
    scored_df = toxicity.with_toxicity(
        docs_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id"), model
    )
    y_true, y_pred = np.array(
        collect_sorted_rows(scored_df.selectExpr("toxic = 1", "toxicity.toxic > 0.5"))
    ).T
    assert y_true[y_pred].mean() > 0.95 and y_pred[y_true].mean() > 0.8


def test_job_scores_every_document(spark):
    scores = jobs.toxicity_scores(spark, sample_dir("sf0.001")).collect()
    assert len(scores) == 200
    assert all(row.toxic == (row.score > 0.5) for row in scores)
    assert 0 < sum(row.toxic for row in scores) < 50
