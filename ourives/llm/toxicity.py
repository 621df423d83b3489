"""Per-category toxicity scoring with a classifier chain trained on a bounded labelled sample."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, xxhash64

from ourives.llm.chains import ChainClassifier, fit_chain, predict_chain
from ourives.llm.corpus import broadcast_if_small, select_id_and_text
from ourives.llm.minmax import compute_signatures
from ourives.llm.ragged import RaggedArray, find
from ourives.llm.text import (
    TokenizedTexts,
    split_words_caseless,
    hash_binaries,
    ngram_hashes,
    apply_text_udf,
    make_struct_array,
)
from ourives.operators.frames import summarize
from ourives.operators.ordering import with_running_total
from ourives.storage.scratch import materialize

THRESHOLD = 0.5

# Keywords used to assign categories to texts that are already labelled toxic.
SEED_WORDS = {
    "insult": "clown dumb fool idiot imbecile jerk loser moron stupid".split(),
    "contempt": "disgusting filth garbage pathetic scum subhuman trash vermin worthless".split(),
    "threat": "hurt kill murder shoot stab strangle".split(),
}

_STEM_LETTERS = 5
_EXAMPLE_BATCH_SIZE = 512
_EXAMPLE_TYPE = pa.struct({"terms": pa.list_(pa.int64()), "likeness": pa.int64()})


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier chain with one classifier per category and a sorted `vocabulary` of terms."""

    categories: Sequence[str]
    vocabulary: np.ndarray
    links: Sequence[ChainClassifier]

    def probabilities(self) -> Column:
        """Return a struct of per-category probabilities, using all words in the `text` column."""

        def predict(texts: pa.Array) -> pa.Array:
            words = split_words_caseless(texts)
            term_indices = _expand_words_to_terms(
                words, find(self.vocabulary, _hash_terms(words))
            )
            columns = predict_chain(
                self.links, term_indices.where(term_indices.values >= 0).distinct()
            ).T
            return make_struct_array(**dict(zip(self.categories, columns)))

        return apply_text_udf(
            predict, pa.struct(dict.fromkeys(self.categories, pa.float64()))
        )


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 20_000,
) -> DataFrame:
    """Return `text` and binary category labels for up to `max_examples` ids, sampled by hash.

    Labels with a null id, or with nulls in every category, are dropped. Duplicate labels resolve
    to 1 if any of them is 1.
    """
    doc_labels = labels.where("doc_id IS NOT NULL").groupBy("doc_id")
    doc_labels = doc_labels.agg(
        *(F.max(col(name).cast("int")).alias(name) for name in categories)
    )
    doc_labels = doc_labels.dropna(how="all", subset=list(categories))
    sampled = materialize(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    return (
        select_id_and_text(docs)
        .join(broadcast_if_small(sampled), "doc_id")
        .drop("doc_id")
    )


def label_by_seed_words(
    examples: DataFrame, seed_words: Mapping[str, Sequence[str]] = SEED_WORDS
) -> DataFrame:
    """Derive category labels from a binary `toxic` label by matching seed words in toxic texts."""

    def contains_any(words: Sequence[str]) -> Column:
        return col("text").rlike(rf"(?i)\b({'|'.join(map(re.escape, words))})\b")

    is_toxic = col("toxic") == 1
    return examples.withColumns(
        {
            name: (is_toxic & contains_any(words)).cast("int")
            for name, words in seed_words.items()
        }
    )


def fit_toxicity(
    examples: DataFrame,
    categories: Sequence[str],
    *,
    max_terms: int = 6_000_000,
    folds: int = 5,
) -> ToxicityModel:
    """Fit a classifier chain over `categories`, in order, on rows with `text` and label columns.

    Examples are deduplicated by their labels and minimum shingle hash. Otherwise near-duplicates
    would leak across folds and make their harmless words look predictive. A null label is ignored
    for its category. With no examples, every probability is 0.5.

    Args:
        max_terms: Size limit for the training sample. Examples are added in hash order while the
            running total of their distinct terms, plus one per example, stays within the limit.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        words = split_words_caseless(texts)
        min_hashes = compute_signatures(ngram_hashes(words.hashes(), 3), 1)[:, 0]
        terms = _expand_words_to_terms(words, _hash_terms(words)).distinct()
        return make_struct_array(terms=terms.to_lists(), likeness=min_hashes)

    labels = array(*(col(name).cast("double") for name in categories))
    features = examples.select(
        labels.alias("labels"),
        apply_text_udf(extract_features, _EXAMPLE_TYPE).alias("example"),
    )
    features = materialize(
        features.selectExpr("labels", "example.*", "xxhash64(example, labels) AS draw")
    )
    sizes = summarize(
        features,
        ["likeness", "labels"],
        "min(struct(draw, size(terms) AS size)) AS one",
    )
    within_limit = with_running_total(
        sizes.select("one.*"), ["draw"], "size + 1", "total"
    )
    within_limit = within_limit.where(f"total <= {max_terms}")
    sample = (
        features.join(within_limit, "draw", "left_semi")
        .dropDuplicates(["draw"])
        .toArrow()
    )
    return _fit(sample, categories, folds)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` struct column with the probability of each category.

    Each row is scored independently on its full text, so ids and duplicates have no effect. Null
    or empty text gets the model's minimum probabilities. An existing `toxicity` column is
    replaced; all other columns are preserved.
    """
    return docs.withColumn("toxicity", model.probabilities())


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows whose probability for the last category is at most `threshold`."""
    return docs.where(model.probabilities()[model.categories[-1]] <= threshold)


def _hash_terms(words: TokenizedTexts) -> np.ndarray:
    """Return each distinct word's hash followed by its stem's hash, which inflected forms share."""
    stems = pc.utf8_slice_codeunits(
        words.vocabulary.cast(pa.large_string()), 0, _STEM_LETTERS
    )
    stems = stems.cast(pa.large_binary()).dictionary_encode()
    stem_hashes = hash_binaries(stems.dictionary)[stems.indices.to_numpy()]
    return np.column_stack([words.vocabulary_hashes(), stem_hashes]).ravel()


def _expand_words_to_terms(
    words: TokenizedTexts, term_values: np.ndarray
) -> RaggedArray:
    """Replace each word with its two entries in `term_values`, ordered as in `_hash_terms`."""
    pairs = term_values.reshape(-1, 2).take(words.codes.values, axis=0)
    return RaggedArray(pairs.ravel(), 2 * words.codes.bounds)


def _fit(sample: pa.Table, categories: Sequence[str], folds: int) -> ToxicityModel:
    """Fit the model, indexing only terms from positive examples, as no others can get a weight."""
    labels = np.array(sample["labels"].to_pylist(), float).reshape(-1, len(categories))
    positive_terms = pc.list_flatten(sample["terms"].filter((labels == 1).any(axis=1)))
    hashes = np.sort(pc.unique(positive_terms).to_numpy())
    rows = []
    for batch in sample.to_batches(_EXAMPLE_BATCH_SIZE):
        term_sets = RaggedArray.of_lists(batch["terms"])
        term_indices = find(hashes, term_sets.values).astype(np.int32)
        rows += term_sets.with_values(term_indices).where(term_indices >= 0)

    order = np.argsort(sample["draw"].to_numpy())
    rows = [rows[index] for index in order]
    examples = RaggedArray.of_lengths(
        np.concatenate([np.empty(0, np.int32), *rows]), [*map(len, rows)]
    )
    classifiers = fit_chain(examples, dict(zip(categories, labels[order].T)), folds)

    vocabulary = np.unique(np.concatenate([hashes[clf.words] for clf in classifiers]))
    classifiers = [
        ChainClassifier(find(vocabulary, hashes[clf.words]), clf.weights)
        for clf in classifiers
    ]
    return ToxicityModel(tuple(categories), vocabulary, classifiers)
