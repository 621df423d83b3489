"""Tests that near-duplicate clusters match an all-pairs comparison, regardless of block size."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ourives.llm import jobs
from ourives.llm.minmax import (
    pairwise_intersection_sizes,
    shingle_sets,
    compute_signatures,
)
from ourives.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicates,
    remove_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    run_reference_sql,
    make_corpus,
    generate_text,
)
from tests.support import collect_sorted_rows, sample_dir


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_clusters(texts):
    doc_shingles, roots = list(map(shingles, texts)), list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(doc_shingles), 2):
        if left and 4 * len(left & right) >= 3 * len(left | right):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return [(n, len(doc_shingles[n]), root, n == root) for n, root in enumerate(roots)]


def make_overlapping_texts():
    """Generate a large cluster, outliers with near-duplicates, a chain, and shared boilerplate."""
    rng = Random(0)

    def apply_random_edits(text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
        return " ".join(words)

    base_text = generate_text(120, 1)
    chain_words = generate_text(600, 2).split()
    cluster = [apply_random_edits(base_text, rng.randint(0, 6)) for _ in range(160)]
    texts = [
        *cluster,
        *(apply_random_edits(text, rng.randint(1, 3)) for text in cluster[::3]),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 500, 11)),
        *(
            f"{generate_text(70, 3)} {generate_text(rng.randint(6, 30), n)}"
            for n in range(10, 90)
        ),
        *(generate_text(rng.randint(1, 40), n) for n in range(100, 140)),
        *("A b", "a\tB", "a b c", "É", "é"),
    ]
    rng.shuffle(texts)
    return texts


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    pairs = [
        (" ".join(w[:7]), " ".join(w))
        for w in (generate_text(8, n).split() for n in range(3000))
    ]
    left, right = (
        compute_signatures(shingle_sets(pa.array(texts), 5), 32)
        for texts in zip(*pairs)
    )
    minhash_estimates = (left == right)[:, :32].mean(axis=1)
    min_max_estimates = (left == right)[:, np.r_[:16, 32:48]].mean(axis=1)
    assert min_max_estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert min_max_estimates.var() < 0.8 * minhash_estimates.var()


def test_pairwise_intersection_sizes_are_exact():
    texts = make_overlapping_texts()[:120]
    sizes = pairwise_intersection_sizes(shingle_sets(pa.array(texts), 5))
    doc_shingles = list(map(shingles, texts))
    for a, b in combinations(range(len(texts)), 2):
        assert sizes[a, b] == sizes[b, a] == len(doc_shingles[a] & doc_shingles[b])


@pytest.mark.parametrize("block_documents", [1024, 8])
def test_clusters_match_brute_force(spread_spark, block_documents):
    texts = make_overlapping_texts()
    docs = make_corpus(spread_spark, enumerate(texts))
    clusters = find_near_duplicates(
        docs, SimilarityConfig(block_documents=block_documents)
    )
    assert collect_sorted_rows(clusters) == brute_force_clusters(texts)


def test_similarity_threshold_is_inclusive(spark):
    lengths_by_seed = {1: (104, 79), 2: (104, 78)}
    texts = [
        generate_text(num_words, seed)
        for seed, pair in lengths_by_seed.items()
        for num_words in pair
    ]
    clusters = find_near_duplicates(make_corpus(spark, enumerate(texts)))
    assert collect_sorted_rows(clusters.select("doc_id", "component_id")) == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_clusters_and_deduplicates_edge_case_rows(spark):
    docs = make_corpus(
        spark,
        [
            *EDGE_CASE_ROWS,
            (8, None),
            (9, generate_text(9, 4)),
            (10, generate_text(20, 1)),
        ],
    )
    clusters = find_near_duplicates(docs)
    assert clusters.count() == docs.count()
    assert collect_sorted_rows(
        clusters.where("NOT kept OR component_id IS NULL OR n_shingles = 0")
    ) == [
        (None, 16, None, True),
        *((doc_id, 0, doc_id, True) for doc_id in (1, 2, 3, 8)),
        (9, 5, 6, False),
    ]
    deduplicated_docs = remove_near_duplicates(docs, clusters)
    assert deduplicated_docs.dtypes == docs.dtypes
    expected = docs[["doc_id"]].where("NOT doc_id <=> 9").distinct()
    assert collect_sorted_rows(deduplicated_docs[["doc_id"]]) == collect_sorted_rows(
        expected
    )


def test_empty_corpus_returns_empty_result(spark):
    docs = make_corpus(spark, [])
    assert remove_near_duplicates(docs, find_near_duplicates(docs)).isEmpty()


def test_job_matches_reference_sql(spark):
    expected = run_reference_sql(sample_dir("sf0.01"), "documents", "near_duplicates")
    assert (
        collect_sorted_rows(jobs.near_duplicates(spark, sample_dir("sf0.01")))
        == expected
    )
