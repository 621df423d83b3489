"""Tests that the nearest-neighbour block join matches brute force and its distance bounds hold."""

import numpy as np
import pyarrow as pa
import pytest

from ourives.llm import jobs
from ourives.llm.neighbours import distance_bounds, nearest_neighbours, quantise
from tests.llm.support import run_reference_sql
from tests.support import collect_sorted_rows, sample_dir


def table(ids, vectors):
    embeddings = pa.array(vectors, pa.list_(pa.float32()))
    return pa.table({"vec_id": pa.array(ids, pa.int64()), "embedding": embeddings})


@pytest.mark.parametrize("dimension", [1, 64, 1500])
def test_exact_distances_are_within_bounds(dimension):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(60, dimension)) * 10.0 ** rng.integers(-20, 20, (60, 1))
    quantised = quantise(table(range(120), [*vectors, *(vectors * 1.000001)]))
    lower, upper = distance_bounds(quantised, quantised)
    distances = np.linalg.norm(quantised.vectors[:, None] - quantised.vectors, axis=2)
    assert quantised.codes.dtype == np.int8
    assert (lower <= distances).all() and (distances <= upper).all()


@pytest.mark.parametrize("block_values", [600, 10**6])
def test_full_recall_with_ties_and_heavily_duplicated_vector(
    spread_spark, block_values
):
    vectors = np.random.default_rng(1).integers(1, 40, (4500, 4)).astype(float)
    vectors[::3] = vectors[0]
    df = spread_spark.createDataFrame(table(range(4500), list(vectors)))
    actual = nearest_neighbours(
        df.where("vec_id % 20 = 0"), df, 5, block_values=block_values
    )

    expected = []
    for query_id in range(0, 4500, 20):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        nearest_ids = np.argsort(distances, kind="stable")[:5]
        expected += [
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    assert collect_sorted_rows(actual) == expected


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [np.nan, 1], [np.inf, 1], [1, 2, 3]]
    ids = [1, 2, 2, None, *range(10, 17)]
    df = spark.createDataFrame(
        table(ids, [[0, 1], [3, 5], [3, 5], [0, 1], *invalid_vectors])
    )
    df = df.selectExpr(
        "*", "'theirs' AS block", "'theirs' AS score", "'theirs' AS dimension"
    )
    assert collect_sorted_rows(nearest_neighbours(df, df)) == [
        (1, 1, 2, 5.0),
        (2, 1, 1, 5.0),
    ]
    assert nearest_neighbours(df, df.limit(0)).isEmpty()
    assert nearest_neighbours(df.limit(0), df).isEmpty()


def test_job_matches_reference_sql(spark):
    actual = collect_sorted_rows(jobs.nearest_neighbours(spark, sample_dir("sf0.1")))
    expected = run_reference_sql(
        sample_dir("sf0.1"), "embeddings", "nearest_neighbours"
    )
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-12)
