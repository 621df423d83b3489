"""Exact k-nearest-neighbour search by a block matrix join on int8 codes, rescored in float64.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks is
compared in one task. The task quantises the vectors to int8 and computes approximate distances by
tiled matrix multiplication. By the triangle inequality, these differ from the true distances by at
most the sum of the two quantisation errors, so most pairs can be safely pruned. The rest are
rescored from the original vectors, and per-block results are merged with a heap. No recall is lost.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from ourives.llm.ragged import RaggedArray, run_starts
from ourives.operators.frames import summarize
from ourives.storage.scratch import materialize

_TILE_QUERIES, _TILE_CANDIDATES = 128, 2048
_RESCORE_BATCH_VALUES = 2**20
_RESULT_BATCH_ROWS = 10_000
# Widens the bounds by this fraction of a vector's norm, far more than their floating-point error.
_ROUNDING_TOLERANCE = 1e-6

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "score": pa.float64(), "vec_id": pa.int64()}
)
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 10, *, block_values: int = 2**21
) -> DataFrame:
    """Find the `k` nearest candidates for each query, excluding the one with the query's own id.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Returns `query_id`,
    `rank` (1-based, ties broken by smaller id), `vec_id` and the Euclidean distance `score`.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero, or contain a
    null or non-finite value. Duplicate ids keep their lexicographically smallest vector. Only
    vectors of the same dimension are compared. A query with too few eligible candidates gets fewer
    than `k` rows, or none.

    Args:
        block_values: Approximate number of vector components per task, for each side of the join.
    """
    queries, n_query_blocks = _prepare_vectors(queries, block_values)
    candidates, n_candidate_blocks = _prepare_vectors(candidates, block_values)
    queries = queries.selectExpr(
        "*",
        f"int(pmod(xxhash64(vec_id), {n_query_blocks})) AS query_block",
        f"explode(sequence(0, {n_candidate_blocks - 1})) AS block",
    )
    candidates = candidates.selectExpr(
        "*",
        f"explode(sequence(0, {n_query_blocks - 1})) AS query_block",
        f"int(pmod(xxhash64(vec_id), {n_candidate_blocks})) AS block",
    )

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(candidate_block):
            return _MATCH_SCHEMA.empty_table()
        matches = _search(
            quantise(query_block),
            _drop_excess_duplicates(quantise(candidate_block), k),
            k,
        )
        return pa.Table.from_batches(matches, _MATCH_SCHEMA)

    def merge_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        ranked = (
            (query_id, rank, neighbour_id, score)
            for _, rows in groupby(matches, itemgetter(0))
            for rank, (query_id, score, neighbour_id) in enumerate(
                heapq.nsmallest(k, rows), 1
            )
        )
        while rows := list(islice(ranked, _RESULT_BATCH_ROWS)):
            yield pa.record_batch(list(zip(*rows)), _RESULT_SCHEMA)

    block_key = ["dimension", "query_block", "block"]
    block_pairs = queries.groupBy(*block_key).cogroup(candidates.groupBy(*block_key))
    matches = block_pairs.applyInArrow(
        search_block_pair, from_arrow_schema(_MATCH_SCHEMA)
    )
    by_query = matches.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(merge_top_k, from_arrow_schema(_RESULT_SCHEMA))


@dataclass(frozen=True)
class QuantisedVectors:
    """Vectors and their int8 `codes`.

    `scales * codes` approximates each vector to within `errors`. `squares` holds the squared norms
    of those approximations.
    """

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    squares: np.ndarray
    errors: np.ndarray

    def __getitem__(self, rows: slice | np.ndarray) -> QuantisedVectors:
        return QuantisedVectors(
            *(getattr(self, field.name)[rows] for field in fields(self))
        )

    def tiles(self, size: int) -> Iterator[QuantisedVectors]:
        return (self[start : start + size] for start in range(0, len(self.ids), size))


def quantise(table: pa.Table) -> QuantisedVectors:
    """Quantise each vector to int8 by scaling its largest absolute value to 127 and rounding."""
    vectors = (
        RaggedArray.of_lists(table["embedding"])
        .values.reshape(len(table), -1)
        .astype(float)
    )
    scales = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(float).tiny)
    codes = np.rint(vectors / scales[:, None]).astype(np.int8)
    dequantised = codes * scales[:, None]
    squared_norms = np.square(dequantised).sum(axis=1)
    errors = np.linalg.norm(
        vectors - dequantised, axis=1
    ) + _ROUNDING_TOLERANCE * np.sqrt(squared_norms)
    return QuantisedVectors(
        table["vec_id"].to_numpy(), vectors, codes, scales, squared_norms, errors
    )


def distance_bounds(
    queries: QuantisedVectors, candidates: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on all pairwise distances, using only the quantised vectors."""
    # BLAS has no integer matmul, so use a float type that represents int8 dot products exactly.
    dtype = np.float32 if queries.codes.shape[1] * 127**2 < 2**24 else np.float64
    dot_products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    squared_distances = dot_products * np.outer(-2 * queries.scales, candidates.scales)
    squared_distances += queries.squares[:, None] + candidates.squares
    distances = np.sqrt(squared_distances.clip(min=0))
    max_errors = queries.errors[:, None] + candidates.errors
    return distances - max_errors, distances + max_errors


def _prepare_vectors(df: DataFrame, block_values: int) -> tuple[DataFrame, int]:
    """Filter, deduplicate and materialize the vectors, and return them with their block count."""
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    df = df.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    df = summarize(df, ["bigint(vec_id) AS vec_id"], "min(embedding) AS embedding")
    df = materialize(df.selectExpr("*", "size(embedding) AS dimension"))
    (total_values,) = summarize(df, [], "coalesce(sum(dimension), 1)").first()
    return df, math.ceil(total_values / block_values)


def _drop_excess_duplicates(candidates: QuantisedVectors, k: int) -> QuantisedVectors:
    """Keep the `k + 1` smallest ids per distinct vector, since one may be the query itself."""
    group_ids = (
        RaggedArray.of_matrix(candidates.vectors)
        .to_binaries()
        .dictionary_encode()
        .indices
    )
    return candidates[_top_k_per_group(group_ids.to_numpy(), k + 1, candidates.ids)]


def _search(
    queries: QuantisedVectors, candidates: QuantisedVectors, k: int
) -> Iterator[pa.RecordBatch]:
    for query_tile in queries.tiles(_TILE_QUERIES):
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        ids = np.empty(0, np.int64)
        top_k_bounds = np.full((len(query_tile.ids), k), np.inf)
        for candidate_tile in candidates.tiles(_TILE_CANDIDATES):
            lower, upper = distance_bounds(query_tile, candidate_tile)
            is_self_match = query_tile.ids[:, None] == candidate_tile.ids
            upper[is_self_match] = np.inf
            top_k_bounds = np.partition(
                np.hstack([top_k_bounds, upper]), k - 1, axis=1
            )[:, :k]
            query_idx, candidate_idx = np.nonzero(
                ~(is_self_match | (lower > top_k_bounds[:, -1:]))
            )
            rows = np.concatenate([rows, query_idx])
            scores = np.concatenate(
                [
                    scores,
                    *_exact_distances(
                        query_tile, query_idx, candidate_tile, candidate_idx
                    ),
                ]
            )
            ids = np.concatenate([ids, candidate_tile.ids[candidate_idx]])
            top_k = _top_k_per_group(rows, k, scores, ids)
            rows = rows[top_k]
            scores = scores[top_k]
            ids = ids[top_k]
        yield pa.record_batch([query_tile.ids[rows], scores, ids], _MATCH_SCHEMA)


def _exact_distances(
    queries: QuantisedVectors,
    query_idx: np.ndarray,
    candidates: QuantisedVectors,
    candidate_idx: np.ndarray,
) -> Iterator[np.ndarray]:
    batch_size = math.ceil(_RESCORE_BATCH_VALUES / queries.vectors.shape[1])
    for start in range(0, len(query_idx), batch_size):
        pairs = slice(start, start + batch_size)
        diffs = (
            queries.vectors[query_idx[pairs]] - candidates.vectors[candidate_idx[pairs]]
        )
        yield np.sqrt(np.square(diffs).sum(axis=1))


def _top_k_per_group(groups: np.ndarray, k: int, *order: np.ndarray) -> np.ndarray:
    """Return the indices of the first `k` rows in each group, sorted by the `order` keys."""
    sorted_idx = np.lexsort((*order[::-1], groups))
    starts = run_starts(groups[sorted_idx])
    sizes = np.diff(starts, append=len(sorted_idx))
    return sorted_idx[np.arange(len(sorted_idx)) - np.repeat(starts, sizes) < k]
