"""Product recommendations from the top singular vectors of the customer-product matrix.

Alternating least squares would send the factors of all buyers of a popular product to one task.
Subspace iteration (Halko, Martinsson and Tropp, 2011) needs only sums over purchases, which are
partially aggregated before the shuffle. Product and customer factors stay in DataFrames. Only a
small square matrix and one number per product block are collected to the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, isnull, lit, transform

from ourives.operators.frames import summarize
from ourives.operators.joins import join_parent
from ourives.operators.ordering import with_row_number
from ourives.storage.scratch import materialize

_FACTOR_COLUMNS = [f"f{index}" for index in range(12)]
_L2_NORM_SQL = f"sqrt({' + '.join(f'{name} * {name}' for name in _FACTOR_COLUMNS)})"
_NUM_ITERATIONS = 3
# Added to the counts that normalize the matrix, to down-weight small baskets and rare products.
_BASKET_DAMPING = 3
_PRODUCT_DAMPING = 20
_CUSTOMERS_PER_TASK = 4000


def recommend(history: DataFrame, count: int = 5, block_size: int = 1024) -> DataFrame:
    """Return the top `count` unpurchased products for each customer in the clean sales `history`.

    Products are split into blocks of `block_size` by descending factor norm. A score is bounded by
    the product's norm times the customer's norm, so each customer is scored against the first
    block, and then only against blocks that could still improve their top products.
    """
    interactions = _build_interactions(history)
    weight_expr = f"sqrt(count(*) + {_PRODUCT_DAMPING}) AS weight"
    initial_factors = [
        f"xxhash64(produto, '{name}') / 1e19 AS {name}" for name in _FACTOR_COLUMNS
    ]
    products = materialize(
        summarize(interactions, ["produto"], weight_expr).selectExpr(
            "*", *initial_factors
        )
    )
    for _ in range(_NUM_ITERATIONS):
        sums = _sum_factors(
            interactions,
            _compute_customer_factors(interactions, products),
            "id_cliente",
            "produto",
            weight_expr,
        )
        products = _orthonormalize(materialize(_scale_factors(sums, "1 / weight")))

    product_factors = _scale_factors(products, "weight").selectExpr(
        "*", f"{_L2_NORM_SQL} AS length"
    )
    product_factors = with_row_number(
        product_factors, [desc("length"), "produto"], "place"
    )
    product_factors = product_factors.selectExpr(
        "*", f"int((place - 1) DIV {block_size}) AS block"
    )
    customer_factors = _compute_customer_factors(interactions, products)
    candidates = materialize(
        _top_products_per_block(
            customer_factors.selectExpr("*", "0 AS block"),
            interactions,
            product_factors,
            count,
        )
    )
    if remaining_blocks := summarize(
        product_factors.where("block > 0"), ["block"], "max(length)"
    ).collect():
        customer_blocks = _find_candidate_blocks(
            customer_factors, candidates, [norm for _, norm in remaining_blocks], count
        )
        candidates = candidates.union(
            _top_products_per_block(
                materialize(customer_blocks), interactions, product_factors, count
            )
        )
    rank_expr = (
        "row_number() OVER (PARTITION BY id_cliente ORDER BY score DESC, place) AS slot"
    )
    return candidates.selectExpr("id_cliente", rank_expr, "produto", "score").where(
        f"slot <= {count}"
    )


def _build_interactions(history: DataFrame) -> DataFrame:
    """Return distinct customer-product pairs, partitioned by customer for map-side aggregation."""
    interactions = history.select("id_cliente", "produto").distinct()
    # Sorting by product improves compression, both in the files and in later shuffles.
    return materialize(
        interactions.repartition("id_cliente").sortWithinPartitions("produto")
    )


def _compute_customer_factors(
    interactions: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each customer's factors as the damped mean of their products' scaled factors."""
    scaled_factors = _scale_factors(products, "1 / weight")
    sums = _sum_factors(
        interactions, scaled_factors, "produto", "id_cliente", "count(*) AS n"
    )
    return materialize(_scale_factors(sums, f"1 / (n + {_BASKET_DAMPING})").drop("n"))


def _sum_factors(
    interactions: DataFrame,
    factors: DataFrame,
    join_key: str,
    group_key: str,
    measure: str,
) -> DataFrame:
    """Join `factors` to `interactions` on `join_key` and sum them per `group_key`."""
    joined = join_parent(
        interactions,
        factors.select(join_key, *_FACTOR_COLUMNS),
        [join_key],
        "inner",
        spread_by=group_key,
    )
    return summarize(
        joined,
        [group_key],
        measure,
        *(f"sum({name}) AS {name}" for name in _FACTOR_COLUMNS),
    )


def _scale_factors(df: DataFrame, scale: str) -> DataFrame:
    """Scale the factors and round to float32, as the last digits depend on summation order."""
    scaled = (f"double(float({name} * {scale})) AS {name}" for name in _FACTOR_COLUMNS)
    return df.selectExpr(f"* EXCEPT ({', '.join(_FACTOR_COLUMNS)})", *scaled)


def _orthonormalize(products: DataFrame) -> DataFrame:
    """Multiply by the inverse square root of the Gram matrix, ignoring near-zero eigenvalues."""
    gram_exprs = (
        f"coalesce(sum({left} * {right}), 0)"
        for left in _FACTOR_COLUMNS
        for right in _FACTOR_COLUMNS
    )
    gram = np.reshape(
        summarize(products, [], *gram_exprs).first(), (len(_FACTOR_COLUMNS), -1)
    )
    eigvals, eigvecs = np.linalg.eigh(gram)
    nonzero = eigvals > 1e-10 * eigvals.max()
    inverse_sqrt = (
        eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero]) @ eigvecs[:, nonzero].T
    ).astype(np.float32)
    factor_exprs = (
        " + ".join(
            f"{name} * {weight}D" for name, weight in zip(_FACTOR_COLUMNS, row.tolist())
        )
        for row in inverse_sqrt
    )
    return products.withColumns(dict(zip(_FACTOR_COLUMNS, map(expr, factor_exprs))))


def _find_candidate_blocks(
    customer_factors: DataFrame,
    candidates: DataFrame,
    max_norms: list[float],
    count: int,
) -> DataFrame:
    """Pair customers with each later `block` whose score bound beats their worst candidate."""
    min_scores = summarize(
        candidates, ["id_cliente"], f"IF(count(*) = {count}, min(score), NULL) AS worst"
    )
    candidate_norms = F.filter(
        lit(max_norms),
        lambda norm: isnull("worst") | (norm * expr(_L2_NORM_SQL) > col("worst")),
    )
    blocks = transform(candidate_norms, lambda _, index: index + 1)
    return customer_factors.join(min_scores, "id_cliente", "left").select(
        *customer_factors.columns, explode(blocks).alias("block")
    )


def _top_products_per_block(
    customer_blocks: DataFrame,
    interactions: DataFrame,
    product_factors: DataFrame,
    count: int,
) -> DataFrame:
    """Return the top `count` unpurchased products for each (customer, `block`) pair."""
    num_buckets = max(
        1,
        math.ceil(
            customer_blocks.select("id_cliente").distinct().count()
            / _CUSTOMERS_PER_TASK
        ),
    )
    product_ranks = product_factors.select("produto", "block", "place")
    purchased = join_parent(
        interactions, product_ranks, ["produto"], "inner", spread_by="id_cliente"
    )
    purchased = summarize(
        purchased, ["id_cliente", "block"], "collect_list(place) AS owned"
    )
    customer_blocks = customer_blocks.selectExpr(
        "*", f"int(pmod(xxhash64(id_cliente), {num_buckets})) AS task"
    )
    replicated_products = product_factors.join(
        materialize(customer_blocks.select("block", "task").distinct()), "block"
    )

    def select_top_products(customers: pa.Table, products: pa.Table) -> pa.Table:
        products = products.sort_by("place")
        customer_matrix, product_matrix = (
            np.array(table.select(_FACTOR_COLUMNS).columns)
            for table in (customers, products)
        )
        scores = (customer_matrix.T @ product_matrix).astype(np.float32)
        purchased = customers["owned"].combine_chunks()
        purchased_columns = np.searchsorted(products["place"], purchased.flatten())
        scores[pc.list_parent_indices(purchased).to_numpy(), purchased_columns] = (
            -np.inf
        )
        row_indices = np.arange(len(customers))
        results = []
        for _ in range(count):
            best_indices = scores.argmax(axis=1)
            selected = products.select(["produto", "place"]).take(best_indices)
            selected = selected.append_column("id_cliente", customers["id_cliente"])
            selected = selected.append_column(
                "score", [scores[row_indices, best_indices].astype(float)]
            )
            results.append(selected.filter(np.isfinite(selected["score"])))
            scores[row_indices, best_indices] = -np.inf
        return pa.concat_tables(results)

    customers = customer_blocks.join(
        purchased, ["id_cliente", "block"], "left"
    ).groupBy("block", "task")
    schema = "produto string, place bigint, id_cliente bigint, score double"
    return customers.cogroup(replicated_products.groupBy("block", "task")).applyInArrow(
        select_top_products, schema
    )
