"""Customer segmentation with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from ourives.operators.frames import summarize
from ourives.plans.clean import CleanData
from ourives.plans.profile import cliente_360
from ourives.storage.scratch import materialize

MEASURES = ("qtd_vendas", "receita_total", "qtd_chamados")


def segment_customers(
    data: CleanData, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return every clean customer with their `MEASURES` and a zero-based `segment`.

    The measures are log1p-transformed, so that a few resellers don't dominate the clusters, and
    then standardized.
    """
    customers = materialize(cliente_360(data).selectExpr("id_cliente", *MEASURES))
    log_exprs = [f"log1p({name})" for name in MEASURES]
    moment_exprs = (
        f"struct(avg({expr}), IF(min({expr}) < max({expr}), std({expr}), 0))"
        for expr in log_exprs
    )
    moments = summarize(customers, [], *moment_exprs).first()
    features = [
        f"({expr} - double({mean})) / double({stddev})"
        for expr, (mean, stddev) in zip(log_exprs, moments)
        if stddev
    ]
    if not features:
        return customers.selectExpr("*", "0 AS segment")

    features_df = customers.withColumn(
        "features", array_to_vector(array(*map(F.expr, features)))
    )
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    )
    return k_means.fit(features_df).transform(features_df).drop("features")
