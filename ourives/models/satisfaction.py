"""Prediction of ticket satisfaction ratings from issue type, channel and resolution time."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from ourives.feeds import VALID_RESOLUTION_TIME_SQL, VALID_RATING_SQL
from ourives.operators.frames import summarize
from ourives.storage.scratch import materialize

# Hold out every fifth rated ticket as a test set.
_DATASET_SPLIT_SQL = f"""CASE WHEN ({VALID_RATING_SQL}) IS NOT TRUE THEN 'unrated'
                  WHEN id_interacao % 5 = 0 THEN 'test' ELSE 'train' END"""

# Resolution times use two buckets per doubling. Open tickets and negative times get their own.
_FEATURES = {
    "issue": "upper(tipo_problema)",
    "channel": "coalesce(upper(canal), '')",
    "duration": f"""CASE WHEN {VALID_RESOLUTION_TIME_SQL} THEN string(floor(2 * log2(tempo_resolucao + 1D)))
                         WHEN tempo_resolucao IS NULL THEN 'open' ELSE 'negative' END""",
}
# Regularization strength: coefficients shrink towards zero with the weight of this many tickets.
_PRIOR_TICKETS = 3
_NEUTRAL_RATING = 3.0


def predict_ratings(suporte: DataFrame) -> DataFrame:
    """Return each clean ticket's dataset split (`usage`) and a `predicted_rating` from 1 to 5.

    The model is a ridge regression on one-hot encoded issue type, channel and resolution time
    bucket. It is fitted on the mean rating of each combination, weighted by ticket count, so
    training cost does not grow with the number of tickets. Each spelling seen in training gets
    its own coefficient; unseen values have no effect.
    """
    feature_exprs = [
        f"'{name}=' || {expression} AS {name}" for name, expression in _FEATURES.items()
    ]
    tickets = materialize(
        suporte.selectExpr(
            "id_interacao",
            "satisfacao_cliente",
            f"{_DATASET_SPLIT_SQL} AS usage",
            *feature_exprs,
        )
    )
    train_df = materialize(
        summarize(
            tickets.where("usage = 'train'"),
            list(_FEATURES),
            "avg(satisfacao_cliente) AS label",
            "count(*) AS weight",
        )
    )
    train_count, min_label, max_label = summarize(
        train_df, [], "sum(weight)", "min(label)", "max(label)"
    ).first()

    if min_label == max_label:
        scored = tickets.selectExpr(
            "*", f"double({min_label or _NEUTRAL_RATING}) AS prediction"
        )
    else:
        index_cols, one_hot_cols = (
            [f"{name}_{suffix}" for name in _FEATURES] for suffix in ("code", "flags")
        )
        encoding_stages = [
            StringIndexer(
                inputCols=list(_FEATURES), outputCols=index_cols, handleInvalid="keep"
            ),
            OneHotEncoder(
                inputCols=index_cols, outputCols=one_hot_cols, dropLast=False
            ),
            VectorAssembler(inputCols=one_hot_cols, outputCol="features"),
        ]
        regression = LinearRegression(
            weightCol="weight",
            regParam=_PRIOR_TICKETS / train_count,
            standardization=False,
            solver="l-bfgs",
            maxIter=30,
            tol=1e-4,
        )
        scored = (
            Pipeline(stages=[*encoding_stages, regression])
            .fit(train_df)
            .transform(tickets)
        )
    return scored.selectExpr(
        "id_interacao",
        "satisfacao_cliente",
        "usage",
        "greatest(1D, least(5D, prediction)) AS predicted_rating",
    )
