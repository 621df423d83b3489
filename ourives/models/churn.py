"""Churn prediction: the probability that a buyer makes no purchase in the next quarter."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from ourives.feeds import VENDAS
from ourives.operators.frames import summarize
from ourives.plans.clean import CleanData
from ourives.storage.scratch import materialize

HORIZON_MONTHS = 3
# Train on the quarter before the cutoff and on the same season a year earlier.
_TRAINING_MONTHS_BACK = (HORIZON_MONTHS, 12)
_RECENT_DAYS = (30, 91, 182, 365)

_FEATURES = (
    "recency_days",
    "tenure_days",
    "sales",
    *(f"sales_{days}d" for days in _RECENT_DAYS),
    # Estimated number of missed purchases, given the customer's usual purchase frequency.
    "recency_days * sales / (tenure_days + 30)",
)


def predict_churn(data: CleanData, cutoff: date) -> DataFrame:
    """Return the churn probability and actual outcome for customers who bought before `cutoff`.

    A logistic regression is trained on earlier snapshots whose labels were known by `cutoff`.
    Sales on or after `cutoff` do not affect `churn_probability`.
    """
    snapshots = [
        _customer_snapshot_sql(cutoff, months) for months in (0, *_TRAINING_MONTHS_BACK)
    ]
    buyers = data.per_customer(VENDAS, [], f"array({', '.join(snapshots)}) AS views")
    examples = materialize(
        buyers.selectExpr("id_cliente", "inline(views)").where("sales > 0")
    )
    log_features = ", ".join(f"log1p({name})" for name in _FEATURES)
    examples = examples.withColumns(
        {
            "features": array_to_vector(expr(f"array({log_features})")),
            "label": expr("double(churned)"),
        }
    )
    train_df = examples.where("months_back > 0")
    scoring_df = examples.where("months_back = 0")

    train_count, churned_count = summarize(
        train_df, [], "count(*)", "count_if(churned)"
    ).first()
    if 0 < churned_count < train_count:
        model = LogisticRegression(regParam=0.001, maxIter=20, tol=1e-4).fit(train_df)
        scored = model.transform(scoring_df)
        probability = vector_to_array(col("probability"))[1]
    else:
        scored = scoring_df
        probability = lit((churned_count + 1) / (train_count + 2))
    return scored.select(
        "id_cliente", "recency_days", "churned", probability.alias("churn_probability")
    )


def _customer_snapshot_sql(cutoff: date, months_back: int) -> str:
    """Build a SQL aggregate of a customer's features and label, `months_back` before `cutoff`."""
    snapshot_date = f"add_months(DATE '{cutoff}', {-months_back})"
    horizon_end = f"add_months(DATE '{cutoff}', {HORIZON_MONTHS - months_back})"
    age_days = f"datediff({snapshot_date}, data_venda)"
    recent_counts = (
        f"count_if({age_days} BETWEEN 1 AND {days}) AS sales_{days}d"
        for days in _RECENT_DAYS
    )
    return f"""struct(
        {months_back} AS months_back,
        min({age_days}) FILTER (WHERE {age_days} > 0) AS recency_days,
        max({age_days}) AS tenure_days,
        count_if({age_days} > 0) AS sales,
        {", ".join(recent_counts)},
        count_if(data_venda >= {snapshot_date} AND data_venda < {horizon_end}) = 0 AS churned
    )"""
