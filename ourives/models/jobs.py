"""Jobs that fit a model to a lake or a folder of exported bronze tables, and return its scores.

Predictive models that take a `cutoff` train only on earlier sales, leaving later sales for
evaluation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ourives.inputs import Source, resolve_clean_data
from ourives.models.churn import predict_churn
from ourives.models.demand import forecast_demand
from ourives.models.recommendations import recommend
from ourives.models.satisfaction import predict_ratings
from ourives.models.segments import segment_customers


def customer_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster customers into five segments by the 360 profile's purchase and support measures."""
    return segment_customers(resolve_clean_data(spark, source))


def churn_prediction(
    spark: SparkSession, source: Source, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict churn for the quarter starting at `cutoff`, alongside actual outcomes."""
    return predict_churn(resolve_clean_data(spark, source), cutoff)


def satisfaction_prediction(spark: SparkSession, source: Source) -> DataFrame:
    """Predict a satisfaction rating for every ticket, including unrated ones."""
    return predict_ratings(resolve_clean_data(spark, source).suporte)


def product_recommendations(
    spark: SparkSession, source: Source, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Recommend five unpurchased products to each buyer using collaborative filtering."""
    vendas = resolve_clean_data(spark, source).vendas
    return recommend(vendas.where(f"data_venda < DATE '{cutoff}'"))


def product_demand_forecast(
    spark: SparkSession, source: Source, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Forecast monthly product demand for the quarter starting at `cutoff`, alongside actuals."""
    return forecast_demand(resolve_clean_data(spark, source).vendas, cutoff)
