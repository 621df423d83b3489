"""Report jobs that read from a lake or a folder of exported bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ourives.inputs import Source, resolve_bronze, resolve_clean_data, resolve_lake
from ourives.reports import customers, estimates, products, revenue, support


def star_revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Report sales by year, quarter and customer state, with subtotals and a grand total."""
    return revenue.rollup(resolve_clean_data(spark, source))


def revenue_by_geography(spark: SparkSession, source: Source) -> DataFrame:
    """Report customers, sales and tickets for every city in the geography dimension."""
    return revenue.by_geography(resolve_clean_data(spark, source))


def revenue_by_age_and_sex(spark: SparkSession, source: Source) -> DataFrame:
    """Break sales down by the buyer's sex and age at the time of the sale."""
    return revenue.by_age_and_sex(resolve_clean_data(spark, source))


def revenue_by_state_at_sale(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each sale to the customer's state of residence as of the sale date."""
    return revenue.by_state_at_sale(resolve_clean_data(spark, source))


def rolling_active_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Report revenue and distinct buyers per day and over a trailing 30-day window."""
    return revenue.rolling_buyers(resolve_clean_data(spark, source))


def top_products_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """List the top five products by revenue in each state and year."""
    return products.top_by_state(resolve_clean_data(spark, source))


def product_monthly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Report each product's month-over-month and year-over-year revenue growth."""
    return products.monthly_growth(resolve_clean_data(spark, source))


def product_affinity(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of products that the same customers buy, for cross-selling."""
    return products.affinity(resolve_clean_data(spark, source))


def frequent_product_sets(spark: SparkSession, source: Source) -> DataFrame:
    """Find all frequent itemsets in customers' purchases, as candidates for product bundles."""
    return products.frequent_sets(resolve_clean_data(spark, source))


def customer_rfm_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(resolve_clean_data(spark, source))


def customer_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify buyers as A, B or C by cumulative revenue share."""
    return customers.abc_classes(resolve_clean_data(spark, source))


def signup_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Report buyers, revenue and retention by month for each monthly sign-up cohort."""
    return customers.cohort_retention(resolve_clean_data(spark, source))


def repurchase_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the days between purchases for each repeat customer."""
    return customers.repurchase_intervals(resolve_clean_data(spark, source))


def revenue_by_satisfaction(spark: SparkSession, source: Source) -> DataFrame:
    """Report revenue by customers' support satisfaction rating."""
    return support.revenue_by_satisfaction(resolve_clean_data(spark, source))


def resolution_time_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Report exact median and tail resolution times per issue type and channel."""
    return support.resolution_percentiles(resolve_clean_data(spark, source))


def approx_distinct_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Store buyer sketches per product and year, and estimate distinct buyers from them."""
    sketches = estimates.buyer_sketches(resolve_clean_data(spark, source))
    stored_sketches = resolve_lake(spark, source).replace_table(
        "gold", "buyer_sketches", sketches
    )
    return estimates.distinct_buyers(stored_sketches)


def approx_sale_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper quantiles of the sale amount per state and year."""
    return estimates.sale_quantiles(resolve_clean_data(spark, source))


def approx_hot_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Detect hot customer and product keys in the raw feeds, using bounded memory."""
    return estimates.hot_keys(resolve_bronze(spark, source))


def approx_revenue_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each buyer's revenue rank without a global sort."""
    return estimates.revenue_rank(resolve_clean_data(spark, source))
