"""Jobs that find duplicate customers in a lake, or in a folder of exported bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ourives.feeds import CLIENTES
from ourives.identity.matching import exact_links, fuzzy_links
from ourives.identity.people import assign_customer_groups, merge_profiles
from ourives.inputs import Source, resolve_clean_data


def duplicate_customer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group duplicate customers by exact-match rules, including transitive matches."""
    customers_df = resolve_clean_data(spark, source).clientes
    return assign_customer_groups(customers_df, exact_links(customers_df))


def fuzzy_customer_merge(spark: SparkSession, source: Source) -> DataFrame:
    """Merge customers into one profile per person, tolerating typos and surname or city changes."""
    clean_data = resolve_clean_data(spark, source)
    return merge_profiles(clean_data, fuzzy_links(clean_data.bronze.valid(CLIENTES)))


def fuzzy_customer_crosswalk(spark: SparkSession, source: Source) -> DataFrame:
    """Map each clean customer id to the person id assigned by the fuzzy merge."""
    clean_data = resolve_clean_data(spark, source)
    groups_df = assign_customer_groups(
        clean_data.clientes, fuzzy_links(clean_data.bronze.valid(CLIENTES))
    )
    return groups_df.toDF("id_cliente", "person_id", "merged_ids")
