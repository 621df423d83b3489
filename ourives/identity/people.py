"""Resolve linked customer ids into groups and merged person profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ourives.feeds import CLIENTES
from ourives.operators.components import connected_components
from ourives.operators.frames import summarize
from ourives.operators.joins import join_parent
from ourives.plans import measures, profile
from ourives.plans.clean import CleanData, clean_records, get_latest_valid_versions


def assign_customer_groups(customers_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Assign each customer a group id (the lowest id in its connected component) and group size."""
    roots_df = connected_components(links_df).toDF("id_cliente", "group_id")
    members_df = customers_df.join(roots_df, "id_cliente", "left").selectExpr(
        "id_cliente", "coalesce(group_id, id_cliente) AS group_id"
    )
    group_sizes_df = summarize(roots_df, ["group_id"], "count(*) + 1 AS group_size")
    joined_df = join_parent(
        members_df,
        group_sizes_df,
        ["group_id"],
        "left",
        spread_by="id_cliente",
        keys_like=roots_df,
    )
    return joined_df.selectExpr(
        "id_cliente", "group_id", "coalesce(group_size, 1) AS group_size"
    )


def merge_profiles(clean_data: CleanData, links_df: DataFrame) -> DataFrame:
    """Build one customer 360 profile per person, keyed by their lowest customer id.

    Attributes come from the most recently loaded record, except that the earliest sign-up date is
    kept. Measures cover the sales and tickets of all the person's ids, counted in `merged_ids`.
    """
    roots_df = connected_components(links_df).toDF("id_cliente", "root")
    records_df = clean_records(
        get_latest_valid_versions(clean_data.bronze[CLIENTES], CLIENTES),
        CLIENTES,
        "updated",
    )
    attribute_cols = [name for name in CLIENTES.attributes if name != "data_cadastro"]
    people_df = summarize(
        profile.with_customer_totals(clean_data, records_df).join(
            roots_df, "id_cliente", "left"
        ),
        ["coalesce(root, id_cliente) AS person_id"],
        "count(*) AS merged_ids",
        f"max_by(struct({', '.join(attribute_cols)}), struct(updated, id_cliente)) AS record",
        "min(data_cadastro) AS data_cadastro",
        *measures.total_sum_exprs(profile.TOTALS),
    )
    return people_df.selectExpr(
        "person_id",
        "merged_ids",
        "record.*",
        "data_cadastro",
        *profile.METRIC_EXPRESSIONS,
    )
