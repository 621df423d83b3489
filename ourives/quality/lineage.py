"""Trace which bronze rows were rejected during cleaning, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ourives.feeds import CLIENTES, SUPORTE, VENDAS, Feed
from ourives.operators.frames import summarize, union_all
from ourives.operators.versions import flag_latest
from ourives.plans.clean import (
    flag_known_customers,
    known_customer_ids,
    get_latest_valid_versions,
)
from ourives.plans.measures import money_sql
from ourives.sources.bronze import Bronze


def rejected_rows(bronze: Bronze, feed: Feed) -> DataFrame:
    """Return every bronze row rejected by cleaning, with the first `reason` that applies.

    Precedence is a failed validation rule, then `superseded`, then (for facts) `unknown_customer`
    and a missing label. Among exact duplicates of a retained row, all but one are superseded.
    """
    rule_cases = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'"
        for reason, rule in feed.rules.items()
    )
    rule_results = bronze[feed].selectExpr(
        *feed.bronze_columns, f"CASE {rule_cases} END AS reason"
    )

    valid_df = bronze.valid(feed)
    rejection_cases = "WHEN NOT kept THEN 'superseded'"
    if feed.label:
        customer_ids = known_customer_ids(bronze)
        valid_df = flag_known_customers(
            valid_df, customer_ids, spread_by="spark_partition_id()"
        )
        rejection_cases += " WHEN NOT known THEN 'unknown_customer'"
        rejection_cases += f" WHEN {feed.label} IS NULL THEN '{feed.unlabelled}'"
    classified_df = flag_latest(
        valid_df, [feed.key], feed.precedence, "kept"
    ).selectExpr(*feed.bronze_columns, f"CASE {rejection_cases} END AS reason")
    return rule_results.union(classified_df).where("reason IS NOT NULL")


def count_row_outcomes(bronze: Bronze, feed: Feed) -> DataFrame:
    """Count invalid, superseded, unmatched and clean rows per source file.

    Only the latest valid versions are traced. All other valid rows are counted as superseded.
    """
    bronze_counts = summarize(
        bronze[feed],
        ["arquivo_origem"],
        "count(*) AS total",
        f"count_if({feed.validity}) AS valid",
    )
    latest_df = get_latest_valid_versions(bronze[feed], feed)
    clean_predicate = "true"
    if feed.label:
        latest_df = flag_known_customers(
            latest_df,
            known_customer_ids(bronze),
            spread_by=feed.key,
            keys_like=bronze[feed],
        )
        clean_predicate = f"known AND {feed.label} IS NOT NULL"
    latest_counts = summarize(
        latest_df,
        ["arquivo_origem"],
        "count(*) AS kept",
        f"count_if({clean_predicate}) AS clean",
    )
    counts = bronze_counts.join(latest_counts, "arquivo_origem", "left").fillna(0)
    return counts.selectExpr(
        f"'{feed.table}' AS tabela",
        "arquivo_origem",
        "total",
        "total - valid AS invalid",
        "valid - kept AS superseded",
        "kept - clean AS unmatched",
        "clean",
    )


def orphan_customers(bronze: Bronze) -> DataFrame:
    """Return customer IDs in bronze facts but not in silver, with row counts and sale amounts.

    `cause` is `null_id` for a null ID, `rejected` if it has only invalid rows, or else `absent`.
    """
    customer_refs = union_all(
        [
            bronze[VENDAS].selectExpr(
                "id_cliente", "updated", "true AS is_sale", "valor_total"
            ),
            bronze[SUPORTE].selectExpr("id_cliente", "updated", "false AS is_sale"),
        ]
    )
    fact_totals = summarize(
        customer_refs,
        ["id_cliente"],
        "count_if(is_sale) AS sale_rows",
        "count_if(NOT is_sale) AS ticket_rows",
        f"{money_sql('sum(valor_total)')} AS sale_amount",
        "min(updated) AS first_seen",
    )
    customers = summarize(
        bronze[CLIENTES],
        ["id_cliente"],
        f"bool_or({CLIENTES.validity} IS TRUE) AS known",
    )
    orphans = fact_totals.join(customers, "id_cliente", "left").where(
        "known IS NOT TRUE"
    )
    return orphans.selectExpr(
        "id_cliente",
        """CASE WHEN id_cliente IS NULL THEN 'null_id' WHEN NOT known THEN 'rejected'
                ELSE 'absent' END AS cause""",
        *fact_totals.columns[1:],
    )
