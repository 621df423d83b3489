"""Column profiling for bronze data before cleaning."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from ourives.feeds import CLIENTES, FEEDS, SUPORTE, VENDAS, Feed
from ourives.operators.frames import summarize, union_all
from ourives.sources.bronze import Bronze
from ourives.storage.scratch import materialize

# String columns used as grouping keys in reports.
LABEL_COLUMNS = {
    CLIENTES: ("sexo", "cidade", "estado"),
    VENDAS: ("produto",),
    SUPORTE: ("canal", "tipo_problema"),
}
_WHITE_SPACE = "[ \t\N{NO-BREAK SPACE}]+"


def column_profile(bronze: Bronze) -> DataFrame:
    """Return null and exact distinct counts per column, plus string padding and length stats."""
    return union_all(_profile_feed(bronze[feed], feed) for feed in FEEDS)


def _profile_feed(df: DataFrame, feed: Feed) -> DataFrame:
    # Encode each value as a string or bigint so all columns share one scan and one shuffle.
    stack_args = ", ".join(
        f"{ordinal}, {_encode_value_sql(name, sql_type)}"
        for ordinal, (name, sql_type) in enumerate(feed.columns.items())
    )
    value_counts = summarize(
        df.selectExpr(
            f"stack({len(feed.columns)}, {stack_args}) AS (place, text, number)"
        ),
        ["place", "text", "number"],
        "count(*) AS copies",
    )
    column_stats = summarize(
        value_counts,
        ["place"],
        "sum(copies) AS total",
        "sum(copies) FILTER (WHERE text IS NULL AND number IS NULL) AS null_count",
        "count_if(text IS NOT NULL OR number IS NOT NULL) AS distinct_count",
        "sum(copies) FILTER (WHERE text != trim(text)) AS padded_count",
        "sum(copies) FILTER (WHERE trim(text) = '') AS blank_count",
        "max(length(text)) AS max_length",
    )
    values_sql = ", ".join(
        f"({ordinal}, '{name}', {name in feed.text_columns})"
        for ordinal, name in enumerate(feed.columns)
    )
    schema_df = df.sparkSession.sql(
        f"VALUES {values_sql} AS declared(place, column_name, is_text)"
    )
    return schema_df.join(column_stats, "place", "left").selectExpr(
        f"'{feed.table}' AS tabela",
        "column_name",
        "coalesce(total, 0) AS total",
        "coalesce(null_count, 0) AS null_count",
        "coalesce(distinct_count, 0) AS distinct_count",
        "IF(is_text, coalesce(padded_count, 0), NULL) AS padded_count",
        "IF(is_text, coalesce(blank_count, 0), NULL) AS blank_count",
        "max_length",
    )


def _encode_value_sql(column: str, sql_type: str) -> str:
    """Return SQL that encodes a column as a (string, bigint) pair, preserving distinctness."""
    if sql_type == "string":
        return f"{column}, bigint(NULL)"
    lossless_exprs = {
        "date": f"unix_date({column})",
        "decimal(10,2)": f"{column} * 100",
    }
    return f"string(NULL), bigint({lossless_exprs.get(sql_type, column)})"


def spelling_variants(bronze: Bronze) -> DataFrame:
    """Map each label spelling to the most frequent spelling with the same normalized form.

    Normalization covers case, whitespace and Unicode composition, but preserves accents. Ties go to
    the spelling that sorts first. Only distinct spellings are passed to the pandas UDF.
    """
    labels = union_all(
        bronze[feed].unpivot([], list(columns), "column_name", "value")
        for feed, columns in LABEL_COLUMNS.items()
    )
    counts = summarize(
        labels.where("value IS NOT NULL"),
        ["column_name", "trim(value) AS spelling"],
        "count(*) AS row_count",
    )
    spellings = materialize(
        counts.withColumn("folded", pandas_udf(_normalize_labels, "string")("spelling"))
    )
    canonical_df = summarize(
        spellings,
        ["column_name", "folded"],
        "min(struct(-row_count, spelling)).spelling AS preferred",
    )
    return spellings.join(canonical_df, ["column_name", "folded"]).selectExpr(
        *spellings.columns, "preferred"
    )


def _normalize_labels(spellings: pd.Series) -> pd.Series:
    normalized = spellings.str.normalize("NFC")
    return (
        normalized.str.replace(_WHITE_SPACE, " ", regex=True).str.strip(" ").str.upper()
    )
