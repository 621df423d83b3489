"""Expressions for splitting CSV lines into fields and casting them to typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# Matches a quoted or unquoted field and its trailing comma. Quotes are escaped by doubling.
_FIELD_PATTERN = '("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'

# Accepted formats for each type. Spark's casts alone would also accept `2024-01` or `1e3`.
_INTEGER_PATTERN = "[+-]?[0-9]++"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "decimal": "[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)",
}


def strip_carriage_return(line_col: str) -> Column:
    """Strip the trailing CR left by splitting CRLF-terminated lines on LF."""
    return expr(
        f"IF(endswith({line_col}, '\\r'), left({line_col}, length({line_col}) - 1), {line_col})"
    )


def split_fields(line_col: str) -> Column:
    """Split a CSV line into raw fields, preserving enclosing quotes.

    Unlike `from_csv`, this doesn't need the field count up front, which varies between files.
    """
    quoted_split_sql = f"regexp_extract_all({line_col} || ',', r'{_FIELD_PATTERN}')"
    return expr(
        f"""IF(contains({line_col}, '"'), {quoted_split_sql}, split({line_col}, ','))"""
    )


def parse_field(field_col: str) -> Column:
    """Unquote a raw field, returning null if the result is empty."""
    return expr(f"nullif({_unquote_sql(field_col)}, '')")


def fields_by_name(fields_col: str, positions_col: str) -> Column:
    """Map names to non-empty, unquoted field values, given a map of names to 1-based positions."""
    raw_fields_sql = f"transform_values({positions_col}, (name, place) -> get({fields_col}, place - 1))"
    unquoted_sql = (
        f"transform_values({raw_fields_sql}, (name, field) -> {_unquote_sql('field')})"
    )
    return expr(f"map_filter({unquoted_sql}, (name, text) -> text != '')")


def parse_header(fields_col: str) -> Column:
    """Extract column names by unquoting the raw fields of a header line."""
    return expr(f"transform({fields_col}, field -> {_unquote_sql('field')})")


def try_cast_field(field_col: str, sql_type: str) -> Column:
    """Cast a field to `sql_type`, returning null if it cannot be parsed.

    Strings are returned unchanged. Numbers and dates may be padded with spaces, and decimals are
    rounded half away from zero to the type's scale.
    """
    if sql_type == "string":
        return col(field_col)
    pattern = _TYPE_PATTERNS[sql_type.partition("(")[0]]
    matches_pattern = rf"{field_col} RLIKE r'\A *+{pattern} *+\z'"
    return expr(f"IF({matches_pattern}, try_cast({field_col} AS {sql_type}), NULL)")


def _unquote_sql(field_col: str) -> str:
    unquoted_sql = (
        f"""replace(substr({field_col}, 2, length({field_col}) - 2), '""', '"')"""
    )
    return f"""IF(startswith({field_col}, '"') AND {field_col} LIKE '"%"', {unquoted_sql}, {field_col})"""
