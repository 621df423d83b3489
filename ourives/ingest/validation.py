"""File-level validation for strict loads, which reject invalid files instead of storing nulls."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, expr

from ourives.feeds import Feed
from ourives.sources.landing import is_malformed

FILE_STATUS_SCHEMA = "file_name string, status string, records bigint"
ACCEPTED = "loaded"
UNREADABLE = "unreadable"


def validate_files(layouts: DataFrame, records: DataFrame, feed: Feed) -> DataFrame:
    """Return each file's validation status and record count. The first matching status applies.

    - `missing_column`: the header lacks a declared column.
    - `bad_field_count`: a line has more or fewer fields than the header.
    - `bad_value`: a number or date cannot be parsed.
    - `loaded`: all checks passed.
    """
    has_bad_value = reduce(
        or_, (is_malformed(feed, name) for name in feed.typed_columns)
    )
    file_stats = records.groupBy("file_name").agg(
        expr("count(*) AS records"),
        expr("bool_or(size(fields) != width) AS ragged"),
        bool_or(has_bad_value).alias("unreadable"),
    )
    return layouts.join(file_stats, "file_name", "left").selectExpr(
        "file_name",
        f"""CASE WHEN exists(places, place -> place IS NULL) THEN 'missing_column'
                 WHEN ragged THEN 'bad_field_count'
                 WHEN unreadable THEN 'bad_value'
                 ELSE '{ACCEPTED}' END AS status""",
        "coalesce(records, 0) AS records",
    )
