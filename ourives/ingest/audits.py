"""Audits of archived landing files: routing, header drift, cast errors, duplicates, overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ourives.feeds import FEEDS, Feed
from ourives.operators.frames import summarize, union_all
from ourives.operators.joins import join_parent
from ourives.sources import landing
from ourives.sources.archive import with_lines
from ourives.sources.landing import Routing
from ourives.storage.scratch import materialize

# Each file is one archive row, so its lines are repartitioned in chunks to be parsed in parallel.
_LINES_PER_CHUNK = 1000


def file_routing(archive: DataFrame) -> DataFrame:
    """Return each file's feed under each routing rule, its size and its data line count."""
    return with_lines(archive).selectExpr(
        "file_name",
        f"{_feed_routing_sql(Routing.GLOB)} AS feed_by_glob",
        f"{_feed_routing_sql(Routing.PREFIX)} AS feed_by_prefix",
        "bigint(octet_length(file_text)) AS size_bytes",
        "bigint(greatest(size(lines) - 1, 0)) AS data_lines",
    )


def file_headers(archive: DataFrame, routing: Routing = Routing.GLOB) -> DataFrame:
    """Return `feed`, `file_name`, `arrived_at` and `header` for each routed file with a header."""
    routed_df = archive.selectExpr("*", f"{_feed_routing_sql(routing)} AS feed")
    first_lines = with_lines(routed_df.where("feed IS NOT NULL")).selectExpr(
        "feed", "file_name", "arrived_at", "explode(slice(lines, 1, 1)) AS line"
    )
    return landing.with_header(first_lines, "line").drop("line")


def header_drift(headers: DataFrame) -> DataFrame:
    """Return file counts, first occurrence and distinct position count per feed and column."""
    header_columns = headers.selectExpr(
        "*", "posexplode(header) AS (offset, column_name)"
    ).where("column_name != '' AND array_position(header, column_name) = offset + 1")
    column_stats = summarize(
        header_columns,
        ["feed", "column_name"],
        "count(*) AS files_with",
        "min(struct(arrived_at, file_name, offset)) AS first",
        "count(DISTINCT offset) AS positions",
    )
    declared_columns = ", ".join(
        f"'{feed.name}.{name}'" for feed in FEEDS for name in feed.columns
    )
    return column_stats.join(
        summarize(headers, ["feed"], "count(*) AS files"), "feed"
    ).selectExpr(
        "feed",
        "column_name",
        f"feed || '.' || column_name IN ({declared_columns}) AS declared",
        "files_with",
        "files - files_with AS files_without",
        "first.file_name AS first_file",
        "first.offset + 1 AS first_position",
        "positions",
    )


def cast_errors(archive: DataFrame, routing: Routing = Routing.GLOB) -> DataFrame:
    """Return each non-empty numeric or date value that would load as null, with its location."""
    return union_all(
        _find_feed_cast_errors(archive.where(routing.condition(feed)), feed)
        for feed in FEEDS
    )


def duplicate_files(archive: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file's content, ignoring those with no data lines.

    Ingestion tracks files by name, so `loads_twice` is true when this copy and an earlier one are
    routed to the same feed.
    """
    files_df = with_lines(archive).selectExpr(
        "struct(arrived_at, file_name) AS arrival",
        f"coalesce({_feed_routing_sql(Routing.GLOB)}, '') AS feed",
        "sha2(file_text, 256) AS digest",
        "bigint(size(lines) - 1) AS data_lines",
    )
    files_df = materialize(files_df).where("data_lines > 0")
    originals = summarize(files_df, ["digest"], "min(arrival) AS original")
    first_loads = summarize(files_df, ["digest", "feed"], "min(arrival) AS first_load")
    files_df = join_parent(
        files_df, originals, ["digest"], "inner", spread_by="arrival"
    )
    files_df = join_parent(
        files_df, first_loads, ["digest", "feed"], "inner", spread_by="arrival"
    )
    return files_df.where("arrival != original").selectExpr(
        "arrival.file_name",
        "original.file_name AS original_file",
        "data_lines",
        "feed != '' AND arrival != first_load AS loads_twice",
    )


def rewrite_changes(archive: DataFrame, rewrites: DataFrame) -> DataFrame:
    """Count the data lines kept, added and dropped in each overwritten file.

    Each file name is ingested only once, so bronze misses these changes until a reload.
    Duplicate lines are counted once per occurrence.
    """
    originals = archive.join(rewrites.select("file_name"), "file_name", "left_semi")
    file_versions = union_all(
        [
            originals.selectExpr("*", "false AS is_new"),
            rewrites.selectExpr("*", "true AS is_new"),
        ]
    )
    lines = with_lines(file_versions).selectExpr(
        "file_name", "is_new", "posexplode_outer(lines) AS (record_no, line)"
    )
    line_counts = summarize(
        lines,
        ["file_name", "line"],
        "count_if(record_no > 0 AND NOT is_new) AS before",
        "count_if(record_no > 0 AND is_new) AS after",
    )
    return summarize(
        line_counts,
        ["file_name"],
        "sum(least(before, after)) AS lines_kept",
        "sum(greatest(after - before, 0)) AS lines_added",
        "sum(greatest(before - after, 0)) AS lines_dropped",
    )


def _find_feed_cast_errors(feed_files: DataFrame, feed: Feed) -> DataFrame:
    error_flags = {
        f"bad_{name}": landing.is_malformed(feed, name) for name in feed.typed_columns
    }
    stack_args = ", ".join(
        f"'{name}', {name}, bad_{name}" for name in feed.typed_columns
    )
    stack_expr = f"stack({len(error_flags)}, {stack_args}) AS (column_name, raw_value, unreadable)"
    flagged_df = _parse_records(feed_files, feed).withColumns(error_flags)
    unpivoted_df = flagged_df.selectExpr("file_name", "record_no", stack_expr)
    return unpivoted_df.where("unreadable").drop("unreadable")


def _parse_records(feed_files: DataFrame, feed: Feed) -> DataFrame:
    """Parse data lines into `file_name`, a 1-based `record_no` and the feed columns as strings."""
    headers = landing.with_header(with_lines(feed_files), "get(lines, 0)")
    lines = (
        landing.with_layout(headers, feed)
        .selectExpr(
            "file_name", "places", "posexplode_outer(lines) AS (record_no, line)"
        )
        .where("record_no > 0")
        .repartition("file_name", expr(f"record_no div {_LINES_PER_CHUNK}"))
    )
    return landing.parse_fields(lines, feed).selectExpr(
        "file_name", "bigint(record_no) AS record_no", *feed.columns
    )


def _feed_routing_sql(routing: Routing) -> str:
    when_clauses = " ".join(
        f"WHEN {routing.condition(feed)} THEN '{feed.name}'" for feed in FEEDS
    )
    return f"CASE {when_clauses} END"
