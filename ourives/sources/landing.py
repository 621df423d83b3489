"""Read a feed's CSV files from the shared landing folder.

Spark's CSV source maps columns to one schema by position, so it silently swaps the values of a
file whose columns are reordered. Instead, this module streams the paths of new files and reads
each batch as text lines. This lets large files be split across tasks, each line be parsed with
its own file's header, and unreadable files be isolated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from enum import Enum

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, monotonically_increasing_id

from ourives.feeds import Feed
from ourives.functions import csv
from ourives.sources.file_names import has_codec_extension, original_name_sql
from ourives.storage import files


class Routing(Enum):
    """Rule for routing a file to a feed by file name. Both rules are case-sensitive."""

    GLOB = "glob"
    """The name starts with the feed's name and ends in `.csv`."""

    PREFIX = "prefix"
    """The name starts with the feed's name, whatever it ends in."""

    @property
    def suffix(self) -> str:
        return ".csv" if self is Routing.GLOB else ""

    def pattern(self, feed: Feed) -> str:
        """Return the rule as a glob, which Spark applies during file listing."""
        return f"{feed.name}*{self.suffix}"

    def condition(self, feed: Feed) -> str:
        """Return the rule as a SQL predicate on `file_name`."""
        return f"startswith(file_name, '{feed.name}') AND endswith(file_name, '{self.suffix}')"


def stream_files(
    spark: SparkSession, folder: str, pattern: str, max_files: int
) -> DataFrame:
    """Stream the `path` of each non-empty file matching `pattern`, up to `max_files` per batch."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.options(
        pathGlobFilter=pattern,
        maxFilesPerTrigger=max_files,
        # By default a file is ignored if its timestamp is a week older than the newest one.
        maxFileAge="36500d",
        # Without this, a name with a glob character makes Spark list the rest of its batch twice.
        recursiveFileLookup=True,
    )
    return reader.load(files.escape_glob(folder), "binaryFile", schema).select("path")


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    reader = spark.read.format("text").option("lineSep", "\n")
    return reader.load([files.escape_glob(path) for path in paths]).selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )


def find_unreadable_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Find files with non-retryable read errors: a colon in the name, or failed decompression."""
    names = {path: path.rpartition("/")[2] for path in paths}
    colon_paths = [path for path, name in names.items() if ":" in name]
    codec_paths = [
        path
        for path, name in names.items()
        if ":" not in name and has_codec_extension(name)
    ]
    return colon_paths + _find_undecodable_files(spark, codec_paths)


def _find_undecodable_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Read the files together, recursively bisecting on failure to isolate the undecodable ones."""
    try:
        if paths:
            read_lines(spark, paths).count()
        return []
    except Py4JJavaError as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
    if len(paths) == 1:
        return list(paths)
    return _find_undecodable_files(spark, paths[::2]) + _find_undecodable_files(
        spark, paths[1::2]
    )


def number_lines(batch: DataFrame) -> DataFrame:
    """Drop blank lines from a micro-batch and assign a `line_id` to the rest.

    IDs increase within each file split. A micro-batch's splits are fixed, so IDs are deterministic
    across recomputations, including task retries.
    """
    lines = batch.withColumn("line", csv.strip_carriage_return("line")).where(
        "trim(line) != ''"
    )
    return lines.withColumn("line_id", monotonically_increasing_id())


@contextmanager
def file_headers(lines: DataFrame, file_count: int) -> Iterator[DataFrame]:
    """Yield a cached DataFrame with the `file_name`, `header` and `header_id` per non-blank file.

    Only the first split of each file is scanned, unless one of those splits is entirely blank.
    """
    headers = _extract_headers(lines.where("split_start = 0")).persist()
    try:
        if headers.count() < file_count:
            headers.unpersist()
            headers = _extract_headers(lines).persist()
        yield headers
    finally:
        headers.unpersist()


def _extract_headers(lines: DataFrame) -> DataFrame:
    first_lines = lines.groupBy("uri").agg(
        expr("min(struct(split_start, line_id, line)) AS first")
    )
    return with_header(first_lines, "first.line").selectExpr(
        "uri",
        f"{original_name_sql('uri')} AS file_name",
        "first.line_id AS header_id",
        "header",
    )


def with_header(df: DataFrame, header_expr: str) -> DataFrame:
    """Add `header`: the column names parsed from the SQL expression `header_expr`."""
    raw_headers = df.withColumn("header", csv.split_fields(header_expr))
    return raw_headers.withColumn("header", csv.parse_header("header"))


def with_layout(headers: DataFrame, feed: Feed) -> DataFrame:
    """Replace `header` with its `width` and the 1-based positions (`places`) of feed columns."""
    positions = ", ".join(
        f"int(nullif(array_position(header, '{name}'), 0))" for name in feed.columns
    )
    layout = headers.selectExpr(
        "*", "size(header) AS width", f"array({positions}) AS places"
    )
    return layout.drop("header")


def parse_fields(records: DataFrame, feed: Feed) -> DataFrame:
    """Split each `line` into `fields` and extract the feed's columns as strings using `places`.

    Missing or empty fields become null.
    """
    raw_fields = records.withColumn("fields", csv.split_fields("line")).selectExpr(
        "*",
        *(
            f"get(fields, places[{i}] - 1) AS {name}"
            for i, name in enumerate(feed.columns)
        ),
    )
    return raw_fields.withColumns(
        {name: csv.parse_field(name) for name in feed.columns}
    )


def cast_feed_columns(feed: Feed) -> list[Column]:
    """Cast the string columns produced by `parse_fields` to the feed's declared types."""
    return [
        csv.try_cast_field(name, sql_type).alias(name)
        for name, sql_type in feed.columns.items()
    ]


def is_header_sql(feed: Feed) -> str:
    """Return a SQL predicate for whether `header` contains any of the feed's column names.

    A first line with none of them is treated as data or noise.
    """
    return f"arrays_overlap(header, array({', '.join(map(repr, feed.columns))}))"


def find_extra_column_positions(headers: DataFrame, feed: Feed) -> DataFrame:
    """Map undeclared columns to their positions (`extra_places`) for each `uri` that has any."""
    extra_names = (
        f"array_except(header, array('', {', '.join(map(repr, feed.columns))}))"
    )
    positions = "transform(names, name -> int(array_position(header, name)))"
    with_extra_names = headers.where(is_header_sql(feed)).selectExpr(
        "*", f"{extra_names} AS names"
    )
    return with_extra_names.where("size(names) > 0").selectExpr(
        "uri", f"map_from_arrays(names, {positions}) AS extra_places"
    )


def extract_extra_values() -> Column:
    """Return the non-empty `fields` at a record's `extra_places`, keyed by column name."""
    return csv.fields_by_name("fields", "extra_places")


def is_malformed(feed: Feed, column: str) -> Column:
    """Check whether a parsed field is non-null but cannot be cast to its column's type."""
    return isnotnull(column) & csv.try_cast_field(column, feed.columns[column]).isNull()
