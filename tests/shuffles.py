"""Helpers for measuring how many rows a query shuffles."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ourives.sources.bronze import Bronze
from tests.support import write_tables

SALES = 20_000


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute `df` and count the rows written by shuffles that include `column`, even if nested."""
    df.collect()
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange" and column in node.schema().catalogString()
    )


def make_large_bronze(spark: SparkSession, output_dir: Path) -> Bronze:
    """Write bronze tables and load them in a session that won't broadcast customers or sales."""
    # All customer and sales records are synthetic.
    first_load = ("a.csv", "2024-01-02")
    later_load = ("b.csv", "2024-01-03")
    customers = [
        (n, "Ana", "F", "1990-01-01", "X", "SP", "2020-01-01", *first_load)
        for n in range(9980)
    ]
    sales = [
        (n, n % 10_000, "2024-01-01", "Chá", 1, "2.00", *first_load)
        for n in range(SALES)
    ]
    sales += [(n, -n, "2024-01-01", "Chá", 2, "4.00", *later_load) for n in range(10)]
    sales += [
        (n, n, "2024-01-01", "Chá", 1, "3.00", *first_load) for n in range(100, 300)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    data_dir = write_tables(output_dir, bronze_clientes=customers, bronze_vendas=sales)
    return Bronze.from_folder(session, data_dir)


def _walk_plan(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for index in range(node.children().size()):
        yield from _walk_plan(node.children().apply(index))
