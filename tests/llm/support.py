"""Helpers for small synthetic corpora, and edge-case rows that every operator must handle."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ourives.specification import duckdb_sql
from tests.support import make_dataframe

_SYLLABLES = (
    "ba be bi bo ka ke ki ko la le li lo ma me mi mo ra re ri ro sé ño tü".split()
)
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "spans score start length piece offset ids row key digest member family block words seed "
    "kept guilty shard n_words toxicity others sums number"
).split()


def generate_text(num_words: int, seed: int) -> str:
    rng = Random(seed)
    word_syllables = (
        rng.choices(_SYLLABLES, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "one"),
    (None, generate_text(20, 1)),
    (5, generate_text(30, 2)),
    (5, generate_text(30, 2)),
    (6, generate_text(9, 3)),
    (6, generate_text(9, 4)),
    (-(2**62), "😀 \x00 İß    <|endoftext|>"),
    (2**62, generate_text(60_000, 5)),
    (7, "z" * 50_000),
]


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a three-partition DataFrame with `doc_id`, `text` and the `CONFLICTING_COLUMNS`."""
    docs = make_dataframe(spark, rows, doc_id="bigint", text="string").repartition(3)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs")))


def load_sample_texts(data_dir: str) -> dict[int, str]:
    columns = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


def run_reference_sql(data_dir: str, table: str, query_name: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return sorted(connection.sql(duckdb_sql(query_name)).fetchall())
