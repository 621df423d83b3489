"""Run a job on large fact tables, where only the customer table is small enough to broadcast."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from ourives.operators import joins
from tests.shuffles import count_shuffled_rows
from tests.support import write_tables

FACTS = 20_000
CUSTOMERS = 50


def run_on_few_customers(
    job: Callable[[SparkSession, str], DataFrame], spark: SparkSession, folder: Path
) -> tuple[DataFrame, int]:
    """Return the job's result and the number of rows shuffled by its unknown-customer lookups."""
    # The customers, sales and tickets are synthetic test data.
    load_metadata = ("a.csv", "2024-01-02")
    customer = ("Ana", "F", "1990-01-01", "X", "SP", "2020-01-01")
    sale = ("2024-01-01", "Chá", 1)
    ticket = ("Chat", "Troca", 5, 4)
    fact_keys = [(n, _get_customer_id(n)) for n in range(FACTS)]
    data_dir = write_tables(
        folder,
        bronze_clientes=[(n, *customer, *load_metadata) for n in range(CUSTOMERS)],
        bronze_vendas=[
            (n, customer_id, *sale, "2.00" if n % 999 else "200.00", *load_metadata)
            for n, customer_id in fact_keys
        ],
        bronze_suporte=[
            (n, customer_id, *ticket, *load_metadata) for n, customer_id in fact_keys
        ],
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    with patch.object(joins, "materialize", wraps=joins.materialize) as materialize_spy:
        result = job(session, data_dir)
    return result, sum(
        count_shuffled_rows(call.args[0], "id_cliente")
        for call in materialize_spy.call_args_list
    )


def _get_customer_id(fact_id: int) -> int:
    """Return a skewed customer id: half the facts share one id, and a few get unknown ids."""
    return 1 if fact_id % 2 else fact_id % (CUSTOMERS + 5)
