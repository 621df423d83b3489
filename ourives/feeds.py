"""Schemas and validation rules for the three source feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Columns that bronze adds to every row: the source file and the load time in UTC.
LINEAGE_COLUMNS = {"arquivo_origem": "string", "updated": "timestamp_ntz"}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True, eq=False)
class Feed:
    """Definition of a CSV source feed for one record type.

    Attributes:
        name: The feed name, which is also the prefix of its file names.
        columns: The declared columns and their SQL types. The first is the business key.
        rules: The SQL conditions that a valid row must meet, keyed by rejection reason.
        label: The column that joins a fact to its dimension. None for customers.
        unlabelled: The rejection reason used when a deduplicated fact has a null label.
    """

    name: str
    columns: Mapping[str, str]
    rules: Mapping[str, str]
    label: str | None = None
    unlabelled: str | None = None

    @property
    def table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def clean_table(self) -> str:
        return f"silver_{self.name}"

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def attributes(self) -> list[str]:
        return list(self.columns)[1:]

    @property
    def text_columns(self) -> list[str]:
        return [name for name, sql_type in self.columns.items() if sql_type == "string"]

    @property
    def typed_columns(self) -> list[str]:
        return [name for name, sql_type in self.columns.items() if sql_type != "string"]

    @property
    def bronze_columns(self) -> dict[str, str]:
        return {**self.columns, **LINEAGE_COLUMNS}

    @property
    def validity(self) -> str:
        """The SQL predicate combining all rules. Evaluates to false or null for invalid rows."""
        return "(" + " AND ".join(self.rules.values()) + ")"

    @property
    def precedence(self) -> list[str]:
        """The columns that order a record's versions. Deduplication keeps the highest version.

        Rows in the same load share a load time, so the file name and then the values break ties.
        This makes the result deterministic regardless of row order and partitioning.
        """
        return ["updated", "arquivo_origem", *self.attributes]

    @property
    def version_columns(self) -> dict[str, str]:
        """The `precedence` columns and their types. A struct of them sorts in version order."""
        return {name: self.bronze_columns[name] for name in self.precedence}


CLIENTES = Feed(
    name="clientes",
    columns={
        "id_cliente": "bigint",
        "nome": "string",
        "sexo": "string",
        "data_nascimento": "date",
        "cidade": "string",
        "estado": "string",
        "data_cadastro": "date",
    },
    rules={
        "null_id": "id_cliente IS NOT NULL",
        "null_name": "nome IS NOT NULL",
        "null_birth_date": "data_nascimento IS NOT NULL",
        "null_signup_date": "data_cadastro IS NOT NULL",
    },
)

VENDAS = Feed(
    name="vendas",
    columns={
        "id_venda": "bigint",
        "id_cliente": "bigint",
        "data_venda": "date",
        "produto": "string",
        "quantidade": "int",
        "valor_total": "decimal(10,2)",
    },
    rules={
        "null_id": "id_venda IS NOT NULL",
        "null_customer": "id_cliente IS NOT NULL",
        "null_date": "data_venda IS NOT NULL",
        "bad_quantity": "quantidade > 0",
        "bad_amount": "valor_total > 0",
    },
    label="produto",
    unlabelled="null_product",
)

SUPORTE = Feed(
    name="suporte",
    columns={
        "id_interacao": "bigint",
        "id_cliente": "bigint",
        "canal": "string",
        "tipo_problema": "string",
        "tempo_resolucao": "int",
        "satisfacao_cliente": "int",
    },
    rules={
        "null_id": "id_interacao IS NOT NULL",
        "null_customer": "id_cliente IS NOT NULL",
    },
    label="tipo_problema",
    unlabelled="null_issue_type",
)

FEEDS = (CLIENTES, VENDAS, SUPORTE)
FACT_FEEDS = (VENDAS, SUPORTE)

# Cleaning doesn't range-check resolution times or ratings. Jobs apply these filters as needed.
VALID_RESOLUTION_TIME_SQL = "tempo_resolucao >= 0"
VALID_RATING_SQL = "satisfacao_cliente BETWEEN 1 AND 5"
