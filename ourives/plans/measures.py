"""Business metric definitions shared by full rebuilds, incremental refreshes and streaming jobs.

Every published metric is derived from additive totals that support retractions. Averages are
tracked as a sum and a count until the final projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from ourives.feeds import SUPORTE, VENDAS, Feed
from ourives.operators.frames import summarize

MONEY_TYPE = "decimal(20,2)"


class TypedExpression(NamedTuple):
    """A SQL expression over a clean fact row, and the type of its output column."""

    expression: str
    sql_type: str = "bigint"


SALES_TOTALS = {
    "qtd_vendas": TypedExpression("1"),
    "qtd_itens": TypedExpression("bigint(quantidade)"),
    "receita_total": TypedExpression("valor_total", MONEY_TYPE),
}

TICKET_TOTALS = {
    "qtd_chamados": TypedExpression("1"),
    "minutes": TypedExpression("bigint(tempo_resolucao)"),
    "timed_tickets": TypedExpression("int(tempo_resolucao IS NOT NULL)"),
    "rating_points": TypedExpression("bigint(satisfacao_cliente)"),
    "rated_tickets": TypedExpression("int(satisfacao_cliente IS NOT NULL)"),
}

MEAN_SALE = "double(receita_total) / nullif(qtd_vendas, 0)"
MEAN_MINUTES = "minutes / nullif(timed_tickets, 0)"
MEAN_RATING = "rating_points / nullif(rated_tickets, 0)"


def money_sql(amount: str) -> str:
    """Return SQL that casts an amount to `MONEY_TYPE`, replacing null with 0."""
    return f"CAST(coalesce({amount}, 0) AS {MONEY_TYPE})"


def column_types(exprs: Mapping[str, TypedExpression]) -> dict[str, str]:
    return {name: expr.sql_type for name, expr in exprs.items()}


def fact_sum_exprs(totals: Mapping[str, TypedExpression]) -> list[str]:
    """Return SQL aggregates that compute each total from clean fact rows."""
    return [
        _sum_sql(expr.expression, name, expr.sql_type) for name, expr in totals.items()
    ]


def signed_delta_exprs(totals: Mapping[str, TypedExpression]) -> list[str]:
    """Return SQL for a fact row's delta to each total, negated for retractions (`withdrawn`)."""
    return [
        f"IF(withdrawn, -{expr.expression}, {expr.expression}) AS {name}"
        for name, expr in totals.items()
    ]


def total_sum_exprs(totals: Mapping[str, TypedExpression]) -> list[str]:
    """Return SQL aggregates that sum the existing columns named in `totals`."""
    return [_sum_sql(name, name, expr.sql_type) for name, expr in totals.items()]


def _sum_sql(expression: str, name: str, sql_type: str) -> str:
    return f"CAST(coalesce(sum({expression}), 0) AS {sql_type}) AS {name}"


@dataclass(frozen=True)
class Mart:
    """A gold aggregate table built from one feed's clean facts.

    Attributes:
        groups: The grouping columns that define the table's grain.
        totals: The measures summed per group. The first is the group's fact count.
        figures: The published metrics, as SQL expressions over the totals.
    """

    name: str
    feed: Feed
    groups: Mapping[str, TypedExpression]
    totals: Mapping[str, TypedExpression]
    figures: Sequence[str]

    @property
    def grouping(self) -> list[str]:
        """SQL expressions that derive the grouping keys from a clean fact row."""
        return [f"{expr.expression} AS {name}" for name, expr in self.groups.items()]

    def present(self, totals_df: DataFrame) -> DataFrame:
        """Compute the published metrics from per-group totals."""
        return totals_df.selectExpr(*self.groups, *self.figures)

    def build(self, facts: DataFrame) -> DataFrame:
        return self.present(
            summarize(facts, self.grouping, *fact_sum_exprs(self.totals))
        )


VENDAS_PRODUTO = Mart(
    name="gold_vendas_produto",
    feed=VENDAS,
    groups={
        "ano": TypedExpression("year(data_venda)", "int"),
        "mes": TypedExpression("month(data_venda)", "int"),
        "produto": TypedExpression("produto", "string"),
    },
    totals=SALES_TOTALS,
    figures=(
        "qtd_vendas",
        "qtd_itens",
        "receita_total",
        f"{MEAN_SALE} AS ticket_medio",
    ),
)

SUPORTE_TIPO = Mart(
    name="gold_suporte_tipo",
    feed=SUPORTE,
    groups={
        "tipo_problema": TypedExpression("tipo_problema", "string"),
        "canal": TypedExpression("canal", "string"),
    },
    totals=TICKET_TOTALS,
    figures=(
        "qtd_chamados",
        f"{MEAN_MINUTES} AS tempo_medio_resolucao",
        f"{MEAN_RATING} AS satisfacao_media",
    ),
)
