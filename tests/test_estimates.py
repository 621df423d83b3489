"""Tests that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from ourives.operators.sketches import heavy_hitters, with_approximate_rank
from ourives.reports import jobs
from tests.awkward import write_awkward_tables
from tests.support import (
    query_clean_data,
    collect_sorted_rows,
    sample_dir,
    write_tables,
)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return sample_dir("sf0.01")
    write = write_awkward_tables if request.param == "awkward" else write_tables
    return write(tmp_path_factory.mktemp(request.param))


def assert_ranks_are_close(value_rank_pairs, relative_error):
    values = sorted(value for value, _ in value_rank_pairs)
    for value, rank in value_rank_pairs:
        assert 1 <= rank <= len(values)
        assert (
            abs(rank - 1 - len(values) + bisect_right(values, value))
            <= relative_error * len(values) + 1
        )
    distinct = sorted(set(value_rank_pairs))
    assert len(distinct) == len(set(values))
    assert all(lower[1] >= higher[1] for lower, higher in zip(distinct, distinct[1:]))


def test_distinct_buyers(spark, data_dir):
    exact = query_clean_data(
        data_dir,
        """SELECT produto, year(data_venda) AS ano, count(*), count(DISTINCT id_cliente)
           FROM vendas GROUP BY CUBE (produto, ano) HAVING count(*) > 0 ORDER BY ALL NULLS FIRST""",
    )
    estimated = collect_sorted_rows(jobs.approx_distinct_buyers(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05
    )


def test_sale_quantiles(spark, data_dir):
    exact = query_clean_data(
        data_dir,
        """SELECT estado, year(data_venda), count(*), list(valor_total ORDER BY valor_total)
           FROM vendas JOIN clientes USING (id_cliente) GROUP BY ALL ORDER BY ALL NULLS FIRST""",
    )
    estimated = collect_sorted_rows(jobs.approx_sale_quantiles(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for row, (*_, count, amounts) in zip(estimated, exact):
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            assert value in amounts
            assert bisect_left(amounts, value) <= (quantile + 0.005) * count + 1
            assert bisect_right(amounts, value) >= (quantile - 0.005) * count - 1


def test_hot_keys(spark, data_dir):
    exact = query_clean_data(
        data_dir,
        """SELECT source, key, count(*), sum(count(*)) OVER (PARTITION BY source) FROM (
               SELECT 'bronze_vendas.id_cliente' AS source, id_cliente::text AS key
               FROM bronze_vendas
               UNION ALL SELECT 'bronze_vendas.produto', trim(produto, ' ') FROM bronze_vendas
               UNION ALL SELECT 'bronze_suporte.id_cliente', id_cliente::text FROM bronze_suporte
           ) WHERE key IS NOT NULL GROUP BY source, key""",
    )
    estimated = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(jobs.approx_hot_keys(spark, data_dir))
    }
    for source, key, count, total in exact:
        if (source, key) in estimated:
            assert count >= 0.001 * total
            assert estimated.pop((source, key)) == (
                pytest.approx(count, abs=0.001 * total),
                total,
            )
        else:
            assert count <= 0.002 * total
    assert not estimated


def test_revenue_rank(spark, data_dir):
    ranked = collect_sorted_rows(jobs.approx_revenue_rank(spark, data_dir))
    assert [row[:2] for row in ranked] == query_clean_data(
        data_dir,
        "SELECT id_cliente, sum(valor_total) FROM vendas GROUP BY ALL ORDER BY ALL",
    )
    assert_ranks_are_close([row[1:] for row in ranked], 0.005)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = """CASE WHEN id < 100000 THEN -1 WHEN id % 300 = 0 THEN -2 WHEN id % 700 = 1 THEN -3
                    ELSE id END"""
    result_df = heavy_hitters(spark.range(300_000, numPartitions=7), value_expr, 0.002)
    assert collect_sorted_rows(result_df) == [
        (-2, pytest.approx(666, abs=150), 300_000),
        (-1, pytest.approx(100_000, abs=150), 300_000),
    ]


def test_approximate_rank_with_one_third_of_rows_tied(spark):
    df = spark.range(30_000, numPartitions=7).selectExpr(
        "IF(id % 3 = 0, 15000, id) AS value"
    )
    assert_ranks_are_close(
        collect_sorted_rows(with_approximate_rank(df, "value", "rank", 0.005)), 0.005
    )
