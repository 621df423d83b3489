"""Every job with an exact result matches its reference SQL query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from ourives.registry import JOBS
from ourives.specification import duckdb_sql
from tests.awkward import write_awkward_tables
from tests.support import assert_matches_sql, sample_dir, write_tables

# Jobs that must produce the same rows as another job, and so share its reference SQL.
EQUIVALENT_JOBS = {
    "gold_dim_cliente": "silver_clientes",
    "stream_clean_vendas": "silver_vendas",
    "stream_vendas_produto": "gold_vendas_produto",
    "stream_suporte_tipo": "gold_suporte_tipo",
    "stream_cliente_360": "gold_cliente_360",
}
# Samples, approximations and models have no exact expected result. Other modules test them.
INEXACT_JOBS = {
    "bronze_lineage_sample",
    "cliente_360_sample",
    "approx_distinct_buyers",
    "approx_hot_keys",
    "approx_revenue_rank",
    "approx_sale_quantiles",
    "fuzzy_customer_crosswalk",
    "fuzzy_customer_merge",
    "churn_prediction",
    "customer_segments",
    "product_demand_forecast",
    "product_recommendations",
    "satisfaction_prediction",
}


def pytest_generate_tests(metafunc):
    metafunc.parametrize("name", [name for name in JOBS if name not in INEXACT_JOBS])
    metafunc.parametrize("inputs", metafunc.config.getoption("inputs").split(","))


@pytest.fixture(scope="module")
def comparisons(request, spark, spread_spark, tmp_path_factory):
    """Yield a future for each selected comparison, keyed by job name and input dataset.

    The comparisons run concurrently because each one leaves most cores idle.
    """
    generated_dirs = {
        "awkward": write_awkward_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }

    def run_comparison(name, inputs):
        data_dir = generated_dirs.get(inputs) or sample_dir(inputs)
        result = JOBS[name](spread_spark if inputs == "awkward" else spark, data_dir)
        assert_matches_sql(
            result, data_dir, duckdb_sql(EQUIVALENT_JOBS.get(name, name))
        )

    cases = [
        (item.callspec.params["name"], item.callspec.params["inputs"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_comparison, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def test_job_matches_reference_sql(comparisons, name, inputs):
    comparisons[name, inputs].result()
