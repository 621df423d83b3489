"""Models beat simple baselines on held-out data, never see it, and cope with odd input."""

from collections import Counter, defaultdict
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import collect_list, expr

from ourives.feeds import VENDAS
from ourives.models import jobs
from ourives.models.churn import predict_churn
from ourives.models.demand import forecast_demand
from ourives.models.recommendations import recommend
from ourives.models.satisfaction import predict_ratings
from ourives.models.segments import MEASURES
from ourives.plans.clean import CleanData
from ourives.session import concurrently
from ourives.sources.bronze import Bronze
from tests.awkward import write_awkward_tables
from tests.patterned import write_patterned_tables
from tests.support import (
    make_dataframe,
    query_clean_data,
    collect_sorted_rows,
    sample_dir,
    write_tables,
)

CUTOFF_DATE = date(2024, 10, 1)


@pytest.fixture(scope="module", params=["patterned", "sf0.01"])
def sample(request, tmp_path_factory):
    if request.param == "patterned":
        return write_patterned_tables(tmp_path_factory.mktemp("patterned"))
    return sample_dir(request.param)


class DataBeforeCutoff(CleanData):
    def candidates(self, feed):
        rows = super().candidates(feed)
        return rows.where(f"data_venda < '{CUTOFF_DATE}'") if feed is VENDAS else rows


def table(result):
    return pd.DataFrame(collect_sorted_rows(result), columns=result.columns)


@pytest.fixture(scope="module")
def results(spark, sample):
    """Every model's scores, and its blind scores from input without what it must not learn from."""
    bronze = Bronze.from_folder(spark, sample)
    earlier = DataBeforeCutoff(bronze)
    spoiled = CleanData(bronze).suporte.selectExpr(
        "* EXCEPT (satisfacao_cliente)",
        "IF(id_interacao % 5 = 0, 1, satisfacao_cliente) AS satisfacao_cliente",
    )
    history = earlier.vendas.where("data_venda <= '2024-06-30'").repartition(3)
    runs = {
        "segments": partial(jobs.customer_segments, spark, sample),
        "churn": partial(jobs.churn_prediction, spark, sample),
        "blind churn": partial(predict_churn, earlier, CUTOFF_DATE),
        "ratings": partial(jobs.satisfaction_prediction, spark, sample),
        "blind ratings": partial(predict_ratings, spoiled),
        "forecast": partial(jobs.product_demand_forecast, spark, sample),
        "blind forecast": partial(forecast_demand, earlier.vendas, CUTOFF_DATE),
        "picks": partial(jobs.product_recommendations, spark, sample),
        "blind picks": partial(recommend, history),
        # One default block holds the whole catalogue, while most of these are skipped.
        "picks in small blocks": partial(recommend, history, block_size=40),
    }
    return dict(zip(runs, map(table, concurrently(spark, runs.values()))))


def area_under_roc(outcomes, scores):
    positives = outcomes.sum()
    ranks_above_least = scores.rank()[outcomes].sum() - positives * (positives + 1) / 2
    return ranks_above_least / (positives * (~outcomes).sum())


def test_segments_are_tighter_than_revenue_bands(results, sample):
    customers = results["segments"]
    assert [(len(customers),)] == query_clean_data(
        sample, "SELECT count(*) FROM clientes"
    )
    logs = np.log1p(customers[list(MEASURES)].astype(float))
    points = (logs - logs.mean()) / logs.std()

    def spread(groups):
        return (
            ((points - points.groupby(groups).transform("mean")) ** 2).to_numpy().sum()
        )

    bands = pd.qcut(logs.receita_total.rank(method="first"), 5, labels=False)
    assert spread(customers.segment) < 0.9 * spread(bands)
    means = points.groupby(customers.segment).mean().to_numpy()
    nearest = ((points.to_numpy()[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == customers.segment).mean() >= 0.95


def test_churn_beats_recency_without_seeing_later_sales(results, sample):
    buyers = results["churn"]
    assert list(buyers.iloc[:, :3].itertuples(index=False)) == query_clean_data(
        sample,
        f"""SELECT id_cliente,
                DATE '{CUTOFF_DATE}' - max(data_venda) FILTER (data_venda < '{CUTOFF_DATE}') AS recency,
                NOT bool_or(data_venda BETWEEN '{CUTOFF_DATE}' AND '2024-12-31')
            FROM vendas GROUP BY 1 HAVING recency IS NOT NULL ORDER BY 1""",
    )
    churned = buyers.churned
    probability = buyers.churn_probability
    assert area_under_roc(churned, probability) > area_under_roc(
        churned, buyers.recency_days
    )
    assert ((probability - churned) ** 2).mean() < 0.6 * churned.var()

    blind = results["blind churn"]
    np.testing.assert_allclose(blind.churn_probability, probability, atol=1e-6)


def test_ratings_beat_the_mean_without_seeing_test_tickets(results):
    tickets = results["ratings"]
    rating = tickets.satisfacao_cliente
    usage = tickets.usage
    assert ((usage == "unrated") == ~rating.between(1, 5)).all()
    assert (
        (usage == "test") == (rating.between(1, 5) & (tickets.id_interacao % 5 == 0))
    ).all()

    def error(predicted):
        return np.sqrt(((predicted - rating)[usage == "test"] ** 2).mean())

    assert error(tickets.predicted_rating) < 0.7 * error(
        rating[usage == "train"].mean()
    )

    blind = results["blind ratings"]
    np.testing.assert_allclose(
        blind.predicted_rating, tickets.predicted_rating, atol=1e-6
    )


def test_forecast_beats_the_last_quarter_without_seeing_later_sales(results, sample):
    forecast = results["forecast"]
    exact = query_clean_data(
        sample,
        f"""SELECT produto, 2024, mes,
                sum(IF(year(data_venda) = 2024 AND month(data_venda) = mes, quantidade, 0)),
                sum(IF(data_venda BETWEEN '2024-07-01' AND '2024-09-30', quantidade, 0)) / 3
            FROM (SELECT *, unnest([10, 11, 12]) AS mes FROM vendas)
            GROUP BY produto, mes HAVING min(data_venda) < '{CUTOFF_DATE}' ORDER BY produto, mes""",
    )
    assert list(forecast.iloc[:, :4].itertuples(index=False)) == [
        row[:4] for row in exact
    ]
    naive_error = sum(abs(actual - naive) for *_, actual, naive in exact)
    assert (
        forecast.forecast_items - forecast.qtd_itens
    ).abs().sum() < 0.9 * naive_error

    blind = results["blind forecast"]
    np.testing.assert_allclose(blind.forecast_items, forecast.forecast_items)


def test_recommendations_are_new_and_beat_the_best_sellers(results, sample):
    earlier = defaultdict(set)
    later = defaultdict(set)
    for customer, product, is_history in query_clean_data(
        sample, "SELECT id_cliente, produto, data_venda < '2024-07-01' FROM vendas"
    ):
        (earlier if is_history else later)[customer].add(product)
    buyers = Counter(product for products in earlier.values() for product in products)
    best_sellers = sorted(buyers, key=lambda product: (-buyers[product], product))

    picks = results["picks"].groupby("id_cliente").agg(list)
    assert set(picks.index) == set(earlier)
    hits = baseline = 0
    for customer, slots, products, scores in picks.itertuples():
        assert slots == [1, 2, 3, 4, 5]
        assert scores == sorted(scores, reverse=True)
        assert len(set(products) & buyers.keys() - earlier[customer]) == 5
        hits += len(later[customer].intersection(products))
        unbought = [
            product for product in best_sellers if product not in earlier[customer]
        ]
        baseline += len(later[customer].intersection(unbought[:5]))
    assert hits > 2 * baseline
    assert results["blind picks"].equals(results["picks"])


def test_skipping_the_long_tail_changes_no_recommendation(results):
    assert results["picks in small blocks"].equals(results["picks"])


def test_recommendations_run_short_only_with_the_catalogue(spark):
    products = ["", *"abcdefg"]
    owned = {1: products, 2: products[:6], 2**63 - 1: ["g", "g"]}
    rows = [
        (customer, product) for customer, basket in owned.items() for product in basket
    ]
    history = make_dataframe(spark, rows, id_cliente="bigint", produto="string")
    picks = (
        table(recommend(history, block_size=3)).groupby("id_cliente").produto.agg(set)
    )
    assert 1 not in picks
    assert picks[2] == {"f", "g"}
    assert len(picks[2**63 - 1] - {"g"}) == 5


def test_blocks_lose_no_pick_and_every_product_has_its_own_factor(spark):
    labels = spark.range(3000).selectExpr("concat('p', id) AS label")
    buckets = labels.groupBy(expr("pmod(xxhash64(label), 262144)")).agg(
        collect_list("label")
    )
    alike = next(found for _, found in sorted(buckets.collect()) if len(found) > 1)
    kinds = [[f"{kind}-{place}" for place in range(8)] for kind in range(12)]
    kinds[0][0], kinds[1][0] = alike[:2]
    expected = [
        (customer, kinds[customer % 12][customer // 12 % 8]) for customer in range(960)
    ]
    rows = [
        (customer, product)
        for customer, missing in expected
        for product in kinds[customer % 12]
        if product != missing
    ]
    history = make_dataframe(spark, rows, id_cliente="bigint", produto="string")
    for block_size in (2, 100):
        picks = recommend(history, 1, block_size)
        assert collect_sorted_rows(picks.select("id_cliente", "produto")) == expected


def test_issue_types_share_no_effect_however_many_there_are(spark):
    tickets = spark.range(40_000).selectExpr(
        "id AS id_interacao",
        "'Chat' AS canal",
        "concat('issue ', id DIV 40) AS tipo_problema",
        "10 AS tempo_resolucao",
        "IF(id DIV 40 % 2 = 0, 1, 5) AS satisfacao_cliente",
    )
    rated = predict_ratings(tickets)
    assert rated.where("abs(predicted_rating - satisfacao_cliente) > 1").isEmpty()


def write_one_row_each(folder):
    lineage = ("a.csv", "2024-01-01")
    return write_tables(
        folder,
        bronze_clientes=[
            (1, "", None, "1990-01-01", None, None, "2020-01-01", *lineage)
        ],
        bronze_vendas=[(1, 1, "2024-01-01", "Chá", 1, "2.00", *lineage)],
        bronze_suporte=[(1, 1, None, "Troca", None, 4, *lineage)],
    )


@pytest.mark.parametrize(
    "write", [write_tables, write_one_row_each, write_awkward_tables]
)
def test_scores_stay_in_range_on_odd_input(spread_spark, tmp_path, write):
    data_dir = write(tmp_path)
    ranges = {
        jobs.customer_segments: (0, 4),
        jobs.churn_prediction: (0, 1),
        jobs.satisfaction_prediction: (1, 5),
        jobs.product_demand_forecast: (0, 1e30),
        jobs.product_recommendations: (-1e30, 1e30),
    }

    def check(job):
        lowest, highest = ranges[job]
        scores = [row[-1] for row in collect_sorted_rows(job(spread_spark, data_dir))]
        assert all(lowest <= score <= highest for score in scores), job.__name__

    concurrently(spread_spark, [partial(check, job) for job in ranges])
