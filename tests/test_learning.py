"""Tests for the ML models: holdout performance, data leakage and edge-case inputs."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcart.learning import queries
from starcart.learning.forecast import forecast_revenue
from starcart.learning.recommend import recommend_products
from starcart.learning.repeat_purchase import predict_repeat_purchase
from starcart.model.shop import Shop
from tests.support import (
    assert_same_rows,
    cart,
    make_df,
    line,
    rows,
    settings,
    sorted_rows,
    write_shop,
)

EDGE_CASE_CUTOFF = date(2026, 4, 30)


def report(spark, output_dir):
    return spark.read.parquet(f"{output_dir}/report")


@pytest.mark.parametrize("shop", ["medium_shop", "large_shop"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, shop, tmp_path):
    result_df = queries.forecast_category_revenue(
        spark, request.getfixturevalue(shop), str(tmp_path)
    )
    forecast, baseline, actual = np.array(
        rows(result_df, "forecast", "baseline", "faturamento")
    ).T
    rmse = [
        math.sqrt(np.mean((predicted - actual) ** 2))
        for predicted in (forecast, baseline)
    ]
    assert rmse[0] < rmse[1] and forecast.min() >= 0
    assert rows(report(spark, tmp_path))[0] == pytest.approx(rmse)


def test_forecast_gives_sales_older_than_a_year_lower_nonzero_weight(spark):
    peak_ages = {"steady": None, "old peak": 500, "recent peak": 10}
    sales = [
        (
            product,
            EDGE_CASE_CUTOFF - timedelta(age),
            5_000.0 if age == peak_age else 100.0,
        )
        for product, peak_age in enumerate(peak_ages.values())
        for age in range(100 * 7)
    ]
    lines_df = make_df(
        spark, "produto_id long, data_pedido date, valor_liquido double", sales
    )
    products_df = make_df(
        spark, "produto_id long, categoria string", enumerate(peak_ages)
    )
    result_df = forecast_revenue(lines_df, products_df, EDGE_CASE_CUTOFF).rows
    means = dict(rows(result_df.groupBy("categoria").agg(F.avg("forecast"))))
    old_effect, recent_effect = (
        abs(means[name] - means["steady"]) for name in ("old peak", "recent peak")
    )
    assert (
        means["steady"] == pytest.approx(100, abs=0.1)
        and 1 < old_effect < recent_effect
    )


def test_forecast_reports_actuals_without_leaking_future_sales(spark, odd_shop):
    shop = Shop(spark, odd_shop)
    lines_df = shop.dated_lines()
    products_df = shop.products()
    revenue_cents = Counter()
    sales = rows(
        lines_df.join(products_df, "produto_id"),
        "categoria",
        "data_pedido",
        "valor_liquido",
    )
    for category, day, net in sales:
        revenue_cents[category, (day - EDGE_CASE_CUTOFF).days] += round(
            100 * (net or 0)
        )
    expected = [
        (
            category,
            day,
            revenue_cents[category, -(-day % 7)] / 100,
            revenue_cents[category, day] / 100,
        )
        for category in {category for category, day in revenue_cents if day <= 0}
        for day in range(1, 29)
    ]

    full_df = forecast_revenue(lines_df, products_df, EDGE_CASE_CUTOFF).rows
    train_only = forecast_revenue(
        lines_df.filter(F.col("data_pedido") <= EDGE_CASE_CUTOFF),
        products_df,
        EDGE_CASE_CUTOFF,
    )

    day = F.datediff("data", F.lit(EDGE_CASE_CUTOFF))
    assert_same_rows(
        rows(full_df, "categoria", day, "baseline", "faturamento"), expected
    )
    assert_same_rows(
        rows(full_df.drop("faturamento")), rows(train_only.rows.drop("faturamento"))
    )


def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(
    spark, medium_shop, tmp_path
):
    result_df = queries.predict_repeat_purchase(spark, medium_shop, str(tmp_path))
    probs, labels = np.array(rows(result_df, "probability", "bought_again")).T
    auc = (np.sign(probs[labels == 1, None] - probs[None, labels == 0]).mean() + 1) / 2
    assert auc >= 0.8 and abs(probs.mean() - labels.mean()) <= 0.05
    assert rows(report(spark, tmp_path), "auc") == [(pytest.approx(auc, abs=1e-3),)]


def test_repeat_purchase_probabilities_ignore_orders_after_cutoff(spark, odd_shop):
    orders_df = Shop(spark, odd_shop).dated_orders()
    full_probs, train_only_probs = (
        dict(
            rows(
                predict_repeat_purchase(df, EDGE_CASE_CUTOFF).rows,
                "cliente_id",
                "probability",
            )
        )
        for df in (
            orders_df,
            orders_df.filter(F.col("data_pedido") <= EDGE_CASE_CUTOFF),
        )
    )
    assert (
        full_probs == pytest.approx(train_only_probs)
        and len(set(full_probs.values())) > 1
    )


def test_recommendations_beat_popularity_baseline(spark, medium_shop, tmp_path):
    queries.recommend_products(spark, medium_shop, str(tmp_path))
    (_, baseline_hits, baseline_coverage), (_, hits, coverage) = sorted_rows(
        report(spark, tmp_path)
    )
    assert hits > baseline_hits and coverage >= 2 * baseline_coverage


@pytest.mark.parametrize("name", ["odd_shop", "small_shop"])
def test_recommendations_match_brute_force_top_k(spark, request, name):
    shop = Shop(spark, request.getfixturevalue(name))
    smoothing = 4.0
    lines_df = shop.dated_lines()
    products_df = shop.products()
    catalog = rows(products_df, "produto_id", "categoria")
    categories = {
        product: (category or "").strip().lower() for product, category in catalog
    }
    purchases = defaultdict(set)
    for customer, product, day in rows(
        lines_df, "cliente_id", "produto_id", "data_pedido"
    ):
        if customer is not None and product in categories and day <= EDGE_CASE_CUTOFF:
            purchases[customer].add(product)
    buyer_counts = Counter(
        product for purchased in purchases.values() for product in purchased
    )
    category_sales = Counter(categories[product] for product in buyer_counts.elements())

    def compute_score(customer, product):
        category_purchases = sum(
            categories[item] == categories[product] for item in purchases[customer]
        )
        prior = category_sales[categories[product]] / buyer_counts.total()
        affinity = (category_purchases + smoothing * prior) / (
            len(purchases[customer]) + smoothing
        )
        return affinity * buyer_counts[product] / category_sales[categories[product]]

    actual_scores = defaultdict(list)
    result_df = recommend_products(
        lines_df, products_df, EDGE_CASE_CUTOFF, smoothing=smoothing
    ).rows
    for customer, rank, product, score in sorted_rows(result_df):
        actual_scores[customer].append(score)
        assert product not in purchases[customer] and rank == len(
            actual_scores[customer]
        )
        assert score == pytest.approx(compute_score(customer, product))
    for customer, purchased in purchases.items():
        candidate_scores = [
            compute_score(customer, item) for item in buyer_counts.keys() - purchased
        ]
        assert actual_scores[customer] == pytest.approx(
            sorted(candidate_scores, reverse=True)[:10]
        )


def test_segments_are_compact_and_independent_of_partitioning(
    spark, medium_shop, tmp_path
):
    result = sorted_rows(queries.segment_customers(spark, medium_shop, str(tmp_path)))
    labels = np.array([row[4] for row in result])
    features = np.log1p(np.maximum([row[1:4] for row in result], 0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()
    assert dict(rows(report(spark, tmp_path), "segment", "clientes")) == Counter(labels)
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert sorted_rows(queries.segment_customers(spark, medium_shop)) == result


def test_identical_customers_share_one_segment(spark, tmp_path):
    shop = write_shop(
        tmp_path,
        raw_carts=[cart(i, i, line(1, price=-3.0)) for i in range(3)],
        order_dates=[
            {"pedido_id": i, "data_pedido": EDGE_CASE_CUTOFF} for i in range(3)
        ],
    )
    assert rows(queries.segment_customers(spark, shop), "segment") == [(0,)] * 3


def test_category_classifier_meets_accuracy_threshold(spark, medium_shop, tmp_path):
    result_df = queries.predict_product_category(spark, medium_shop, str(tmp_path))
    is_correct = [
        label == pred for label, pred in rows(result_df, "label", "predicted") if label
    ]
    assert np.mean(is_correct) >= 0.85
    assert rows(report(spark, tmp_path)) == [
        (len(is_correct), pytest.approx(np.mean(is_correct)))
    ]


def test_category_classifier_has_no_label_leakage(spark, tmp_path):
    products = [
        {"id": 1, "title": "steel hammer", "category": "Tools "},
        {"id": 2, "title": "steel saw", "category": "tools"},
        {"id": 3, "title": "plush bear", "category": "one of a kind"},
        {"id": 4, "title": None, "category": " "},
    ]
    result_df = queries.predict_product_category(
        spark, write_shop(tmp_path, raw_products=products)
    )
    labels = ["tools", "tools", "one of a kind", None]
    assert [row[1:3] for row in sorted_rows(result_df)] == [
        (label, "tools") for label in labels
    ]
    assert all(0 < confidence <= 1 for (confidence,) in rows(result_df, "confidence"))

    single_product_shop = write_shop(tmp_path / "alone", raw_products=products[:1])
    assert rows(queries.predict_product_category(spark, single_product_shop)) == [
        (1, "tools", None, None)
    ]


def test_injected_anomalies_score_highest_with_expected_reasons(spark, tmp_path):
    inliers = [cart(i, 1, line(1, 1 + i % 2)) for i in range(10, 300)]
    outliers = [
        cart(1, 1, line(1, discount=95.0)),
        cart(2, 1, line(1, price=0.5)),
        cart(3, None, line(1, quantity=0)),
    ]
    products = [{"id": 1, "price": "10"}]
    shop = write_shop(
        tmp_path, raw_carts=inliers + outliers + inliers[:1] * 9, raw_products=products
    )
    top_scores_df = (
        queries.unusual_order_scores(spark, shop).orderBy(F.desc("score")).limit(3)
    )
    reasons = sorted_rows(top_scores_df, "pedido_id", "main_reason")
    assert reasons == [
        (1, "max_discount_pct"),
        (2, "max_price_gap_pct"),
        (3, "invalid_lines"),
    ]


def test_lower_tail_outliers_and_unpriced_orders_score_highest(spark, tmp_path):
    rng = np.random.default_rng(3)

    def make_inlier_line():
        return line(1, int(rng.integers(1, 5)), discount=rng.uniform(0, 20))

    inliers = [
        cart(n, 1, *(make_inlier_line() for _ in range(rng.integers(1, 6))))
        for n in range(9, 900)
    ]
    outliers = [
        cart(1, 1, line(1, 2, discount=-500.0)),
        cart(2, 1, line(1, None, None, None)),
    ]
    shop = write_shop(
        tmp_path, raw_carts=inliers + outliers, raw_products=[{"id": 1, "price": "10"}]
    )
    top_scores_df = (
        queries.unusual_order_scores(spark, shop).orderBy(F.desc("score")).limit(2)
    )
    reasons = sorted_rows(top_scores_df, "pedido_id", "main_reason")
    assert reasons == [(1, "min_discount_pct"), (2, "unpriced_lines")]


def test_identical_orders_have_zero_score_and_null_reason(spark, tmp_path):
    shop = write_shop(tmp_path, raw_carts=[cart(i, 1, line(1)) for i in range(3)])
    scores_df = queries.unusual_order_scores(spark, shop)
    assert rows(scores_df, "score", "main_reason") == [(0, None)] * 3


def test_all_edge_case_orders_have_finite_scores(spark, odd_shop):
    scores = sorted_rows(
        queries.unusual_order_scores(spark, odd_shop), "pedido_id", "score"
    )
    assert [row[:1] for row in scores] == sorted_rows(
        Shop(spark, odd_shop).orders(), "pedido_id"
    )
    assert all(0 <= score < math.inf for _, score in scores)
