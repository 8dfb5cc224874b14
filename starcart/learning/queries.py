"""Queries that fit models on a directory of raw tables and write a report to ``output/report``."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starcart.analytics.customers import build_customer_profiles
from starcart.learning import (
    ModelResult,
    categories,
    forecast,
    outliers,
    recommend,
    repeat_purchase,
    segments,
)
from starcart.model.sales import get_distinct_orders
from starcart.model.shop import Shop
from starcart.model.staging import explode_cart_products
from starcart.operators.spread import spread
from starcart.sources.scratch import new_scratch_path, write_table

log = logging.getLogger(__name__)

# Inclusive training cutoffs: 28 and 90 days before the end of the recorded history.
FORECAST_CUTOFF = date(2026, 5, 22)
PURCHASE_CUTOFF = date(2026, 3, 21)


def forecast_category_revenue(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = FORECAST_CUTOFF,
) -> DataFrame:
    """Return forecast and actual daily revenue per category for the four weeks after the cutoff."""
    shop = Shop(spark, data_dir)
    return _deliver(
        forecast.forecast_revenue(shop.dated_lines(), shop.products(), cutoff), output
    )


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = PURCHASE_CUTOFF,
) -> DataFrame:
    """Predict each customer's probability of ordering again within 90 days of the cutoff."""
    shop = Shop(spark, data_dir)
    orders = get_distinct_orders(shop.carts()).join(
        shop.raw("order_dates"), "pedido_id"
    )
    return _deliver(repeat_purchase.predict_repeat_purchase(orders, cutoff), output)


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = PURCHASE_CUTOFF,
) -> DataFrame:
    """Recommend ten products per customer, excluding those they had purchased by the cutoff."""
    shop = Shop(spark, data_dir)
    lines = explode_cart_products(shop.dated_carts())
    return _deliver(
        recommend.recommend_products(lines, shop.products(), cutoff), output
    )


def segment_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster customers with orders into five segments by recency, frequency and monetary value."""
    profiles = build_customer_profiles(Shop(spark, data_dir).dated_orders())
    return _deliver(segments.segment_customers(profiles), output)


def predict_product_category(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each product's category from its text fields, using leave-one-out training."""
    products = spread(Shop(spark, data_dir).products("description"))
    return _deliver(categories.predict_categories(products), output)


def unusual_order_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute an outlier score for each order from its size, prices and discounts, for review."""
    shop = Shop(spark, data_dir)
    return _deliver(
        outliers.score_orders(shop.lines_with_dates(), shop.products()), output
    )


def _deliver(result: ModelResult, output: str | None) -> DataFrame:
    path = f"{output or new_scratch_path(result.rows.sparkSession, 'model')}/report"
    report = write_table(result.report, path)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "model report in %s: %s", path, [row.asDict() for row in report.collect()]
        )
    return result.rows
