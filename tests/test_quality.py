"""Example-based tests for data quality checks and repairs."""

import numpy as np
from pyspark.sql import functions as F

from starcart.functions.money import total_money
from starcart.model.shop import Shop
from starcart.quality import queries, repairs
from starcart.reports import queries as reports
from tests.support import cart, line, rows, sorted_rows, write_shop


def test_coverage_reconciles_with_report_totals(spark, odd_shop):
    def sum_revenue(df):
        return rows(df.agg(total_money("faturamento")))

    coverage = queries.report_coverage(spark, odd_shop)
    coverage_by_report = {
        reports.sales_summary: coverage,
        reports.monthly_revenue: coverage.filter("dated"),
        reports.category_share: coverage.filter("known_product"),
    }
    for report, subset in coverage_by_report.items():
        assert sum_revenue(subset) == sum_revenue(report(spark, odd_shop))


def test_cart_reconciliation_reports_first_applicable_mismatch_reason(spark, tmp_path):
    discounted_line = line(1, 1, 10.0, 10.0)
    carts = [
        cart(1, 1, discounted_line, total=10.0, discountedTotal=10.0),
        cart(2, 1, discounted_line, total=10.0, discountedTotal=10.01),
        cart(3, 1, discounted_line, total=10.01, discountedTotal=0.0),
        cart(4, 1, line(1, 1, 10.0, None), total=99.0, discountedTotal=0.0),
        cart(5, 1, total=0.0, discountedTotal=0.0),
        cart(6, 1, total=None, discountedTotal=0.0),
    ]
    result = queries.cart_total_reconciliation(
        spark, write_shop(tmp_path, raw_carts=carts * 3)
    )
    assert sorted_rows(result.drop("source_gross", "source_net")) == [
        (2, 10.0, 9.0, "net_differs"),
        (3, 10.0, 9.0, "gross_differs"),
        (4, 10.0, 0.0, "incomplete"),
        (6, 0.0, 0.0, "incomplete"),
    ]


def test_infer_order_dates_recovers_masked_dates(spark, medium_shop):
    orders = Shop(spark, medium_shop).dated_orders()
    keep_date = F.hash("pedido_id") % 10 != 0
    masked_orders = orders.withColumn(
        "data_pedido", F.when(keep_date, F.col("data_pedido"))
    )
    ground_truth = orders.select("pedido_id", F.col("data_pedido").alias("recorded"))

    inferred = repairs.infer_order_dates(masked_orders).join(ground_truth, "pedido_id")

    is_correct = F.col("data_pedido") == F.col("recorded")
    correct, neighbours_agree = np.array(
        rows(inferred, is_correct, "neighbours_agree")
    ).T
    assert len(correct) == orders.filter(~keep_date).count()
    assert correct.mean() >= 0.9 and correct[neighbours_agree].mean() >= 0.99


def test_conform_categories_uses_most_frequent_spelling(spark, tmp_path):
    spellings = ["toy  box", "Toy Box", "Toy Box", " TOY BOX", " ", None]
    products = [
        {"id": product_id, "category": text}
        for product_id, text in enumerate(spellings)
    ]
    result = queries.conform_categories(
        spark, write_shop(tmp_path, raw_products=products)
    )
    assert [category for *_, category in sorted_rows(result)] == ["Toy Box"] * 4 + [
        None
    ] * 2
