"""Test standard reports against hand-computed results for seven order lines, including row order."""

from datetime import date

import pytest

from starcart.model.shop import Shop
from starcart.reports import queries, standard
from tests.shops import HANDCRAFTED_EXPECTED_REPORTS, make_handcrafted_tables
from tests.support import cart, make_df, line, rows, write_shop


@pytest.mark.parametrize("name", HANDCRAFTED_EXPECTED_REPORTS)
def test_report_from_raw_tables(spark, hand_shop, name):
    assert (
        rows(getattr(queries, name)(spark, hand_shop))
        == HANDCRAFTED_EXPECTED_REPORTS[name]
    )


@pytest.mark.parametrize(
    "name", sorted(HANDCRAFTED_EXPECTED_REPORTS.keys() - {"orphan_orders"})
)
def test_extreme_price_on_excluded_line_does_not_affect_report(spark, tmp_path, name):
    tables = make_handcrafted_tables()
    tables["raw_carts"].append(cart(15, 99, line(77, price=1e17)))
    assert (
        rows(getattr(queries, name)(spark, write_shop(tmp_path, **tables)))
        == HANDCRAFTED_EXPECTED_REPORTS[name]
    )


def test_all_reports_from_star_schema(spark, like_a_cluster, hand_shop):
    reports = standard.run_reports(Shop(spark, hand_shop).star())
    assert {
        name: rows(report) for name, report in reports.items()
    } == HANDCRAFTED_EXPECTED_REPORTS


def test_sales_summary(spark, hand_shop):
    summary = rows(queries.sales_summary(spark, hand_shop))
    assert summary == [(49.13, date(2025, 1, 31), date(2025, 5, 5))]


def test_category_share_is_null_when_total_is_zero(spark):
    revenue = make_df(
        spark, "categoria string, faturamento double", [("a", 5.0), (None, -5.0)]
    )
    assert rows(standard.category_share(revenue)) == [
        ("a", 5.0, None),
        (None, -5.0, None),
    ]


def test_moving_average_ignores_months_with_null_revenue(spark):
    revenue_rows = [
        ("2025-01", None),
        ("2025-02", 0.01),
        ("2025-03", 0.02),
        ("2025-09", None),
    ]
    monthly_revenue = make_df(spark, "ano_mes string, faturamento double", revenue_rows)
    averages = rows(
        standard.revenue_moving_avg(monthly_revenue, months=2), "media_movel_2m"
    )
    assert averages == [(None,), (0.01,), (0.02,), (0.02,)]
