"""Edge-case tests for the exact analytics queries, with small inputs and hand-computed results."""

import math
from datetime import date, timedelta

import pytest

from starcart.analytics import queries
from tests.support import assert_same_rows, cart, line, rows, write_shop

NEW_YEAR = date(2025, 1, 1)


def day(offset):
    return NEW_YEAR + timedelta(offset)


def month(number, year=2025):
    return date(year, number, 15)


def make_line_with_amount(amount, product_id=1):
    """Build a single-unit order line with the given net amount."""
    return line(product_id, price=amount)


def make_customer(number, age=None, *address):
    return {
        "id": number,
        "age": age,
        "address": dict(zip(("country", "state", "city"), address)),
    }


def listing(number, category=None, **fields):
    return {"id": number, "category": category, **fields}


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner for ``(date, customer, *lines)`` orders, assigning IDs from 1."""

    def run_query(query, orders, products=(), users=()):
        indexed_orders = list(enumerate(orders, 1))
        data_dir = write_shop(
            tmp_path,
            raw_carts=[cart(n, *order[1:]) for n, order in indexed_orders],
            order_dates=[
                {"pedido_id": n, "data_pedido": order[0]} for n, order in indexed_orders
            ],
            raw_products=products,
            raw_users=users,
        )
        return rows(query(spark, data_dir))

    return run_query


def test_cube_distinguishes_subtotals_from_null_values(run):
    orders = [
        (month(1), 1, make_line_with_amount(10), make_line_with_amount(20)),
        (None, None, line(9, 2, 5.0, 50.0)),
    ]
    actual = run(
        queries.dashboard_cube, orders, [listing(1, "toys")], [make_customer(1, "30")]
    )
    expected = [(7, None, None, None, 40.0, 35.0, 4, 2, 1, 17.5)]
    for grouping_id in range(7):
        values = zip((4, 2, 1), ("2025-01", "toys", "25-34"))
        group_keys = (None if grouping_id & bit else value for bit, value in values)
        expected += [(grouping_id, *group_keys, 30.0, 30.0, 2, 1, 1, 30.0)]
        expected += [(grouping_id, None, None, None, 10.0, 5.0, 2, 1, 0, 5.0)]
    assert_same_rows(actual, expected)


def test_geography_rollup_handles_null_locations_and_zero_parent_revenue(run):
    users = [
        make_customer(1, None, "PT", "A", "X"),
        make_customer(2, None, "PT", "A"),
        make_customer(3),
    ]
    orders = [
        (None, 1, make_line_with_amount(5)),
        (None, 2, make_line_with_amount(-5)),
        (None, 3, make_line_with_amount(8)),
        (None, 9, make_line_with_amount(1)),
    ]
    expected = [
        (0, None, None, None, 8.0, 3, 3, None),
        (1, "PT", None, None, 0.0, 2, 2, 0.0),
        (2, "PT", "A", None, 0.0, 2, 2, None),
        (3, "PT", "A", "X", 5.0, 1, 1, None),
        (3, "PT", "A", None, -5.0, 1, 1, None),
        *((depth, None, None, None, 8.0, 1, 1, 100.0) for depth in (1, 2, 3)),
    ]
    assert_same_rows(run(queries.geography_rollup, orders, users=users), expected)


def test_price_band_matrix_uses_catalog_prices_and_inclusive_lower_bounds(run):
    prices = ["9.99", "10", "50", "200", "1000", "n/a"]
    products = [
        listing(product_id, price=price) for product_id, price in enumerate(prices, 1)
    ]
    orders = [
        (None, 1, *(make_line_with_amount(n, n) for n in range(1, 8))),
        (None, 2, make_line_with_amount(None)),
    ]
    actual = run(
        queries.age_by_price_band_matrix,
        orders,
        products,
        [make_customer(1, "25"), make_customer(2)],
    )
    assert_same_rows(
        actual, [("25-34", 1, 2, 3, 4, 5, 6, 21), ("Desconhecida", *[0] * 7)]
    )


def test_monthly_growth_handles_empty_months_and_year_boundary(run):
    sales = {month(12, 2024): 10, month(1): 15, month(11): -4, month(12): 30}
    orders = [
        (order_date, 1, make_line_with_amount(amount))
        for order_date, amount in sales.items()
    ]
    expected = [
        (None, "2024-12", 10, None, None, 10),
        (None, "2025-01", 15, 50, None, 15),
        (None, "2025-02", 0, -100, None, 15),
        *(
            (None, f"2025-{month_num:02}", 0, None, None, 15)
            for month_num in range(3, 11)
        ),
        (None, "2025-11", -4, None, None, 11),
        (None, "2025-12", 30, None, 200, 41),
    ]
    assert_same_rows(run(queries.monthly_growth, orders, [listing(1)]), expected)


def test_weekday_profile_counts_days_without_sales(run):
    orders = [
        (day(0), 1, make_line_with_amount(10)),
        (day(7), 1, make_line_with_amount(5)),
        (day(30), 1),
        (None, 1, make_line_with_amount(9)),
    ]
    no_sales_days = {0: "Seg", 1: "Ter", 3: "Qui", 4: "Sex", 5: "Sab", 6: "Dom"}
    expected = [
        (2025, 1, dow, name, dow > 4, 1, 0, 0, 0) for dow, name in no_sales_days.items()
    ]
    expected += [(2025, 1, 2, "Qua", False, 2, 2, 15, 7.5)]
    assert_same_rows(run(queries.weekday_profile, orders), expected)


def test_anomaly_detection_requires_eight_weeks_of_history(run):
    weekly_counts = [1, 1, 1, 1, 3, 3, 3, 3, 4, 0, 2]
    orders = [
        (day(7 * week), 1, make_line_with_amount(1))
        for week, n in enumerate(weekly_counts)
        for _ in range(n)
    ]
    expected = [(day(56), 4, 2, 2, "peak"), (day(63), 0, 3, 0, "dip")]
    assert_same_rows(
        run(
            queries.unusual_sales_days,
            [*orders, (day(60), 1, make_line_with_amount(1))],
        ),
        expected,
    )


def test_revenue_bridge_handles_empty_month(run):
    orders = [
        (month(1), 1, line(1, 2, 10.0), make_line_with_amount(7, 2), line(1, -1)),
        (
            month(2),
            1,
            line(1, 3, 12.0),
            make_line_with_amount(4, 3),
            make_line_with_amount(9, None),
        ),
        (month(4), 1, make_line_with_amount(5)),
    ]
    expected = [
        ("2025-02", 27, 40, 10, 6, 4, -7),
        ("2025-03", 40, 0, 0, 0, 0, -40),
        ("2025-04", 0, 5, 0, 0, 5, 0),
    ]
    assert_same_rows(run(queries.revenue_bridge, orders), expected)


def test_rfm_assigns_equal_scores_to_ties(run):
    orders = [
        (day(9), 1, make_line_with_amount(5)),
        (day(0), 1, make_line_with_amount(5)),
        (day(9), 2, make_line_with_amount(10)),
    ]
    orders += [
        (day(4), 3, make_line_with_amount(None)),
        (day(20), None, make_line_with_amount(1)),
        (None, 4, make_line_with_amount(1)),
    ]
    expected = [(1, 0, 2, 10, 2, 4, 2), (2, 0, 1, 10, 2, 1, 2), (3, 5, 1, 0, 1, 1, 1)]
    assert_same_rows(run(queries.customer_rfm, orders), expected)


def test_cohort_retention_uses_calendar_months_and_skips_empty_months(run):
    orders = [
        (day(30), 1, make_line_with_amount(10)),
        (day(0), 2, make_line_with_amount(2)),
        (day(31), 1, make_line_with_amount(4)),
    ]
    orders += [
        (month(4), 2, make_line_with_amount(None)),
        (month(4), None, make_line_with_amount(1)),
    ]
    expected = [
        ("2025-01", 0, 2, 2, 100, 12, 6),
        ("2025-01", 1, 2, 1, 50, 4, 8),
        ("2025-01", 3, 2, 1, 50, 0, 8),
    ]
    assert_same_rows(run(queries.cohort_retention, orders), expected)


def test_customer_lifecycle_tracks_churn_and_reactivation_across_empty_month(run):
    purchases = [(1, 1), (1, 2), (2, 1), (2, 1), (4, 2), (4, 3), (6, None)]
    orders = [
        (month(month_num), customer_id, make_line_with_amount(1))
        for month_num, customer_id in purchases
    ] + [(month(3), 1)]
    expected = [
        ("2025-01", 2, 2, 0, 0, 0),
        ("2025-02", 1, 0, 1, 0, 1),
        ("2025-03", 0, 0, 0, 0, 1),
        ("2025-04", 2, 1, 0, 1, 0),
    ]
    assert_same_rows(run(queries.monthly_customer_flow, orders), expected)


def test_lookback_window_includes_day_90_and_excludes_day_91_and_same_day(run):
    orders = [
        (day(offset), 7, make_line_with_amount(2**n))
        for n, offset in enumerate([91, 0, 90, 90])
    ]
    expected = [
        (2, 7, day(0), 2, 1, None, 2, 0),
        (3, 7, day(90), 4, 2, 90, 6, 2),
        (4, 7, day(90), 8, 3, 0, 14, 2),
        (1, 7, day(91), 1, 4, 1, 15, 12),
    ]
    assert_same_rows(run(queries.customer_order_history, orders), expected)


def test_top_customers_breaks_ties_by_lowest_id(run):
    users = [
        make_customer(customer_id, None, "PT", "A") for customer_id in range(1, 12)
    ] + [make_customer(12)]
    amounts = [4] * 10 + [10, None]
    orders = [
        (None, customer_id, make_line_with_amount(amount))
        for customer_id, amount in enumerate(amounts, 1)
    ]
    expected = [
        ("PT", "A", customer_id + 1, customer_id, 1, 4, 8)
        for customer_id in range(1, 10)
    ]
    expected += [("PT", "A", 1, 11, 1, 10, 20), (None, None, 1, 12, 1, 0, None)]
    assert_same_rows(run(queries.top_customers_by_state, orders, users=users), expected)


def test_percentiles_keep_duplicate_values_and_interpolate(run):
    orders = [
        (None, 1, make_line_with_amount(amount)) for amount in (10, None, 110, 10)
    ]
    orders += [(None, 2, make_line_with_amount(3)), (None, 9, make_line_with_amount(1))]
    actual = run(
        queries.order_value_percentiles,
        orders,
        users=[make_customer(1, "55"), make_customer(2, "x")],
    )
    expected = [
        ("55+", 4, 0.0, 7.5, 10.0, 35.0, 107.0, 110.0),
        ("Desconhecida", 1, *[3.0] * 6),
    ]
    assert_same_rows(actual, expected)


def test_rolling_windows_span_days_not_rows(run):
    orders = [
        (day(offset), 1, make_line_with_amount(2**n))
        for n, offset in enumerate([0, 6, 7, 27, 28])
    ]
    expected = [
        (1, day(0), 1, 1, 1, 1, 1),
        (1, day(6), 2, 1, 3, 3, 2),
        (1, day(7), 4, 1, 6, 7, 3),
        (1, day(27), 8, 1, 8, 15, 4),
        (1, day(28), 16, 1, 24, 30, 4),
    ]
    assert_same_rows(run(queries.product_rolling_revenue, orders), expected)


def test_monthly_top_products_include_ties_and_previous_month_rank(run):
    sales = {1: [9, 8, 7, 7, 1], 2: [0, 0, 0, 0, 6], 4: [0, 0, 0, 0, 2]}
    orders = [
        (
            month(month_num),
            1,
            *(
                make_line_with_amount(amount, n)
                for n, amount in enumerate(amounts, 1)
                if amount
            ),
        )
        for month_num, amounts in sales.items()
    ]
    actual = run(queries.monthly_category_leaders, orders, map(listing, range(1, 6)))
    expected = [
        ("2025-01", None, 1, None, 9, 1, None),
        ("2025-01", None, 2, None, 8, 2, None),
        ("2025-01", None, 3, None, 7, 3, None),
        ("2025-01", None, 4, None, 7, 3, None),
        ("2025-02", None, 5, None, 6, 1, 5),
        ("2025-04", None, 5, None, 2, 1, None),
    ]
    assert_same_rows(actual, expected)


def test_abc_class_uses_cumulative_share_of_preceding_rows(run):
    amounts = {1: 5, 2: 40, 3: 40, 4: 15, 5: 0, 6: -3, 99: 500}
    orders = [
        (
            None,
            1,
            *(
                make_line_with_amount(amount, product_id)
                for product_id, amount in amounts.items()
            ),
        )
    ]
    actual = run(queries.product_abc_classes, orders, map(listing, range(1, 7)))
    expected = [(2, 1, 40, "A"), (3, 2, 80, "A"), (4, 3, 95, "B"), (1, 4, 100, "C")]
    assert_same_rows([(row[0], *row[5:]) for row in actual], expected)


def test_days_of_supply_uses_exactly_90_days_of_sales(run):
    products = [
        listing(product_id, stock=stock)
        for product_id, stock in enumerate([4, 4, None, 0], 1)
    ]
    orders = [
        (day(1), 1, line(1, 3), line(3)),
        (day(0), 1, line(2)),
        (day(90), 1, line(99)),
    ]
    expected = [
        (1, 4, 3, day(1), 120, False),
        (2, 4, 0, day(0), None, True),
        (3, None, 1, day(1), None, False),
        (4, 0, 0, None, None, False),
    ]
    actual = run(queries.stock_cover, [*orders, (day(200), 1, line(4, 0))], products)
    assert_same_rows(actual, expected)


def test_duplicate_listings_ignore_case_and_whitespace_but_not_accents(run):
    titles = [
        "Red  Mug",
        "\N{NO-BREAK SPACE}red\tMUG ",
        "Réd Mug",
        " ",
        " ",
        None,
        None,
    ]
    products = [
        listing(product_id, title=title) for product_id, title in enumerate(titles, 1)
    ]
    actual = run(
        queries.duplicate_listings, [(None, 1, make_line_with_amount(6, 2))], products
    )
    assert_same_rows(actual, [(1, 1, 2, titles[0], 0, 6), (2, 1, 2, titles[1], 6, 6)])


def test_excess_discount_is_counted_only_when_catalog_discount_is_known(run):
    products = [
        listing(1, discountPercentage=10.0),
        listing(2, discountPercentage=math.nan),
    ]
    products += [listing(3, "")]
    lines = [
        line(1, discount=10.0),
        line(1, discount=20.0),
        line(2, discount=30.0),
        make_line_with_amount(None),
    ]
    actual = run(
        queries.discount_depth,
        [(None, 1, *lines, make_line_with_amount(0, 3))],
        products,
    )
    expected = [
        (None, "Sem marca", 3, 30, 6, 24, 20, 1),
        ("", "Sem marca", 1, 0, 0, 0, None, 0),
    ]
    assert_same_rows(actual, expected)


def test_regression_requires_nonzero_discount_variance(run):
    points = {
        1: [(0, 1), (10, 3), (20, 2), (101, 9), (math.nan, 9), (5, 0)],
        2: [(5, 1), (5, 2)],
        3: [(0, 2), (100, 2)],
    }
    lines = [
        line(n, units, discount=pct)
        for n, pairs in points.items()
        for pct, units in pairs
    ]
    products = [listing(1), listing(2, "same discount"), listing(3, "same units")]
    expected = [
        (None, 3, 0.05, 1.5, 0.25),
        ("same discount", 2, None, None, None),
        ("same units", 2, 0.0, 2.0, None),
    ]
    assert_same_rows(
        run(queries.discount_response, [(None, 1, *lines)], products), expected
    )
