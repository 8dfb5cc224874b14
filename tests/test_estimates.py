"""Compare approximate aggregates with exact results on edge-case and high-cardinality data."""

import random
from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pytest

from starcart.analytics import queries
from starcart.crosscheck import sql_for
from tests.support import cart, line, rows, sorted_rows, sql_rows, write_shop

LINES_CTE = f"WITH lines AS ({sql_for('fact_sales')})"


@pytest.fixture(scope="module")
def crowded_shop(tmp_path_factory):
    """A shop with a long sales gap and monthly buyer and product counts far above sketch size."""
    rng = random.Random(9)
    order_ids = range(150_000)

    def random_product_id():
        return rng.choice([int(rng.paretovariate(0.7)), rng.randrange(40_000)])

    def random_date():
        return date(2026, 1, 1) + timedelta(rng.randrange(31) + rng.choice([0, 120]))

    return write_shop(
        tmp_path_factory.mktemp("crowded"),
        raw_carts=[
            cart(
                order_id,
                rng.randrange(90_000),
                line(random_product_id(), price=rng.expovariate(0.01)),
            )
            for order_id in order_ids
        ],
        order_dates=[
            {"pedido_id": order_id, "data_pedido": random_date()}
            for order_id in order_ids
        ],
        raw_products=[{"id": i, "category": "abc"[i % 3]} for i in range(40_000)],
    )


@pytest.fixture(params=["odd_shop", "crowded_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated, exact, keys, scale=None):
    """Assert that the first ``keys`` columns match and the remaining counts are within tolerance.

    The tolerance is the larger of 3 and 5% of the exact count (or of the exact value at column
    index ``scale``, if given).
    """
    assert [row[:keys] for row in estimated] == [row[:keys] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        for estimate, count in zip(estimated_row[keys:], exact_row[keys:], strict=True):
            assert abs(estimate - count) <= max(
                3, 0.05 * (exact_row[scale] if scale else count)
            )


def test_buyers_cube(spark, shop):
    exact_sql = f"""{LINES_CTE}
        SELECT grouping(month, category), month, category,
               count(DISTINCT cliente_id), count(DISTINCT pedido_id)
        FROM (SELECT *, strftime(data_pedido, '%Y-%m') AS month FROM lines)
        JOIN raw_products ON id = produto_id
        WHERE month IS NOT NULL GROUP BY CUBE (month, category)
    """
    estimated = sorted_rows(queries.approx_buyers_cube(spark, shop))
    assert_close_counts(estimated, sql_rows(shop, exact_sql), keys=3)


def test_rolling_buyers(spark, shop):
    daily_buyers_sql = f"""{LINES_CTE}
        SELECT data_pedido, list(DISTINCT cliente_id) FROM lines
        WHERE data_pedido IS NOT NULL AND cliente_id IS NOT NULL GROUP BY 1
    """
    buyers = dict(sql_rows(shop, daily_buyers_sql))

    def count_buyers(day, window_days):
        return len(
            set().union(
                *(buyers.get(day - timedelta(lag), []) for lag in range(window_days))
            )
        )

    days = map(
        date.fromordinal, range(min(buyers).toordinal(), max(buyers).toordinal() + 1)
    )
    exact = [
        (day, count_buyers(day, 1), count_buyers(day, 7), count_buyers(day, 30))
        for day in days
    ]
    estimated = sorted_rows(queries.approx_rolling_buyers(spark, shop))
    assert_close_counts(estimated, exact, keys=1)
    assert [row.count(0) for row in estimated] == [row.count(0) for row in exact]


def test_category_overlap(spark, shop):
    category_buyers_sql = f"""{LINES_CTE}
        SELECT category, list(DISTINCT cliente_id) FROM lines JOIN raw_products ON id = produto_id
        WHERE category IS NOT NULL AND cliente_id IS NOT NULL GROUP BY 1
    """
    buyers = {
        category: set(ids) for category, ids in sql_rows(shop, category_buyers_sql)
    }
    exact = [
        (a, b, len(buyers[a] | buyers[b]), len(buyers[a] & buyers[b]))
        for a in buyers
        for b in buyers
        if a < b
    ]
    estimated = sorted_rows(queries.approx_category_overlap(spark, shop))
    assert_close_counts(estimated, exact, keys=2, scale=2)


def test_ticket_quantiles(spark, shop):
    order_values_sql = f"""
        SELECT strftime(data_pedido, '%Y-%m'), list_sort(list(cents / 100))
        FROM ({sql_for("sales_orders")}) WHERE data_pedido IS NOT NULL GROUP BY 1
    """
    values = dict(sql_rows(shop, order_values_sql))
    estimated = sorted_rows(queries.approx_ticket_quantiles(spark, shop))
    assert [row[:2] for row in estimated] == [
        (month, len(values[month])) for month in values
    ]
    for month, count, *quantiles in estimated:
        for fraction, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values[month], value) + 1
            max_rank = bisect_right(values[month], value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= fraction * count <= max_rank + tolerance
            )


def test_heavy_products(spark, shop):
    line_counts_sql = f"""{LINES_CTE}
        SELECT strftime(data_pedido, '%Y-%m') AS month, produto_id, count(*),
               sum(count(*)) OVER (PARTITION BY month)::BIGINT
        FROM lines WHERE data_pedido IS NOT NULL AND produto_id IS NOT NULL GROUP BY 1, 2
    """
    exact = {row[:2]: row[2:] for row in sql_rows(shop, line_counts_sql)}
    estimated = {
        row[:2]: row[2:] for row in rows(queries.approx_heavy_products(spark, shop))
    }
    assert {
        key for key, (count, total) in exact.items() if count >= 0.005 * total
    } <= estimated.keys()
    for key, (estimate, month_lines) in estimated.items():
        count, total = exact[key]
        assert (
            month_lines == total
            and count >= 0.003 * total
            and abs(estimate - count) <= 0.001 * total
        )
