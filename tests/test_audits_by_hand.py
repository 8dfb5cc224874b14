"""Audit and point-in-time lookup tests with hand-computed results. Contact data is synthetic."""

import math

import pytest

from starcart.changes import queries as changes
from starcart.mining.queries import link_customer_accounts
from starcart.plans.queries import star_integrity_audit
from starcart.quality import queries as quality
from starcart.schemas import STAR_TABLES
from tests.support import assert_same_rows, at, cart, event, line, rows, write_shop


def update(update_id, key, hour, **fields):
    return {
        "update_id": update_id,
        "id": key,
        "changedAt": at(hours=hour),
        "deleted": False,
        **fields,
    }


def make_order_event(order_id, hour, *lines, **fields):
    return event(order_id, order_id, "create", *lines, ordered=at(hours=hour), **fields)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: rows(query(spark, write_shop(tmp_path, **tables)))


def test_text_profile_uses_code_points_for_length_and_tie_breaking(run):
    names = ["b", "b", "B", "B", "", None, "😀😀\N{NO-BREAK SPACE}"]
    users = [{"id": user_id, "firstName": name} for user_id, name in enumerate(names)]
    profiles = {
        row[:2]: row[2:] for row in run(quality.raw_text_profile, raw_users=users)
    }
    assert len(profiles) == 18
    assert profiles["raw_users", "firstName"] == (7, 1, 1, 1, 4, 3, "B", 2)
    assert profiles["raw_users", "address.city"] == (7, 7, 0, 0, 0, None, None, None)
    assert profiles["raw_products", "title"] == (0, 0, 0, 0, 0, None, None, None)


def test_duplicate_dimension_keys_do_not_inflate_audit_counts(run):
    records = {
        "dim_produtos": ["1", "1", "2", ",no key"],
        "dim_clientes": ["1"],
        "dim_calendario": ["2023-01-01"] * 3,
        "fato_vendas": [
            "1,2023-01-01,1,1,1,1,0,0.3,0.1,0.2",
            "2,2023-01-02,,1,1,1,0,1.00,0.01,1.00",
            "3,,1,9,1,1,0,1,#####,1",
        ],
    }
    files = []
    for name, schema in STAR_TABLES.items():
        content = "\n".join([",".join(schema.names), *records[name]])
        files.append({"file_id": len(files), "table_name": name, "content": content})
    expected = [
        ("repeated_product", 2, 1),
        ("repeated_customer", 1, 0),
        ("repeated_date", 1, 1),
        ("orphan_product", 3, 1),
        ("orphan_customer", 3, 1),
        ("orphan_date", 3, 2),
        ("unbalanced_amounts", 2, 1),
    ]
    assert_same_rows(run(star_integrity_audit, csv_exports=files), expected)


def test_orphan_keys_count_all_lines_and_distinct_orders(run):
    carts = [cart(1, 7, line(8), line(8), line(1))] * 2 + [
        cart(2, None, line(8), line(None))
    ]
    actual = run(
        quality.orphan_keys, raw_carts=[*carts, cart(3, 9)], raw_products=[{"id": 1}]
    )
    assert_same_rows(actual, [("customer", 7, 6, 1), ("product", 8, 5, 2)])


def test_nulls_and_zero_price_are_not_flagged_invalid(run):
    lines = [
        line(1, 1, 0.0),
        line(2, 0, None),
        line(3, None, -0.01),
        line(4, None, None),
    ]
    actual = run(quality.invalid_item_flags, raw_carts=[cart(5, None, *lines)] * 2)
    expected = [
        (5, None, 2, 2, 0, None, True, False),
        (5, None, 3, 3, None, -0.01, False, True),
    ]
    assert_same_rows(actual, expected * 2)


def test_snapshot_diff_compares_prices_numerically_and_treats_nans_as_equal(run):
    products = [
        {"id": product_id, "price": "9.5", "rating": math.nan}
        for product_id in (1, 2, 3)
    ]
    updates = [
        update(1, 1, 0, price=" 9.50", rating=math.nan, brand="Sem marca"),
        update(2, 2, 1, deleted=True),
        update(3, 2, 1, price="10"),
        update(4, 3, 2, deleted=True),
        update(5, 3, 1, price="1"),
        update(6, 4, 0),
        update(7, 5, 0, deleted=True),
    ]
    expected = [
        (2, "changed", "preco,faixa_preco,avaliacao", 9.5, 10),
        (3, "removed", None, 9.5, None),
        (4, "added", None, None, None),
    ]
    actual = run(
        changes.catalog_snapshot_diff, raw_products=products, product_updates=updates
    )
    assert_same_rows(actual, expected)


def test_as_of_price_join_is_inclusive_and_never_falls_back_to_stale_price(run):
    updates = [update(1, 1, 1, price="99"), update(2, 1, 1, price="10.01")]
    updates += [update(3, 1, 2, price="n/a"), update(4, 1, 3, price="10", deleted=True)]
    actual = run(
        changes.price_at_order_time,
        raw_products=[{"id": 1, "price": "10.004"}],
        product_updates=updates,
        cart_feed=[make_order_event(hour, hour, line(1)) for hour in (0, 1, 1, 2, 3)],
    )
    expected = [(0, None, 10.004, False), (1, 2, 10.01, True)]
    expected += [(2, 3, None, None), (3, 4, None, None)]
    assert_same_rows([(row[0], *row[5:]) for row in actual], expected)


def test_stockout_period_includes_start_and_excludes_end(run):
    stock_levels = [(1, 5), (1, 0), (2, None), (3, -1), (4, 2), (5, 0), (7, 0)]
    updates = [
        update(n, 1, hour, stock=stock) for n, (hour, stock) in enumerate(stock_levels)
    ]
    demand = [(0, 1), (1, 2), (3, -4), (4, 8), (9, 16)]
    orders = [
        make_order_event(n, hour, line(1, units))
        for n, (hour, units) in enumerate(demand)
    ]
    actual = run(
        changes.stockout_spells,
        product_updates=[*updates, update(9, 1, 6, stock=0, deleted=True)],
        cart_feed=orders * 2,
    )
    periods = [(1, at(hours=4), 2), (5, at(hours=6), 0), (7, None, 16)]
    assert_same_rows(
        actual, [(1, at(hours=start), end, units) for start, end, units in periods]
    )


def test_revenue_is_attributed_to_order_time_state_and_current_state(run):
    def make_address(state):
        return {"country": "PT", "state": state}

    orders = [
        make_order_event(1, 0, line(1)),
        *[make_order_event(2, 1, line(1, 2))] * 2,
        make_order_event(3, 0, line(1), user=None),
    ]
    actual = run(
        changes.revenue_by_state_at_order_time,
        raw_users=[{"id": 1, "address": make_address("A")}],
        user_updates=[
            update(1, 1, 1, address=make_address("lost")),
            update(2, 1, 1, address=make_address("B")),
        ],
        cart_feed=[*orders, make_order_event(4, 0)],
    )
    expected = [
        ("PT", "A", 1, 10, 0, 0),
        ("PT", "B", 1, 20, 2, 30),
        (None, None, 1, 10, 1, 10),
    ]
    assert_same_rows(actual, expected)


def test_account_linking_is_transitive_and_ignores_placeholders(run):
    contacts = [
        ("ana@shop.example", None),
        (None, "+1 (23)"),
        (" ANA@shop.example\N{NO-BREAK SPACE}", "123"),
        *[(" ", "+999 00000-0000"), ("", "none")] * 2,
    ]
    users = [
        {"id": n, "email": email, "phone": phone}
        for n, (email, phone) in enumerate(contacts)
    ]
    expected = [(0, 0, 3), (1, 0, 3), (2, 0, 3), *((n, n, 1) for n in range(3, 7))]
    assert_same_rows(run(link_customer_accounts, raw_users=users), expected)
