"""Tests for merging late-arriving, replayed and interrupted batches."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from starcart.changes import queries
from starcart.changes.catalog import ProductStore
from starcart.changes.customers import AddressHistory, CustomerStore
from starcart.changes.sales import SalesStore
from starcart.model.shop import Shop
from tests.support import (
    assert_matches_sql,
    at,
    event,
    line,
    make_raw_df,
    rows,
    sorted_rows,
    stopping_at_commit,
)


@pytest.fixture
def sales(spark, hand_shop, tmp_path):
    store = SalesStore(spark, str(tmp_path))
    store.initialize(Shop(spark, hand_shop).fact())
    return store


def test_merge_ignores_stale_and_replayed_cart_events(spark, sales):
    newer = [
        event(5, 10, "cancel"),
        event(6, 11, "update", line(9)),
        event(7, 50, "cancel"),
    ]
    older = [
        event(i, cart_id, "create", line(1)) for i, cart_id in enumerate([10, 11, 50])
    ]
    sales.merge(make_raw_df(spark, "cart_feed", newer))
    snapshot = sales.lines.snapshot()

    for batch in (older, newer):
        sales.merge(make_raw_df(spark, "cart_feed", batch))

    assert sales.lines.snapshot() == snapshot
    lines = sorted_rows(sales.fact(), "pedido_id", "produto_id")
    assert lines == [(11, 9), (12, 4), (12, 77), (13, 1), (13, 4)]


def test_only_affected_month_partitions_are_rewritten(spark, sales):
    def list_files(month):
        return [
            table.read([month]).inputFiles() for table in (sales.lines, sales.months)
        ]

    sales.refresh_months()
    april_files = list_files("2025-04")
    moved_to_may = event(
        2, 11, "update", line(9), ordered=datetime(2025, 5, 31, 23, 59)
    )

    sales.merge(make_raw_df(spark, "cart_feed", [event(1, 10, "cancel"), moved_to_may]))
    sales.refresh_months()

    assert list_files("2025-04") == april_files and list_files("2025-01") == [[], []]
    assert rows(sales.fact().filter("pedido_id = 11"), "data_pedido") == [
        (date(2025, 5, 31),)
    ]
    assert sorted_rows(sales.month_changes()) == [
        ("2025-01", 2, 0, 40.0, 0.0, True),
        ("2025-02", 1, 0, 1.13, 0.0, True),
        ("2025-04", 2, 2, 9.0, 9.0, False),
        ("2025-05", 2, 3, -1.0, 9.0, True),
    ]


def test_interrupted_merge_completes_after_restart(spark, odd_shop, tmp_path):
    with stopping_at_commit(3), pytest.raises(StreamingQueryException, match="Stopped"):
        queries.merge_cart_changes(spark, odd_shop, str(tmp_path))
    assert SalesStore(spark, str(tmp_path)).lines.snapshot().version == 2
    result_df = queries.merge_cart_changes(spark, odd_shop, str(tmp_path))
    assert_matches_sql(result_df, "merge_cart_changes", odd_shop)


@pytest.mark.parametrize("name", ["refresh_changed_months", "late_customer_repair"])
def test_job_is_idempotent(spark, odd_shop, tmp_path, name):
    job = getattr(queries, name)
    job(spark, odd_shop, str(tmp_path))
    assert_matches_sql(job(spark, odd_shop, str(tmp_path)), name, odd_shop)


def test_late_customer_repair_preserves_existing_customers(spark, hand_shop, tmp_path):
    queries.late_customer_repair(spark, hand_shop, str(tmp_path))
    *existing, added = sorted_rows(CustomerStore(spark, str(tmp_path)).dimension())
    assert existing == sorted_rows(Shop(spark, hand_shop).customers())
    assert added[:4] == (99, "", None, "Desconhecida")


def test_only_newer_update_restores_deleted_product(spark, hand_shop, tmp_path):
    def make_update(update_id, product_id, hour, title=None):
        version = {"update_id": update_id, "changedAt": at(hours=hour)}
        return {**version, "id": product_id, "title": title, "deleted": title is None}

    store = ProductStore(spark, str(tmp_path))
    store.initialize(Shop(spark, hand_shop).products())
    deletes = [make_update(1, 1, hour=5), make_update(2, 2, hour=5)]
    for batch in (
        deletes,
        [make_update(3, 1, 4, "Late"), make_update(4, 2, 5, "Back")],
        deletes,
    ):
        store.merge(make_raw_df(spark, "product_updates", batch))

    titles = sorted_rows(store.dimension(), "produto_id", "titulo")
    assert titles == [(2, "Back"), (3, "Mug"), (4, "Pot")]
    assert store.table.snapshot().version == 3
    assert store.table.read().count() == 4 + 3 and not store.table.superseded_paths()


def test_late_address_change_splits_existing_version(spark, tmp_path):
    def make_update(hour, city):
        return {
            "update_id": hour,
            "id": 1,
            "changedAt": at(hours=hour),
            "address": {"city": city},
        }

    history = AddressHistory(spark, str(tmp_path))
    on_time_updates = [make_update(1, "Faro"), make_update(3, "Faro")]
    for batch in (on_time_updates, [make_update(2, "Beja")], on_time_updates):
        history.merge(make_raw_df(spark, "user_updates", batch))

    assert sorted_rows(history.versions().drop("cliente_id", "estado", "pais")) == [
        (1, "Faro", at(hours=1), at(hours=2), False),
        (2, "Beja", at(hours=2), at(hours=3), False),
        (3, "Faro", at(hours=3), None, True),
    ]
    assert (
        history.table.read().count() == 2 + 3 and not history.table.superseded_paths()
    )
