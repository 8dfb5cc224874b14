"""Incremental merges and point-in-time queries over a folder of raw tables.

Merge jobs persist their tables in ``output`` and resume when rerun with the same folder.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starcart.changes import catalog, customers
from starcart.changes.sales import SalesStore
from starcart.model.shop import Shop
from starcart.model.staging import get_cart_headers
from starcart.sources.scratch import new_scratch_path
from starcart.streaming.deliveries import replay_as_stream
from starcart.streaming.job import start_stream

# Each batch requires a key lookup in the stored table, so use few batches for a small backlog.
MERGE_BATCHES = 2


def merge_cart_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize the sales fact table, merge new, corrected and cancelled orders, and return it."""
    shop = Shop(spark, data_dir)
    output = output or new_scratch_path(spark, "sales")
    store = SalesStore(spark, output)
    store.initialize(shop.fact())
    _merge_in_batches(shop, "cart_feed", output, store.merge)
    return store.fact()


def refresh_changed_months(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the fact and revenue tables for changed months only; return old and new totals."""
    shop = Shop(spark, data_dir)
    store = SalesStore(spark, output or new_scratch_path(spark, "sales"))
    store.initialize(shop.fact())
    store.refresh_months()
    store.merge(shop.raw("cart_feed"))
    store.refresh_months()
    return store.month_changes()


def upsert_dim_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize the product dimension, merge the catalog updates into it, and return it."""
    shop = Shop(spark, data_dir)
    output = output or new_scratch_path(spark, "catalog")
    store = catalog.ProductStore(spark, output)
    store.initialize(shop.products())
    _merge_in_batches(shop, "product_updates", output, store.merge)
    return store.dimension()


def catalog_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added, removed or changed by the catalog updates."""
    shop = Shop(spark, data_dir)
    updated_products = catalog.apply_updates(
        shop.products(), shop.raw("product_updates")
    )
    return catalog.diff_snapshots(shop.products(), updated_products)


def price_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price charged on each new order line with the catalog price at order time."""
    shop = Shop(spark, data_dir)
    updates = shop.raw("product_updates")
    return catalog.join_price_at_order_time(
        shop.raw("cart_feed"), shop.products(), updates
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's out-of-stock periods and the units ordered during them."""
    shop = Shop(spark, data_dir)
    return catalog.find_stockout_periods(
        shop.raw("product_updates"), shop.raw("cart_feed")
    )


def customer_address_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return the SCD Type 2 history of customer addresses."""
    shop = Shop(spark, data_dir)
    output = output or new_scratch_path(spark, "addresses")
    history = customers.AddressHistory(spark, output)
    history.initialize(shop.customers())
    _merge_in_batches(shop, "user_updates", output, history.merge)
    return history.versions()


def late_customer_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert and return customers referenced by sales but missing from the stored dimension."""
    shop = Shop(spark, data_dir)
    store = customers.CustomerStore(
        spark, output or new_scratch_path(spark, "customers")
    )
    store.initialize(shop.customers())
    store.repair(get_cart_headers(shop.carts()), shop.raw("user_updates"))
    return store.repaired()


def revenue_by_state_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate new orders and revenue by the customer's state at order time and current state."""
    shop = Shop(spark, data_dir)
    events = shop.raw("cart_feed")
    updates = shop.raw("user_updates")
    return customers.compute_revenue_by_state_at_order_time(
        events, shop.customers(), updates
    )


def _merge_in_batches(
    shop: Shop, feed: str, folder: str, merge_batch: Callable[[DataFrame], None]
) -> None:
    stream = replay_as_stream(
        shop.spark, shop.folder, feed, f"{folder}/landing", MERGE_BATCHES
    )
    start_stream(
        stream, f"{folder}/checkpoint", lambda batch, _: merge_batch(batch)
    ).awaitTermination()
