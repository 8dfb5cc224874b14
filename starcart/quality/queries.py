"""Data quality queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from starcart.model.sales import get_distinct_orders
from starcart.model.shop import Shop
from starcart.model.staging import get_cart_headers, explode_cart_products
from starcart.operators.spread import spread
from starcart.quality import carts, coverage, profile, repairs, rules
from starcart.sources.scratch import new_scratch_path, write_table


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of violation counts for the four business rules."""
    shop = Shop(spark, data_dir)
    return rules.build_validation_report(
        shop.carts(), shop.customers(), shop.products()
    )


def invalid_item_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart lines with a non-positive quantity or a negative price."""
    return rules.invalid_lines(Shop(spark, data_dir).lines())


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan customer and product ids in sales, with their line and order counts."""
    shop = Shop(spark, data_dir)
    return rules.find_orphan_keys(
        explode_cart_products(shop.carts()), shop.customers(), shop.products()
    )


def orphan_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer ids referenced by sales but missing from the customer dimension."""
    shop = Shop(spark, data_dir)
    return rules.missing_keys(
        get_cart_headers(shop.carts()), shop.customers(), "cliente_id"
    )


def orphan_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product ids referenced by sales but missing from the product dimension."""
    shop = Shop(spark, data_dir)
    return rules.missing_keys(
        explode_cart_products(shop.carts()), shop.products(), "produto_id"
    )


def dedupe_carts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated carts and return the duplicates with the revenue they overstate."""
    output = output or new_scratch_path(spark, "deduped")
    deduped = carts.dedupe_carts(Shop(spark, data_dir).carts())
    return carts.find_duplicate_carts(write_table(deduped, f"{output}/carts"))


def cart_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carts whose source totals do not match the recomputed amounts."""
    return carts.reconcile_totals(Shop(spark, data_dir).carts())


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down revenue by the conditions that exclude lines from reports."""
    shop = Shop(spark, data_dir)
    return coverage.compute_report_coverage(
        shop.fact(), shop.products(), shop.customers()
    )


def raw_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, padding, cardinality and length of raw product and user strings."""
    shop = Shop(spark, data_dir)
    sources = {name: spread(shop.raw(name)) for name in ("raw_products", "raw_users")}
    return profile.profile_string_fields(sources)


def infer_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing order dates from the nearest dated orders by id."""
    shop = Shop(spark, data_dir)
    orders = get_distinct_orders(shop.carts()).join(
        shop.raw("order_dates"), "pedido_id", "left"
    )
    return repairs.infer_order_dates(orders)


def conform_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's source category and that category's most common spelling."""
    conformed = repairs.conform_categories(Shop(spark, data_dir).products())
    return conformed.select("produto_id", "source_category", "categoria")
