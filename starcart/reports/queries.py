"""Standard reports computed directly from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcart.model.sales import build_priced_lines
from starcart.model.shop import Shop
from starcart.quality.rules import find_orphan_sales
from starcart.reports import standard


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue per month in chronological order."""
    return standard.monthly_revenue(Shop(spark, data_dir).dated_orders())


def revenue_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly net revenue with its three-month moving average."""
    return standard.revenue_moving_avg(monthly_revenue(spark, data_dir))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue and units sold for each catalog product with sales."""
    shop = Shop(spark, data_dir)
    return standard.compute_product_revenue(shop.lines(), shop.products())


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by net revenue, with units sold."""
    return standard.top_products(product_revenue(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's net revenue and its percentage of the total."""
    return standard.category_share(product_revenue(spark, data_dir))


def product_rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products with sales by net revenue within each category."""
    return standard.product_rank_in_category(product_revenue(spark, data_dir))


def avg_ticket_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and average order value per customer age band."""
    shop = Shop(spark, data_dir)
    orders = standard.compute_order_values(shop.lines())
    return standard.avg_ticket_by_age_band(orders, shop.customers(), unique_keys=True)


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have no matching customer, with their net value."""
    shop = Shop(spark, data_dir)
    user_ids = shop.raw("raw_users").select(F.col("id").alias("userId"))
    orphan_lines = build_priced_lines(
        find_orphan_sales(shop.carts(), user_ids, "userId", with_nulls=True)
    )
    return standard.sort_report(
        "orphan_orders", standard.compute_order_values(orphan_lines)
    )


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total net revenue and the date range of the sales."""
    shop = Shop(spark, data_dir)
    return standard.sales_summary(
        shop.orders().join(shop.raw("order_dates"), "pedido_id", "left")
    )
