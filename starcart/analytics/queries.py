"""Entry points that run the dashboard analyses on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from starcart.analytics import (
    customers,
    dashboard,
    discounts,
    estimates,
    products,
    trends,
)
from starcart.model.sales import get_distinct_orders
from starcart.model.shop import Shop
from starcart.model.staging import get_cart_headers, explode_cart_products
from starcart.operators.spread import KeyLoad
from starcart.sources.scratch import new_scratch_path, write_table


def dashboard_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the dashboard's measures by month, category and age band, with subtotals."""
    shop = Shop(spark, data_dir)
    key_load = KeyLoad.of(shop.lines(), "cliente_id")
    cube = dashboard.sales_cube(
        shop.lines_with_dates(), shop.products(), shop.customers(), key_load
    )
    return write_table(
        cube, f"{output or new_scratch_path(spark, 'dashboard')}/sales_cube"
    )


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by country, state and city, with each location's share of its parent."""
    shop = Shop(spark, data_dir)
    return dashboard.build_geography_rollup(shop.orders(), shop.customers())


def age_by_price_band_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot net revenue by customer age band and product price band."""
    shop = Shop(spark, data_dir)
    return dashboard.pivot_revenue_by_age_and_price_band(
        shop.lines(), shop.products(), shop.customers()
    )


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category, with MoM and YoY growth and year-to-date totals."""
    shop = Shop(spark, data_dir)
    return trends.compute_monthly_growth(shop.dated_lines(), shop.products())


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average revenue per weekday in each quarter, including days without sales."""
    return trends.compute_weekday_profile(Shop(spark, data_dir).dated_orders())


def unusual_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose order count is anomalous for that weekday."""
    shop = Shop(spark, data_dir)
    orders = get_distinct_orders(shop.carts()).join(
        shop.raw("order_dates").dropna(), "pedido_id"
    )
    return trends.detect_sales_anomalies(orders)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly revenue change into volume, price, and products gained and lost."""
    return trends.compute_revenue_bridge(Shop(spark, data_dir).dated_lines())


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(Shop(spark, data_dir).dated_orders())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and cumulative revenue per customer by first-purchase cohort."""
    return customers.compute_cohort_retention(Shop(spark, data_dir).dated_orders())


def monthly_customer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month."""
    return customers.compute_monthly_customer_lifecycle(
        get_cart_headers(Shop(spark, data_dir).dated_carts())
    )


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's per-customer sequence number, with cumulative and recent spend."""
    return customers.build_order_history(Shop(spark, data_dir).dated_orders())


def top_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top ten customers by revenue, with their share of state revenue."""
    shop = Shop(spark, data_dir)
    return customers.get_top_customers_by_state(shop.orders(), shop.customers())


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact order value percentiles per age band, showing variation that averages hide."""
    shop = Shop(spark, data_dir)
    return customers.compute_order_value_percentiles(shop.orders(), shop.customers())


def product_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's daily revenue with trailing 7-day and 28-day totals."""
    return products.compute_rolling_revenue(Shop(spark, data_dir).dated_lines())


def monthly_category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products per category and month, with their previous month's rank."""
    shop = Shop(spark, data_dir)
    return products.rank_monthly_top_products(shop.dated_lines(), shop.products())


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify sold products as A, B or C by their cumulative share of revenue."""
    shop = Shop(spark, data_dir)
    return products.assign_abc_classes(shop.lines(), shop.products())


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of supply per product and flag dead stock."""
    shop = Shop(spark, data_dir)
    return products.compute_days_of_supply(shop.dated_lines(), shop.products())


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products listed under multiple ids, which splits their revenue in product reports."""
    shop = Shop(spark, data_dir)
    return products.find_duplicate_listings(shop.lines(), shop.products())


def discount_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum discounts and count lines that exceed the list discount, per category and brand."""
    shop = Shop(spark, data_dir)
    return discounts.compute_discount_depth(shop.lines(), shop.products("desconto_pct"))


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress line quantity on discount percentage for each category."""
    shop = Shop(spark, data_dir)
    return discounts.regress_quantity_on_discount(shop.lines(), shop.products())


def approx_buyers_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write sketches per month and category, and estimate buyers and orders at every subtotal."""
    shop = Shop(spark, data_dir)
    sketches = estimates.buyer_sketches(
        explode_cart_products(shop.dated_carts()), shop.products()
    )
    output = output or new_scratch_path(spark, "sketches")
    return estimates.build_buyers_cube(
        write_table(sketches, f"{output}/buyer_sketches")
    )


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active buyers for every day."""
    return estimates.estimate_rolling_buyers(
        get_cart_headers(Shop(spark, data_dir).dated_carts())
    )


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of buyers shared by each pair of categories."""
    shop = Shop(spark, data_dir)
    return estimates.estimate_category_overlap(
        explode_cart_products(shop.carts()), shop.products()
    )


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month."""
    return estimates.estimate_order_value_quantiles(
        Shop(spark, data_dir).dated_orders()
    )


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter products in each month's cart lines, using bounded memory."""
    return estimates.find_frequent_products(
        explode_cart_products(Shop(spark, data_dir).dated_carts())
    )
