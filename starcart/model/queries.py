"""Queries that build the model's tables from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from starcart.model import sales, staging
from starcart.model.dating import DEFAULT_BACKFILL
from starcart.model.dimensions import build_calendar_dimension
from starcart.model.shop import Shop
from starcart.sources.raw import read_raw
from starcart.sources.scratch import new_scratch_path, write_table


def flatten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw products into a staging table, keeping every field."""
    return staging.flatten_products(
        read_raw(spark, data_dir, "raw_products", all_fields=True)
    )


def flatten_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw users into a staging table, keeping every field including address and company."""
    return staging.flatten_customers(
        read_raw(spark, data_dir, "raw_users", all_fields=True)
    )


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension, with a default brand, numeric price and price band."""
    return Shop(spark, data_dir).products()


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension, with a full name, numeric age and age band."""
    return Shop(spark, data_dir).customers()


def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar dimension spanning the recorded order dates."""
    return build_calendar_dimension(
        staging.get_cart_headers(Shop(spark, data_dir).dated_carts())
    )


def backfill_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic synthetic date for each order, as used for sources without dates."""
    orders = sales.get_distinct_orders(Shop(spark, data_dir).carts())
    return orders.select(
        "pedido_id", DEFAULT_BACKFILL.date_of("pedido_id").alias("data_pedido")
    )


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table: one priced row per cart line, with its recorded order date."""
    return Shop(spark, data_dir).fact()


def wide_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return ``vendas_completo``, the fact table with all dimension attributes."""
    output = output or new_scratch_path(spark, "wide")
    return write_table(
        Shop(spark, data_dir).star().vendas_completo, f"{output}/vendas_completo"
    )


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table from products, users and carts only, using synthetic order dates."""
    return Shop(spark, data_dir).star(DEFAULT_BACKFILL).vendas_completo
