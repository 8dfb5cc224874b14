"""Individual transformation steps over full tables, returning inputs alongside outputs.

Use them to debug how a row was derived without building the star schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcart.functions import text
from starcart.functions.dates import calendar_attributes, date_literal
from starcart.functions.numbers import parse_number
from starcart.model import sales, staging
from starcart.model.dating import DEFAULT_BACKFILL, Backfill
from starcart.model.shop import Shop
from starcart.operators import series
from starcart.operators.joins import lookup_join

_CART_ITEM_COLUMNS = [*staging.CART_COLUMNS.values(), *staging.LINE_COLUMNS.values()]


def explode_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cart line, with its order and customer ids."""
    return staging.explode_cart_lines(Shop(spark, data_dir).carts()).select(
        *_CART_ITEM_COLUMNS
    )


def attach_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart line with its recorded order date, or null if there is none."""
    shop = Shop(spark, data_dir)
    carts_with_dates = shop.carts_with_dates()
    return staging.explode_cart_lines(carts_with_dates).select(
        *_CART_ITEM_COLUMNS, "data_pedido"
    )


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart line with its computed gross, discount and net amounts."""
    lines = Shop(spark, data_dir).lines()
    return lines.select(
        *_CART_ITEM_COLUMNS, "valor_bruto", "valor_desconto", "valor_liquido"
    )


def distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ids of non-empty carts in ascending order."""
    orders = sales.get_distinct_orders(Shop(spark, data_dir).carts())
    return orders.select("pedido_id").orderBy("pedido_id")


def star_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the fact table to the product dimension, giving the rows product reports cover."""
    shop = Shop(spark, data_dir)
    fact, products = shop.fact(), shop.products()
    return lookup_join(fact, products, "produto_id").select(
        *fact.columns, *products.columns[1:]
    )


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day from the first to the last order date."""
    orders = staging.get_cart_headers(Shop(spark, data_dir).dated_carts())
    return series.build_date_spine(orders, "data_pedido", "data")


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recorded order date with its year, month, quarter and weekday."""
    return _read_dates_with_calendar_attributes(spark, data_dir).drop(
        "nome_mes", "nome_dia"
    )


def date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recorded order date with its month and weekday names."""
    order_dates = _read_dates_with_calendar_attributes(spark, data_dir)
    return order_dates.select("pedido_id", "data_pedido", "nome_mes", "nome_dia")


def history_window(
    spark: SparkSession, data_dir: str, backfill: Backfill = DEFAULT_BACKFILL
) -> DataFrame:
    """Return the backfill window with counts of recorded dates before, inside and after it."""
    order_date = F.col("data_pedido")
    start = date_literal(backfill.start)
    end = date_literal(backfill.end)
    recorded_dates = Shop(spark, data_dir).raw("order_dates")
    return recorded_dates.agg(
        start.alias("start_date"),
        end.alias("end_date"),
        F.lit(backfill.days).alias("day_count"),
        F.count_if(order_date < start).alias("dates_before"),
        F.count_if((order_date >= start) & (order_date < end)).alias("dates_inside"),
        F.count_if(order_date >= end).alias("dates_after"),
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and parsed catalog prices and customer ages. Unparseable values become null."""

    def parse_field(table: str, field: str) -> DataFrame:
        raw_df = Shop(spark, data_dir).raw(table)
        return raw_df.select(
            F.lit(field).alias("field"),
            "id",
            F.col(field).alias("raw_text"),
            parse_number(field).alias("number"),
        )

    return parse_field("raw_products", "price").unionByName(
        parse_field("raw_users", "age")
    )


def default_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's raw brand and the value used in the product dimension."""
    products = Shop(spark, data_dir).raw("raw_products")
    return products.select("id", "brand", text.default_brand("brand").alias("marca"))


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's raw first and last names and the full name used in the dimension."""
    name_columns = ["firstName", "lastName"]
    users = Shop(spark, data_dir).raw("raw_users")
    return users.select(
        "id", *name_columns, text.full_name(*name_columns).alias("nome_completo")
    )


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's age and age band."""
    return (
        Shop(spark, data_dir).customers().select("cliente_id", "idade", "faixa_etaria")
    )


def price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's catalog price and price band."""
    return Shop(spark, data_dir).products().select("produto_id", "preco", "faixa_preco")


def _read_dates_with_calendar_attributes(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    return (
        Shop(spark, data_dir)
        .raw("order_dates")
        .withColumns(calendar_attributes("data_pedido"))
    )
