"""The four business rules: valid quantities and prices, and known customers and products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcart.concurrency import run_for_each
from starcart.functions.numbers import total
from starcart.model.staging import get_cart_headers, explode_cart_lines
from starcart.operators.joins import lookup_join
from starcart.sources.scratch import materialize

RULE_COUNTS = ("bad_quantity", "bad_price", "orphan_customers", "orphan_products")


def line_flags() -> dict[str, Column]:
    """Return quantity and price violation flags by column name. Nulls and zero prices are valid."""
    return {
        "bad_quantity": F.coalesce(F.col("quantidade") <= 0, F.lit(False)),
        "bad_price": F.coalesce(F.col("preco_unit") < 0, F.lit(False)),
    }


def is_valid_line() -> Column:
    """Return a predicate for lines that pass both the quantity and price rules."""
    flags = line_flags()
    return ~(flags["bad_quantity"] | flags["bad_price"])


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Return lines with an invalid quantity or price, with the line number and a flag per rule."""
    output_cols = [
        "pedido_id",
        "cliente_id",
        "line_no",
        "produto_id",
        "quantidade",
        "preco_unit",
    ]
    return lines.filter(~is_valid_line()).select(*output_cols).withColumns(line_flags())


def missing_keys(sales: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null ``key`` values in sales that are missing from the dimension."""
    return _aggregate_by_key(sales, dimension, key).filter("is_missing").select(key)


def _aggregate_by_key(
    sales: DataFrame, dimension: DataFrame, key: str, **flags: Column
) -> DataFrame:
    """Compute ``is_missing`` and a sales row count per flag for each ``key`` in either table.

    Aggregating the union avoids a join, and partial aggregation reduces hot keys before the shuffle.
    """
    sales_keys = sales.select(key, *(flag.alias(name) for name, flag in flags.items()))
    dimension_keys = dimension.select(key, F.lit(True).alias("listed"))
    is_missing = (F.col(key).isNotNull() & (F.count("listed") == 0)).alias("is_missing")
    all_keys = sales_keys.unionByName(dimension_keys, allowMissingColumns=True)
    return all_keys.groupBy(key).agg(
        is_missing, *(F.count_if(name).alias(name) for name in flags)
    )


def build_validation_report(
    carts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row counting invalid quantities, invalid prices and distinct orphan keys.

    Cart lines are exploded once. Customer ids come from the cart headers, without reading prices.
    """
    per_product = _aggregate_by_key(
        explode_cart_lines(carts), products, "produto_id", **line_flags()
    )
    product_violations = per_product.withColumn(
        "orphan_products", F.col("is_missing").cast("long")
    )
    orphan_customers = missing_keys(get_cart_headers(carts), customers, "cliente_id")
    customer_violations = orphan_customers.select(F.lit(1).alias("orphan_customers"))
    violations = product_violations.unionByName(
        customer_violations, allowMissingColumns=True
    )
    return violations.agg(*(total(name).alias(name) for name in RULE_COUNTS))


def find_orphan_sales(
    sales: DataFrame, dimension: DataFrame, key: str, with_nulls: bool = False
) -> DataFrame:
    """Return sales whose ``key`` is not in the dimension, including null keys if ``with_nulls``.

    The missing keys are materialized first. There are usually few enough to broadcast, which avoids
    shuffling the sales.
    """
    orphan_keys = materialize(missing_keys(sales, dimension, key), "missing-keys")
    flagged = lookup_join(
        sales, orphan_keys.withColumn("_missing", F.lit(True)), key, "left"
    )
    return flagged.filter(F.col("_missing") | (F.col(key).isNull() & with_nulls)).drop(
        "_missing"
    )


def find_orphan_keys(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each orphan customer and product id with its line and order counts."""
    dimensions = {
        "customer": (customers, "cliente_id"),
        "product": (products, "produto_id"),
    }

    def find_orphan_references(name: str) -> DataFrame:
        dimension, key = dimensions[name]
        orphans = find_orphan_sales(lines, dimension, key).withColumn(
            "dimension", F.lit(name)
        )
        return orphans.select("dimension", F.col(key).alias("missing_id"), "pedido_id")

    customer_orphans, product_orphans = run_for_each(
        lines.sparkSession, dimensions, find_orphan_references
    ).values()
    return (
        customer_orphans.unionByName(product_orphans)
        .groupBy("dimension", "missing_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("pedido_id").alias("pedidos"),
        )
    )
