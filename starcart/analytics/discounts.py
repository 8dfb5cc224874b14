"""Discount costs and the relationship between discount and quantity sold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.functions.money import from_cents, to_cents, total_money
from starcart.functions.numbers import percent
from starcart.operators.joins import lookup_join


def compute_discount_depth(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sum discounts and count lines that exceed the list discount, per category and brand.

    ``products`` must include the list discount as ``desconto_pct``. Unpriced lines are excluded.
    """
    revenue_sums = [
        total_money(name).alias(name) for name in ("valor_bruto", "valor_liquido")
    ]
    per_rate = (
        lines.filter(F.col("valor_liquido").isNotNull())
        .groupBy("produto_id", "desconto_pct")
        .agg(F.count("*").alias("lines"), *revenue_sums)
    )
    catalog = products.select(
        "produto_id", "categoria", "marca", F.col("desconto_pct").alias("list_pct")
    )
    lines_above_list = F.when(
        F.col("desconto_pct") > F.col("list_pct"), F.col("lines")
    ).otherwise(0)
    brand_totals = (
        lookup_join(per_rate, catalog, "produto_id")
        .groupBy("categoria", "marca")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(lines_above_list).alias("above_list"),
            *revenue_sums
        )
    )
    discount_amount = from_cents(to_cents("valor_bruto") - to_cents("valor_liquido"))
    return brand_totals.select(
        "categoria",
        "marca",
        "line_count",
        "valor_bruto",
        discount_amount.alias("valor_desconto"),
        F.col("valor_liquido").alias("faturamento"),
        percent(discount_amount, "valor_bruto").alias("effective_pct"),
        F.col("above_list").alias("above_catalog_lines"),
    )


def regress_quantity_on_discount(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least squares regression of line quantity on discount percentage for each category.

    Only lines with a positive quantity and a discount from 0 to 100 are included. The fit is null
    if all discounts are equal, and ``r_squared`` is also null if all quantities are equal.
    """
    discount = F.col("desconto_pct")
    quantity = F.col("quantidade")
    valid_lines = lines.filter((quantity > 0) & discount.between(0, 100))
    has_fit = F.min(discount) < F.max(discount)
    has_correlation = has_fit & (F.min(quantity) < F.max(quantity))
    return (
        lookup_join(
            valid_lines, products.select("produto_id", "categoria"), "produto_id"
        )
        .groupBy("categoria")
        .agg(
            F.count("*").alias("line_count"),
            F.when(has_fit, F.regr_slope(quantity, discount)).alias("slope"),
            F.when(has_fit, F.regr_intercept(quantity, discount)).alias("intercept"),
            F.when(has_correlation, F.regr_r2(quantity, discount)).alias("r_squared"),
        )
    )
