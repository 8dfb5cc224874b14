"""Optional fixes for data issues that distort reports. They are never applied automatically."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.functions.text import collapse_spaces, match_key
from starcart.operators.joins import lookup_join
from starcart.operators.ordered import (
    latest_value,
    running_sum,
    with_running_aggregates,
)
from starcart.operators.top import top_n_per_group


def infer_order_dates(orders: DataFrame) -> DataFrame:
    """Impute ``data_pedido`` for undated orders, which monthly reports would otherwise exclude.

    Order ids are assigned chronologically, so an order falls between the dated orders with the
    nearest lower and higher id. The imputed date is ``date_before`` (forward fill), falling back to
    ``date_after`` (backward fill). ``neighbours_agree`` is true when both dates are equal.
    """
    has_date = F.col("data_pedido").isNotNull()
    forward_filled = with_running_aggregates(
        orders.select("pedido_id", "data_pedido"),
        [],
        ["pedido_id"],
        date_before=latest_value("data_pedido"),
        gap=running_sum(has_date.cast("int")),
    )
    next_dates = forward_filled.filter(has_date).select(
        (F.col("gap") - 1).alias("gap"), F.col("data_pedido").alias("date_after")
    )
    date_before = F.col("date_before")
    date_after = F.col("date_after")
    return lookup_join(
        forward_filled.filter(~has_date), next_dates, "gap", "left"
    ).select(
        "pedido_id",
        F.coalesce(date_before, date_after).alias("data_pedido"),
        date_before,
        date_after,
        F.coalesce(date_before == date_after, F.lit(False)).alias("neighbours_agree"),
    )


def conform_categories(products: DataFrame) -> DataFrame:
    """Standardize product category spellings, keeping the original as ``source_category``.

    Variants that differ only in case or whitespace split a category in every report. The most
    frequent variant is used, with ties broken by ascending code point order. Blanks become null.
    """
    keyed = products.withColumn("_key", match_key(collapse_spaces("categoria")))
    spelling_counts = keyed.groupBy("_key", "categoria").count()
    canonical = top_n_per_group(
        spelling_counts, ["_key"], [F.desc("count"), "categoria"], 1, "place"
    )
    source_products = keyed.withColumnRenamed("categoria", "source_category")
    conformed = lookup_join(
        source_products, canonical.select("_key", "categoria"), "_key", "left"
    )
    return conformed.select(*products.columns, "source_category")
