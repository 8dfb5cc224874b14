"""Approximate aggregations: each task builds fixed-size sketches, and only those are shuffled."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcart.functions import ColumnOrName
from starcart.functions.dates import month_label, month_start
from starcart.operators.joins import lookup_join
from starcart.sources.scratch import materialize

# Sketches with 2^14 buckets have a standard error below 1%, so an error of 5% is six sigma away.
SKETCH_BITS = 14
# A quantile's rank error is at most 1/2,000 of the group size.
QUANTILE_ACCURACY = 2_000
# This many counters keep the frequency error below 0.05% of the group size.
FREQUENCY_COUNTERS = 8_192

ROLLING_DAYS = (1, 7, 30)
ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _estimate_distinct_count(sketches: ColumnOrName) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketches)), F.lit(0))


def buyer_sketches(dated_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of buyers and orders per month and category."""
    return (
        lookup_join(
            dated_lines, products.select("produto_id", "categoria"), "produto_id"
        )
        .groupBy(month_start("data_pedido").alias("month"), "categoria")
        .agg(
            F.hll_sketch_agg("cliente_id", SKETCH_BITS).alias("buyers"),
            F.hll_sketch_agg("pedido_id", SKETCH_BITS).alias("orders"),
        )
        .select(month_label("month").alias("ano_mes"), "categoria", "buyers", "orders")
    )


def build_buyers_cube(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers and orders using only the output of :func:`buyer_sketches`.

    ``level`` is 0 per month and category, 1 per month, 2 per category and 3 overall.
    """
    cube = sketches.cube("ano_mes", "categoria").agg(
        F.grouping_id().cast("int").alias("level"),
        _estimate_distinct_count("buyers").alias("clientes"),
        _estimate_distinct_count("orders").alias("pedidos"),
    )
    return cube.select("level", "ano_mes", "categoria", "clientes", "pedidos")


def estimate_rolling_buyers(dated_orders: DataFrame) -> DataFrame:
    """Estimate trailing 1-, 7- and 30-day distinct buyers for every day of the sales period."""
    daily_sketches = (
        dated_orders.filter(F.col("cliente_id").isNotNull())
        .groupBy(F.col("data_pedido").alias("sold_on"))
        .agg(F.hll_sketch_agg("cliente_id", SKETCH_BITS).alias("buyers"))
    )
    # Replicate each daily sketch to every date whose rolling window includes it, and at least up
    # to the next day with sales, so that dates in long gaps still get a row.
    uncapped_end_date = F.greatest(
        F.date_add("sold_on", max(ROLLING_DAYS) - 1),
        F.lead("sold_on").over(Window.orderBy("sold_on")),
    )
    end_date = F.least(uncapped_end_date, F.max("sold_on").over(Window.partitionBy()))
    days_since_sale = F.datediff("data", "sold_on")
    estimates = (
        _estimate_distinct_count(F.when(days_since_sale < days, F.col("buyers"))).alias(
            f"buyers_{days}d"
        )
        for days in ROLLING_DAYS
    )
    return (
        daily_sketches.withColumn("until", end_date)
        .withColumn("data", F.explode(F.sequence("sold_on", "until")))
        .groupBy("data")
        .agg(*estimates)
    )


def estimate_category_overlap(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the union and intersection of buyers for each pair of non-null categories.

    Pairs are built from per-category theta sketches, which avoids a buyer-level self-join.
    """
    categorized = products.select("produto_id", "categoria").dropna()
    sketches = (
        lookup_join(
            lines.filter(F.col("cliente_id").isNotNull()), categorized, "produto_id"
        )
        .groupBy("categoria")
        .agg(F.theta_sketch_agg("cliente_id", SKETCH_BITS).alias("buyers"))
    )
    materialized = materialize(sketches, "category-buyers")
    # Only category names go through the unpartitioned window. Pairs are generated in parallel and
    # then joined to their sketches.
    row_number = F.row_number().over(Window.orderBy("categoria")).alias("number")
    categories = materialized.select("categoria", row_number).repartition("number")
    pair_keys = categories.filter(F.col("number") > 1).select(
        F.col("categoria").alias("category_b"),
        F.explode(F.sequence(F.lit(1), F.col("number") - 1)).alias("number"),
    )
    with_first_sketch = lookup_join(
        pair_keys.join(categories, "number"), materialized, "categoria"
    )
    pairs = lookup_join(
        with_first_sketch, materialized.toDF("category_b", "buyers_b"), "category_b"
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("buyers", "buyers_b", SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("buyers", "buyers_b")
    )
    return pairs.select(
        F.col("categoria").alias("category_a"),
        "category_b",
        union_size.alias("buyers_either"),
        F.least(intersection_size, union_size).alias("buyers_both"),
    )


def estimate_order_value_quantiles(dated_orders: DataFrame) -> DataFrame:
    """Return the exact order count and approximate p50, p90 and p99 order values per month."""
    order_value = F.coalesce("valor_liquido", F.lit(0.0))
    estimates = F.percentile_approx(
        order_value, list(ORDER_VALUE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    monthly = dated_orders.groupBy(month_start("data_pedido").alias("month")).agg(
        F.count("*").alias("pedidos"),
        *(
            estimates[index].alias(name)
            for index, name in enumerate(ORDER_VALUE_QUANTILES)
        ),
    )
    return monthly.select(
        month_label("month").alias("ano_mes"), "pedidos", *ORDER_VALUE_QUANTILES
    )


def find_frequent_products(
    dated_lines: DataFrame, min_share: float = 0.004
) -> DataFrame:
    """Find products estimated to account for at least ``min_share`` of a month's lines.

    Memory per month is fixed regardless of catalog size. Given the counters' error bound, the
    default reports every product with at least 0.5% of the lines and none with less than 0.3%.
    """
    # Set k to twice the number of products that could actually reach min_share.
    top_k = 2 * math.ceil(1 / min_share)
    heavy_hitters = F.call_function(
        "approx_top_k",
        F.col("produto_id"),
        F.lit(top_k),
        F.lit(max(top_k, FREQUENCY_COUNTERS)),
    )
    monthly = (
        dated_lines.filter(F.col("produto_id").isNotNull())
        .groupBy(month_start("data_pedido").alias("month"))
        .agg(F.count("*").alias("month_lines"), heavy_hitters.alias("leaders"))
    )
    return monthly.select(
        month_label("month").alias("ano_mes"),
        F.inline("leaders").alias("produto_id", "estimated_lines"),
        "month_lines",
    ).filter(F.col("estimated_lines") >= min_share * F.col("month_lines"))
