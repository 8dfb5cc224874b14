"""Market basket analysis: pair affinity, frequent itemsets, centrality and product communities."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.functions.numbers import percent
from starcart.operators.baskets import (
    find_frequent_itemsets,
    find_frequent_pairs,
    count_items,
    partner_counts,
)
from starcart.operators.communities import assign_remaining_items, find_communities
from starcart.operators.graphs import basket_pagerank
from starcart.operators.joins import shuffle_hash_lookup_join, lookup_join
from starcart.sources.scratch import materialize


def build_baskets(carts: DataFrame) -> DataFrame:
    """Build and materialize a basket table with the distinct product ids of each cart."""
    items = F.sort_array(F.array_except("products.id", F.array(F.lit(None))))
    baskets = carts.select(F.col("id").alias("basket"), items.alias("items"))
    return materialize(baskets.filter(F.size("items") > 0).distinct(), "baskets")


def compute_pair_affinity(baskets: DataFrame, min_orders: int = 3) -> DataFrame:
    """Compute lift and both confidences for product pairs in at least ``min_orders`` baskets."""
    pairs = find_frequent_pairs(baskets, min_orders).toDF(
        "product_a", "product_b", "pedidos"
    )
    item_counts = materialize(count_items(baskets), "popularity")
    for side in ("a", "b"):
        side_counts = item_counts.toDF(f"product_{side}", f"orders_{side}")
        pairs = lookup_join(pairs, side_counts, f"product_{side}")
    pair_orders = F.col("pedidos")
    orders_a = F.col("orders_a")
    orders_b = F.col("orders_b")
    lift = pair_orders * float(baskets.count()) / (orders_a.cast("double") * orders_b)
    confidences = {
        "confidence_ab": pair_orders / orders_a,
        "confidence_ba": pair_orders / orders_b,
    }
    return pairs.withColumns(confidences).withColumn("lift", lift)


def find_frequent_product_sets(
    baskets: DataFrame, min_orders: int = 10, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find itemsets that meet both ``min_orders`` and ``min_support`` (a fraction of baskets)."""
    basket_count = baskets.count()
    itemsets = find_frequent_itemsets(
        baskets, max(min_orders, math.ceil(min_support * basket_count))
    )
    return itemsets.select(
        F.array_join(F.col("itemset").cast("array<string>"), ",").alias("product_ids"),
        F.size("itemset").alias("set_size"),
        F.col("count").alias("pedidos"),
        F.try_divide("count", F.lit(basket_count)).alias("support"),
    )


def compute_centrality(baskets: DataFrame) -> DataFrame:
    """Compute each product's degree, total edge weight and PageRank in the co-purchase graph."""
    centrality = basket_pagerank(baskets).join(partner_counts(baskets), "item")
    return centrality.select(
        F.col("item").alias("produto_id"), "partners", "weight", "score"
    )


def detect_product_communities(
    baskets: DataFrame, products: DataFrame, min_orders: int = 3, min_lift: float = 2.0
) -> DataFrame:
    """Assign every catalog product to a community in the co-purchase graph.

    Two products share an edge if they co-occur in at least ``min_orders`` baskets with a lift of at
    least ``min_lift``. Communities are detected on those edges. The remaining products are assigned
    using all their baskets, or form new communities if those reach no existing one. A product that
    is still unassigned, or was never bought with another, becomes a singleton community.

    A community's id is its lowest product id. ``main_category`` is its most common category and
    ``main_category_pct`` is that category's share of its products. A low share indicates
    cross-category purchasing.
    """
    catalog = products.select("produto_id", "categoria")
    high_lift_pairs = compute_pair_affinity(baskets, min_orders).filter(
        F.col("lift") >= min_lift
    )
    edges = high_lift_pairs.select("product_a", "product_b", "pedidos").toDF(
        "a", "b", "weight"
    )
    labels = assign_remaining_items(baskets, find_communities(edges)).toDF(
        "produto_id", "community"
    )
    members = shuffle_hash_lookup_join(
        catalog, labels, "produto_id", "left"
    ).withColumn("community", F.coalesce("community", "produto_id"))
    top_category = F.min(F.struct((-F.col("count")).alias("rarity"), "categoria"))
    community_stats = (
        members.groupBy("community", "categoria")
        .agg(F.count("*").alias("count"), F.min("produto_id").alias("lowest"))
        .groupBy("community")
        .agg(
            F.min("lowest").alias("community_id"),
            F.sum("count").alias("community_size"),
            top_category["categoria"].alias("main_category"),
            percent(F.max("count"), F.sum("count")).alias("main_category_pct"),
        )
    )
    return lookup_join(members, community_stats, "community").drop("community")
