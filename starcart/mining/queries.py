"""Market basket analysis and identity resolution queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from starcart.mining import affinity, identity
from starcart.model.shop import Shop


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs with their confidence and lift."""
    return affinity.compute_pair_affinity(
        affinity.build_baskets(Shop(spark, data_dir).carts())
    )


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent product sets of any size, as candidates for bundles."""
    return affinity.find_frequent_product_sets(
        affinity.build_baskets(Shop(spark, data_dir).carts())
    )


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph, to help target promotions."""
    return affinity.compute_centrality(
        affinity.build_baskets(Shop(spark, data_dir).carts())
    )


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return communities of co-purchased products, as an alternative to catalog categories."""
    shop = Shop(spark, data_dir)
    return affinity.detect_product_communities(
        affinity.build_baskets(shop.carts()), shop.products()
    )


def link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve accounts to people by transitively matching emails and phone numbers."""
    return identity.link_accounts(Shop(spark, data_dir).customers("email", "phone"))
