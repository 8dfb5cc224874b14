"""Iterative graph algorithms on DataFrames.

Each iteration is a few joins and aggregations, checkpointed to shared scratch space, so plans stay
short and a lost executor costs at most one iteration. Adjacency lists are never collected.
"""

import logging
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcart.operators.baskets import explode_baskets
from starcart.operators.blocks import BasketBlocks
from starcart.operators.joins import lookup_join
from starcart.sources.scratch import ScratchSpace, materialize

log = logging.getLogger(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of the edges ``(a, b)`` to ``root``, its component's lowest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so even a long chain takes only a logarithmic number of steps.
    """
    oriented = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    with ScratchSpace(edges.sparkSession) as scratch:
        links = scratch.materialize(
            oriented.filter(F.col("node") != F.col("root")).distinct()
        )
        while not _is_star_forest(links):
            links = scratch.materialize(
                _small_star(scratch.materialize(_large_star(links)))
            )
        return materialize(links, "components")


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's lower endpoint with that endpoint's lowest neighbour."""
    min_neighbours = _find_min_neighbours(links).withColumnRenamed("node", "root")
    joined = lookup_join(links, min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all its lower neighbours to the lowest of them."""
    member = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(links, _find_min_neighbours(links), "node")
    return joined.select(member.alias("node"), F.col("lowest").alias("root")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has a single root and no root points to another node."""
    occurrences = links.select("node").union(links.select("root").distinct())
    return occurrences.groupBy("node").count().filter(F.col("count") > 1).isEmpty()


def basket_pagerank(
    baskets: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute PageRank on the item co-occurrence graph, with one link per shared basket.

    Returns each linked ``item``, its total link ``weight`` and its ``score``. Links are never
    materialized: each item adds its score per link to its baskets and receives the other items'
    contributions. An iteration is therefore linear in the basket entries, regardless of basket
    size, and shuffles only scores.

    Score per link contracts by ``damping`` each iteration, so the last change bounds the remaining
    error. Iteration stops once that bound puts all scores within the relative ``tolerance``.
    """
    multi_item_baskets = baskets.filter(F.size("items") > 1)
    score, weight = F.col("score"), F.col("weight")
    relative_change = F.max(F.abs(score - F.col("before")) / weight) / F.min(
        score / weight
    )
    with BasketBlocks(multi_item_baskets) as blocks, ScratchSpace(
        baskets.sparkSession
    ) as scratch:
        link_weight = F.sum(F.col("size") - 1).alias("weight")
        weights = explode_baskets(multi_item_baskets).groupBy("item").agg(link_weight)
        state, graph_stats = scratch.measure(
            weights, items=F.count("*"), weight=F.sum(weight)
        )
        reset_prob = (1 - damping) / max(graph_stats.items, 1)
        state = state.withColumn(
            "score", reset_prob + damping * weight / F.lit(graph_stats.weight)
        )
        error = math.inf if graph_stats.items else 0.0
        while error > tolerance:
            next_state = _pagerank_step(blocks, state, reset_prob, damping)
            state, step_stats = scratch.measure(next_state, change=relative_change)
            error = step_stats.change * damping / (1 - damping)
            log.debug("PageRank is within %.2g of its solution", error)
        return materialize(state.select("item", "weight", "score"), "pagerank")


def _pagerank_step(
    blocks: BasketBlocks, state: DataFrame, reset_prob: float, damping: float
) -> DataFrame:
    """Compute each item's next ``score``, keeping the previous one in ``before``."""
    contributions = state.select(
        "item", (F.col("score") / F.col("weight")).alias("value")
    )
    return state.join(
        blocks.partner_sums(contributions).hint("shuffle_hash"), "item"
    ).select(
        "item",
        "weight",
        F.col("score").alias("before"),
        (reset_prob + damping * F.col("received")).alias("score"),
    )
