"""Modularity-based community detection.

Implements the Louvain method (Blondel et al., 2008) with all nodes moving in parallel. Each
iteration is a few joins and aggregations, materialized to shared scratch space. Node tables change
every iteration, so they use shuffle joins: a broadcast would send each version through the driver.

``members`` DataFrames hold each ``node`` with its weighted ``degree`` and its ``community``.
"""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.operators.baskets import explode_baskets, count_items
from starcart.operators.joins import shuffle_hash_lookup_join, lookup_join
from starcart.sources.scratch import ScratchSpace, materialize


def find_communities(edges: DataFrame, min_gain: float = 1e-4) -> DataFrame:
    """Assign a ``community`` to each ``node`` of the undirected, weighted edges ``(a, b, weight)``.

    Nodes move to their best neighbouring community while modularity improves by more than
    ``min_gain``. Each community is then collapsed into one node of the next level, until a level
    gains no more than ``min_gain``. Community labels are node ids.
    """
    both_directions = F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("neighbour")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("neighbour")),
    )
    metrics = {"nodes": F.count("*"), "weight": F.sum("degree")}
    with ScratchSpace(edges.sparkSession) as scratch:
        arcs = scratch.materialize(edges.select(F.inline(both_directions), "weight"))
        members, stats = scratch.measure(_init_singleton_communities(arcs), **metrics)
        assignments = members.select("node", "community")
        while stats.nodes:
            new_members, gain = _move_nodes(
                arcs, members, stats.weight, min_gain, scratch
            )
            assignments = scratch.materialize(
                _relabel(assignments, "community", new_members)
            )
            if gain <= min_gain:
                break
            community_arcs = _relabel(
                _relabel(arcs, "node", new_members), "neighbour", new_members
            )
            arcs = scratch.materialize(_merge_parallel_edges(community_arcs))
            members, stats = scratch.measure(
                _init_singleton_communities(arcs), **metrics
            )
        return materialize(assignments, "communities")


def assign_remaining_items(baskets: DataFrame, assignments: DataFrame) -> DataFrame:
    """Extend :func:`find_communities` to unassigned items that share a basket with another item.

    Within each basket, an item distributes a weight of 1 across the other items, and an unassigned
    item joins the best community by those weights. Labels propagate until no more items are
    reached. Items that co-occur only with unassigned items form their own communities.
    """
    multi_item_baskets = baskets.filter(F.size("items") > 1)
    community = F.col("community")
    metrics = {"weight": F.sum("degree"), "outsiders": F.count_if(community.isNull())}
    with ScratchSpace(baskets.sparkSession) as scratch:
        degrees = count_items(multi_item_baskets).toDF("node", "degree")
        members, stats = scratch.measure(
            shuffle_hash_lookup_join(degrees, assignments, "node", "left"), **metrics
        )
        prev_unassigned_count = None
        while stats.outsiders not in (0, prev_unassigned_count):
            weights = scratch.materialize(
                _compute_unassigned_weights(multi_item_baskets, members)
            )
            with_singletons = members.withColumn(
                "community", F.coalesce(community, "node")
            )
            choices = _best_communities(weights, with_singletons, stats.weight).select(
                "node", "best"
            )
            reachable = shuffle_hash_lookup_join(
                choices, weights.select("node").distinct(), "node", "left_semi"
            )
            joined = shuffle_hash_lookup_join(members, reachable, "node", "left")
            updated = joined.withColumn(
                "community", F.coalesce(community, "best")
            ).drop("best")
            prev_unassigned_count = stats.outsiders
            members, stats = scratch.measure(updated, **metrics)
            if stats.outsiders not in (0, prev_unassigned_count):
                multi_item_baskets = _get_baskets_with_unassigned_items(
                    multi_item_baskets, members, scratch
                )
        result = members.select("node", community).dropna()
        if stats.outsiders:
            result = result.unionByName(
                find_communities(_build_unassigned_edges(multi_item_baskets, members))
            )
        return materialize(result, "communities")


def _get_unassigned_entries(baskets: DataFrame, members: DataFrame) -> DataFrame:
    unassigned = members.filter(F.col("community").isNull()).select(
        F.col("node").alias("item")
    )
    return lookup_join(
        explode_baskets(baskets), unassigned, "item", "left_semi"
    ).select("basket", "item")


def _get_baskets_with_unassigned_items(
    baskets: DataFrame, members: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return baskets that still contain an unassigned item; only these can propagate a label."""
    basket_ids = scratch.materialize(
        _get_unassigned_entries(baskets, members).select("basket").distinct()
    )
    return scratch.materialize(baskets.join(basket_ids, "basket", "left_semi"))


def _compute_unassigned_weights(baskets: DataFrame, members: DataFrame) -> DataFrame:
    """Sum each unassigned item's weight per community, without generating item pairs."""
    labels = members.select("node", "community").toDF("item", "neighbour").dropna()
    basket_weights = (
        shuffle_hash_lookup_join(explode_baskets(baskets), labels, "item").groupBy(
            "basket", "neighbour"
        )
        # Sum as decimals so the result does not depend on partition order.
        .agg(F.sum((1 / (F.col("size") - 1)).cast("decimal(8,7)")).alias("weight"))
    )
    joined = lookup_join(
        _get_unassigned_entries(baskets, members),
        basket_weights.hint("merge"),
        "basket",
    )
    return _merge_parallel_edges(joined.withColumnRenamed("item", "node"))


def _build_unassigned_edges(baskets: DataFrame, members: DataFrame) -> DataFrame:
    """Link the first item to every other item in baskets that contain only unassigned items."""
    unassigned = members.filter(F.col("community").isNull()).select(
        F.col("node").alias("a")
    )
    unassigned_baskets = lookup_join(
        baskets.withColumn("a", F.get("items", 0)), unassigned, "a", "left_semi"
    )
    edges = unassigned_baskets.select(
        "a", F.explode("items").alias("b"), F.lit(1).alias("weight")
    )
    return edges.filter(F.col("a") != F.col("b"))


def _init_singleton_communities(arcs: DataFrame) -> DataFrame:
    degrees = arcs.groupBy("node").agg(F.sum("weight").alias("degree"))
    return degrees.withColumn("community", F.col("node"))


def _relabel(rows: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their community labels."""
    labels = members.select(
        F.col("node").alias(column), F.col("community").alias("_label")
    )
    return (
        shuffle_hash_lookup_join(rows, labels, column)
        .withColumn(column, F.col("_label"))
        .drop("_label")
    )


def _merge_parallel_edges(arcs: DataFrame) -> DataFrame:
    return arcs.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))


def _move_nodes(
    arcs: DataFrame,
    members: DataFrame,
    all_weight: float,
    min_gain: float,
    scratch: ScratchSpace,
) -> tuple[DataFrame, float]:
    """Run the local moving phase and return the best assignment with its modularity gain.

    Iterations alternate between moves to lower and higher labels, so neighbours never just swap.
    Stops when no node has a better community, or one iteration in each direction gains too little.
    """
    current, best = F.col("community"), F.col("best")
    non_loop_arcs = arcs.filter(F.col("node") != F.col("neighbour"))
    metrics = {"restless": F.count_if(best != current), "fit": F.sum("fit")}
    assignments, modularities = [], []
    for next_label in itertools.cycle(
        [F.least(current, best), F.greatest(current, best)]
    ):
        choices = _best_communities(
            _relabel(non_loop_arcs, "neighbour", members), members, all_weight
        )
        choices, stats = scratch.measure(choices, **metrics)
        assignments.append(members)
        modularities.append(float(stats.fit) / all_weight)
        prev_max_modularity = max(modularities[:-2], default=-math.inf)
        if not stats.restless or max(modularities) <= prev_max_modularity + min_gain:
            break
        members = choices.select("node", "degree", next_label.alias("community"))
    max_modularity = max(modularities)
    return (
        assignments[modularities.index(max_modularity)],
        max_modularity - modularities[0],
    )


def _best_communities(
    ties: DataFrame, members: DataFrame, all_weight: float
) -> DataFrame:
    """Add each member's ``best`` community: its current one or a ``neighbour`` from ``ties``.

    Also adds ``fit``, the node's gain from its current community. Up to a constant, the sum of
    ``fit`` equals the modularity times the total graph weight.
    """
    community = F.col("community").alias("neighbour")
    current = members.select("node", community, F.lit(0).alias("weight"))
    candidates = _merge_parallel_edges(
        ties.select(*current.columns).unionByName(current)
    )
    volumes = members.groupBy(community).agg(F.sum("degree").alias("volume"))
    is_current = F.col("neighbour") == F.col("community")
    other_volume = F.col("volume") - F.when(is_current, F.col("degree")).otherwise(0)
    gain = F.col("weight") - F.col("degree") * (other_volume / F.lit(all_weight))
    joined = shuffle_hash_lookup_join(
        shuffle_hash_lookup_join(candidates, volumes, "neighbour"), members, "node"
    )
    sort_key = F.struct(
        (-gain).alias("loss"), (~is_current).alias("moves"), "neighbour"
    )
    return joined.groupBy(*members.columns).agg(
        F.min(sort_key)["neighbour"].alias("best"),
        F.max(F.when(is_current, gain)).cast("decimal(28,9)").alias("fit"),
    )
