"""Item co-occurrence counts and frequent itemset mining.

A basket table has one row per ``basket`` with its distinct integer ``items`` in ascending order.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcart.operators.joins import lookup_join
from starcart.operators.spread import KeyLoad
from starcart.sources.scratch import ScratchSpace, materialize

# Maximum number of items paired locally. Baskets up to this size have a bounded cost per item;
# larger ones are pruned and salted across tasks, but are still counted exactly.
TILE_SIZE = 64


def explode_baskets(baskets: DataFrame) -> DataFrame:
    """Return one row per ``basket`` and ``item``, with the basket's ``size``."""
    return baskets.select(
        "basket", F.size("items").alias("size"), F.explode("items").alias("item")
    )


def count_items(baskets: DataFrame) -> DataFrame:
    """Return the ``count`` of baskets containing each ``item``."""
    return explode_baskets(baskets).groupBy("item").count()


def find_frequent_pairs(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the exact ``count`` of each item pair ``a < b`` in at least ``min_count`` baskets.

    Infrequent items are pruned first, and only small baskets have all their pairs enumerated. A rare
    item (in fewer than ``min_count`` large baskets) can form a frequent pair only if the pair also
    occurs in a small basket, so it is just looked up for small-basket candidates that can still
    reach the threshold. Only the remaining, common items of large baskets are self-joined.
    """
    count = F.col("count")
    large_count = F.col("in_large")
    is_large = F.col("size") > TILE_SIZE
    count_exprs = F.count("*").alias("count"), F.count_if(is_large).alias("in_large")
    frequent_items = (
        explode_baskets(baskets)
        .groupBy("item")
        .agg(*count_exprs)
        .filter(count >= min_count)
    )
    multi_item_entries = explode_baskets(baskets.filter(F.size("items") > 1))
    entries = materialize(
        lookup_join(multi_item_entries, frequent_items.drop("count"), "item"),
        "frequent-entries",
    )
    large_entries = entries.filter(is_large)
    common_entries = large_entries.filter(large_count >= min_count)
    rare_entries = large_entries.filter(large_count < min_count)

    def select_item_as(df: DataFrame, alias: str) -> DataFrame:
        return df.select("basket", "size", F.col("item").alias(alias))

    # ``spare`` is an upper bound on what large baskets can still add to a pair's count.
    self_joined = _salted_basket_join(
        select_item_as(common_entries, "a"), select_item_as(common_entries, "b"), "b"
    )
    large_pairs = self_joined.filter(F.col("a") < F.col("b")).withColumn(
        "spare", F.lit(0)
    )
    small_pairs = _enumerate_pairs(entries.filter(~is_large), min_count)
    pair_counts = (
        small_pairs.unionByName(large_pairs.select(*small_pairs.columns))
        .groupBy(*small_pairs.columns)
        .count()
    )
    candidates = materialize(
        pair_counts.filter(count + F.col("spare") >= min_count), "pairs"
    )

    def match_candidates(
        rare_col: str, partner_entries: DataFrame, partner_col: str
    ) -> DataFrame:
        candidate_baskets = lookup_join(
            candidates.filter(F.col("spare") > 0),
            select_item_as(rare_entries, rare_col),
            rare_col,
        )
        return lookup_join(
            candidate_baskets,
            select_item_as(partner_entries, partner_col),
            ["basket", partner_col],
            "left_semi",
        )

    rare_matches = match_candidates("a", large_entries, "b").unionByName(
        match_candidates("b", common_entries, "a")
    )
    extra_counts = rare_matches.groupBy("a", "b").agg(F.count("*").alias("further"))
    return (
        lookup_join(
            candidates, materialize(extra_counts, "further-pairs"), ["a", "b"], "left"
        )
        .select("a", "b", (count + F.coalesce("further", F.lit(0))).alias("count"))
        .filter(count >= min_count)
    )


def _enumerate_pairs(entries: DataFrame, min_count: int) -> DataFrame:
    """Return ``a, b, spare`` for every item pair in each small basket."""
    items = F.sort_array(F.collect_list(F.struct("item", "in_large"))).alias("items")
    upper_bound = F.least("a.in_large", "b.in_large")
    return (
        entries.groupBy("basket")
        .agg(items)
        .select("items", F.posexplode("items").alias("position", "a"))
        .select("a", F.explode(_items_after("position")).alias("b"))
        .withColumn("spare", F.when(upper_bound < min_count, upper_bound).otherwise(0))
        .withColumns({"a": F.col("a.item"), "b": F.col("b.item")})
    )


def partner_counts(baskets: DataFrame) -> DataFrame:
    """Return the exact number of distinct co-occurring items per ``item``, as ``partners``.

    Each basket is encoded as a sparse bitmap of 64-bit words, and the bitmaps are ORed per item. A
    small basket is attached to each of its items as one array, so its pairs are never shuffled.
    """

    def word_index(item_col: str) -> Column:
        return F.shiftright(item_col, 6).alias("word")

    def bit_mask(item_col: str) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(item_col, 64).cast("int")
        )

    def count_partners(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("other", F.explode_outer("items"))
            .groupBy("item", F.coalesce("word", word_index("other")))
            .agg(
                F.bit_count(F.bit_or(F.coalesce("bits", bit_mask("other")))).alias(
                    "seen"
                )
            )
            .groupBy("item")
            .agg((F.sum("seen") - 1).alias("partners"))
        )

    small_baskets, large_baskets = _split_by_size(baskets)
    small_cooccurrences = small_baskets.select(
        F.explode("items").alias("item"), "items"
    )
    large_entries = explode_baskets(large_baskets)
    bitmaps = large_entries.groupBy("basket", "size", word_index("item")).agg(
        F.bit_or(bit_mask("item")).alias("bits")
    )
    large_cooccurrences = _salted_basket_join(large_entries, bitmaps, "word").select(
        "item", "word", "bits"
    )
    cooccurrences = small_cooccurrences.unionByName(
        large_cooccurrences, allowMissingColumns=True
    )
    return KeyLoad.of(cooccurrences, "item").aggregate(cooccurrences, count_partners)


def find_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return every ``itemset`` (ascending, any size) with a ``count`` of at least ``min_count``.

    Itemsets grow by one item per iteration. Each iteration stores the basket suffixes that follow
    each frequent itemset, merging and weighting identical ones, then prunes items that are not
    frequent extensions. Unlike an FP-tree, this state does not have to fit in one task's memory.
    """
    is_frequent = F.col("count") >= min_count
    has_multiple_items = F.size("items") > 1
    frequent_items = materialize(count_items(baskets).filter(is_frequent), "itemsets")
    levels = [frequent_items.select(F.array("item").alias("itemset"), "count")]
    empty_itemset = F.array().cast(baskets.schema["items"].dataType)
    pruned = (
        lookup_join(
            explode_baskets(baskets.filter(has_multiple_items)),
            frequent_items,
            "item",
            "left_semi",
        )
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .withColumns({"itemset": empty_itemset, "weight": F.lit(1)})
    )
    with ScratchSpace(baskets.sparkSession) as scratch:
        while True:
            suffixes, metrics = scratch.measure(
                _extend_itemsets(pruned), rows=F.count("*")
            )
            if not metrics.rows:
                return reduce(DataFrame.unionByName, levels)
            extension_counts = (
                suffixes.select("itemset", "weight", F.explode("items").alias("item"))
                .groupBy("itemset", "item")
                .agg(F.sum("weight").alias("count"))
            )
            frequent_extensions = materialize(
                extension_counts.filter(is_frequent), "itemsets"
            )
            levels.append(frequent_extensions.select(_extended_itemset(), "count"))
            # The collected list is bounded: at most (lines / min_count) extensions per itemset.
            allowed_items = frequent_extensions.groupBy("itemset").agg(
                F.collect_list("item").alias("allowed")
            )
            candidates = lookup_join(
                suffixes.filter(has_multiple_items), allowed_items, "itemset"
            )
            pruned = candidates.withColumn(
                "items", F.array_intersect("items", "allowed")
            )


def _extend_itemsets(pruned: DataFrame) -> DataFrame:
    """Extend each ``itemset`` by each of its ``items``, keeping the suffix after the added item."""
    return (
        pruned.select("*", F.posexplode("items").alias("position", "item"))
        .filter(F.col("position") < F.size("items") - 1)
        .groupBy(_extended_itemset(), _items_after("position").alias("items"))
        .agg(F.sum("weight").alias("weight"))
    )


def _extended_itemset() -> Column:
    return F.array_append("itemset", F.col("item")).alias("itemset")


def _items_after(position: str) -> Column:
    return F.slice("items", F.col(position) + 2, F.size("items"))


def _split_by_size(baskets: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_small = F.size("items") <= TILE_SIZE
    return baskets.filter(is_small), baskets.filter(~is_small)


def _salted_basket_join(left: DataFrame, right: DataFrame, salt_col: str) -> DataFrame:
    """Join two tables on ``basket``, salted so that a large basket becomes many small join keys."""
    num_tiles = F.ceil(F.col("size") / TILE_SIZE)
    replicated_left = left.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    salted_right = right.withColumn(
        "tile", F.pmod(F.xxhash64(salt_col), num_tiles)
    ).drop("size")
    return replicated_left.join(salted_right.hint("merge"), ["basket", "tile"])
