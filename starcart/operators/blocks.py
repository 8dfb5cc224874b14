"""Iterative sums over each item's co-occurring items, without reshuffling the baskets.

Baskets are partitioned into bounded blocks and items into slices, as in Spark's ALS. A ``tile``
holds one slice's ``items`` in one block, their entry ``counts``, and each entry's block-local basket
index in ``baskets``. Each sum shuffles one value per item and block in each direction.

UDFs are nested functions so that executors do not need to import this library.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starcart.functions.numbers import total

# A task holds one block in memory at a time. Blocks shrink to use all cores, down to the minimum.
MAX_BLOCK_ENTRIES = 8_000_000
MIN_BLOCK_ENTRIES = 250_000

# Take ids modulo a prime first, so that evenly spaced ids are distributed across all slices.
_PRIME = 1_000_003


class BasketBlocks:
    """A basket table partitioned for :meth:`partner_sums`, cached while used as a context manager."""

    def __init__(self, baskets: DataFrame) -> None:
        (num_entries,) = baskets.agg(total(F.size("items"))).first()
        num_cores = baskets.sparkSession.sparkContext.defaultParallelism
        target_parallelism = min(num_cores, num_entries // MIN_BLOCK_ENTRIES)
        # Use at least two blocks, since Spark would reshuffle a single partition for every sum.
        self.count = max(
            2, target_parallelism, math.ceil(num_entries / MAX_BLOCK_ENTRIES)
        )
        self._tiles = _tiles(baskets, self.count).repartition(self.count, "block")
        routes = self._tiles.select("block", "slice", "items")
        self._routes = routes.repartition(self.count, "slice")

    def __enter__(self) -> "BasketBlocks":
        # Spark only uses a cached table's partitioning once the cache is materialized.
        self._tiles.persist().count()
        self._routes.persist().count()
        return self

    def __exit__(self, *error: object) -> None:
        self._routes.unpersist()
        self._tiles.unpersist()

    def partner_sums(self, values: DataFrame) -> DataFrame:
        """For each ``item``, sum the other items' ``value`` across its baskets, as ``received``.

        ``values`` must have one row for every item in the baskets.
        """

        def route_values(routes: pa.Table, item_values: pa.Table) -> pa.Table:
            item_values = item_values.sort_by("item")
            route_items = routes["items"].combine_chunks()
            indices = np.searchsorted(
                item_values["item"].to_numpy(), route_items.values.to_numpy()
            )
            amounts = pa.ListArray.from_arrays(
                route_items.offsets, item_values["value"].to_numpy()[indices]
            )
            return routes.select(["block", "slice"]).append_column("amounts", amounts)

        def compute_partial_sums(tiles: pa.Table, messages: pa.Table) -> pa.Table:
            tiles, messages = tiles.sort_by("slice"), messages.sort_by("slice")
            counts, basket_indices = (
                pc.list_flatten(tiles[c]).to_numpy() for c in ("counts", "baskets")
            )
            amounts = messages["amounts"].combine_chunks()
            entry_values = np.repeat(amounts.values.to_numpy(), counts)
            partner_totals = (
                np.bincount(basket_indices, entry_values)[basket_indices] - entry_values
            )
            item_sums = np.add.reduceat(partner_totals, np.cumsum(counts) - counts)
            sums_by_slice = pa.ListArray.from_arrays(amounts.offsets, item_sums)
            return messages.select(["block", "slice"]).append_column(
                "amounts", sums_by_slice
            )

        def merge_partial_sums(routes: pa.Table, partial_sums: pa.Table) -> pa.Table:
            item_ids = pc.list_flatten(routes.sort_by("block")["items"]).to_numpy()
            amounts = pc.list_flatten(
                partial_sums.sort_by("block")["amounts"]
            ).to_numpy()
            unique_items, indices = np.unique(item_ids, return_inverse=True)
            return pa.table(
                {"item": unique_items, "received": np.bincount(indices, amounts)}
            )

        def group_cached(cached_df: DataFrame, key: str) -> GroupedData:
            # Re-alias the columns so that one plan can reference the table twice.
            return cached_df.toDF(*cached_df.columns).groupBy(key)

        def repartition_and_group(df: DataFrame, key: str) -> GroupedData:
            return df.repartition(self.count, key).groupBy(key)

        message_schema = "block long, slice long, amounts array<double>"
        item_slice = F.pmod(F.col("item").cast("long"), _PRIME) % self.count
        values_by_slice = repartition_and_group(
            values.select("item", "value", item_slice.alias("slice")), "slice"
        )
        messages = (
            group_cached(self._routes, "slice")
            .cogroup(values_by_slice)
            .applyInArrow(route_values, message_schema)
        )
        block_groups = group_cached(self._tiles, "block").cogroup(
            repartition_and_group(messages, "block")
        )
        partial_sums = block_groups.applyInArrow(compute_partial_sums, message_schema)
        slice_groups = group_cached(self._routes, "slice").cogroup(
            repartition_and_group(partial_sums, "slice")
        )
        return slice_groups.applyInArrow(
            merge_partial_sums, "item long, received double"
        )


def _tiles(baskets: DataFrame, num_blocks: int) -> DataFrame:
    """Build the non-empty tiles for ``num_blocks`` blocks and the same number of slices."""

    def build_block_tiles(block: pa.Table) -> pa.Table:
        item_lists = block["items"].combine_chunks()
        entries = item_lists.flatten().to_numpy()
        sort_order = np.lexsort((entries, entries % _PRIME % num_blocks))
        entries = entries[sort_order]
        item_starts = np.flatnonzero(np.r_[True, entries[1:] != entries[:-1], True])
        items = entries[item_starts[:-1]]
        slices, slice_starts = np.unique(items % _PRIME % num_blocks, return_index=True)
        slice_offsets = np.r_[slice_starts, len(items)]
        basket_indices = (
            pc.list_parent_indices(item_lists).to_numpy().astype(np.int32)[sort_order]
        )
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(slices)),
                "slice": slices,
                "items": pa.ListArray.from_arrays(slice_offsets, items),
                "counts": pa.ListArray.from_arrays(
                    slice_offsets, np.diff(item_starts).astype(np.int32)
                ),
                "baskets": pa.ListArray.from_arrays(
                    item_starts[slice_offsets], basket_indices
                ),
            }
        )

    tile_schema = "block long, slice long, items array<long>, counts array<int>, baskets array<int>"
    block_id = F.pmod(F.xxhash64("basket"), num_blocks).alias("block")
    baskets_with_block = baskets.filter(F.size("items") > 0).select(
        block_id, F.col("items").cast("array<long>")
    )
    return baskets_with_block.groupBy("block").applyInArrow(
        build_block_tiles, tile_schema
    )
