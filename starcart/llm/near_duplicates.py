"""Near-duplicate detection by MinHash with tensored banding.

1. Each text is sketched once, and texts with identical shingle sets are deduplicated.
2. LSH bucket keys are built from half keys that occur more than once; no other key can collide.
3. A cluster of duplicates fills hundreds of buckets with mostly the same documents, so overlapping
   buckets are merged into candidate groups. Every bucket is fully contained in some group.
4. Groups are searched in tiles of bounded size. A bitmap prefilter selects the texts to fetch.
   Edges are then verified on full shingle sets, skipping pairs that are already connected.
5. A group too large for one tile is randomly partitioned into tiles twice, which connects a large
   cluster of near-duplicates in linear time. Documents still outside the group's largest component
   are then compared with all its members, block by block, so that no edge is missed.

No step materializes all pairs in a bucket or holds more than one tile in memory.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starcart.llm.shingles import JaccardSimilarity, TensoredBanding, bitmap
from starcart.llm.tasks import add_columns, map_sorted_groups, sanitise_utf8
from starcart.operators.graphs import connected_components
from starcart.operators.joins import lookup_join
from starcart.sources.scratch import ScratchSpace, materialize

_SKETCH_SCHEMA = "n_shingles long, digest binary, halves array<long>, bitmap binary"
# Document weight is its shingle count plus this, which bounds both a block's size and pair count.
_BASE_WEIGHT = 256
_MAX_BROADCAST_IDS = 1_000_000


def find_near_duplicates(
    docs: DataFrame,
    resemblance: JaccardSimilarity = JaccardSimilarity(),
    banding: TensoredBanding = TensoredBanding(),
    block_weight: int = 1 << 20,
) -> DataFrame:
    """Cluster ``doc_id, text`` rows and return ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id in a connected component of similar texts, and that document
    is marked ``kept``. There are no false positive edges. The default banding misses a pair with
    probability 2e-5 at a similarity of 0.8 and 5e-7 at 0.85; a lower threshold needs more half
    bands or fewer rows. ``block_weight`` limits the shingles that a task compares at once.

    Texts that are null or have no words never match. Rows with a null id never match and are kept.
    Rows that share an id are treated as one document, but each gets a row in the result. Texts are
    never truncated.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitise_utf8("text").alias("text")
    )
    doc_id = F.col("doc_id")
    is_eligible = doc_id.isNotNull() & (F.col("n_shingles") > 0)
    with ScratchSpace(docs.sparkSession) as scratch:
        sketch_fn = partial(_compute_sketches, resemblance, banding)
        sketched = add_columns(texts, [F.col("text")], _SKETCH_SCHEMA, sketch_fn).drop(
            "text"
        )
        sketches = scratch.materialize(sketched)
        by_set = sketches.filter(is_eligible).groupBy(
            "digest", "n_shingles", "halves", "bitmap"
        )
        unique_sketches = scratch.materialize(by_set.agg(F.min(doc_id).alias("doc_id")))

        members = lookup_join(
            _build_candidate_groups(unique_sketches, scratch),
            unique_sketches.drop("digest", "halves"),
            "doc_id",
        )
        components = _EdgeFinder(texts, resemblance, block_weight, scratch).components(
            members
        )

        digest_labels = _with_component_labels(
            unique_sketches.select("digest", "doc_id"), components
        ).drop("doc_id")
        labelled = lookup_join(
            sketches.drop("halves", "bitmap"), digest_labels, "digest", "left"
        )
        component_id = F.when(is_eligible, F.least("label", doc_id)).otherwise(doc_id)
        is_kept = component_id.eqNullSafe(doc_id).alias("kept")
        result = labelled.select(
            doc_id, "n_shingles", component_id.alias("component_id"), is_kept
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, resemblance: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, one per id, with all their columns.

    An id is dropped if any of its rows is a near-duplicate of a document with a smaller id. When a
    retained id has several rows, the longest text is kept, with ties broken by row content. All
    rows with a null id are kept.

    Texts are joined only to ids that have rows to drop, which avoids a shuffle when those are few.
    """
    doc_id, is_kept = F.col("doc_id"), F.col("kept")
    flagged = find_near_duplicates(docs, resemblance).filter(doc_id.isNotNull())
    per_id = flagged.groupBy(doc_id).agg(
        F.every(is_kept).alias("kept"), F.count("*").alias("rows")
    )
    affected_ids = materialize(
        per_id.filter(~is_kept | (F.col("rows") > 1)), "losing-ids"
    )
    repeated_ids = materialize(affected_ids.filter(is_kept), "repeated-ids")

    # Pack each row into a struct so its column names cannot collide with those used here.
    keyed = docs.select(doc_id.cast("long"), F.struct("*").alias("row"))
    longest_row = F.max_by(
        "row", F.struct(F.length("row.text"), F.to_json("row"))
    ).alias("row")
    deduplicated = (
        lookup_join(keyed, repeated_ids, "doc_id", "left_semi")
        .groupBy(doc_id)
        .agg(longest_row)
    )
    return (
        lookup_join(keyed, affected_ids, "doc_id", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def _compute_sketches(
    resemblance: JaccardSimilarity, banding: TensoredBanding, texts: pa.Array
) -> Iterator[tuple]:
    shingle_sets = (resemblance.hashes(text or "") for text in texts.to_pylist())
    return zip(
        *(
            (len(s), xxh3_128_digest(s), banding.halves(s), bitmap(s))
            for s in shingle_sets
        )
    )


def _with_bucket_representatives(entries: DataFrame) -> DataFrame:
    """Keep entries whose ``key`` has multiple documents, adding their smallest id as ``leader``."""
    id_bounds = F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    shared_keys = (
        entries.groupBy("key").agg(*id_bounds).filter(F.col("leader") < F.col("last"))
    )
    return lookup_join(entries, shared_keys.drop("last"), "key")


def _build_candidate_groups(sketches: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``home, doc_id`` rows; documents in the same LSH bucket share a group id, ``home``."""
    half_keys = sketches.select("doc_id", F.explode("halves").alias("key"))
    shared_half_keys = (
        _with_bucket_representatives(half_keys)
        .groupBy("doc_id")
        .agg(F.collect_list("key").alias("halves"))
    )
    buckets = (
        shared_half_keys.withColumn(
            "left", F.explode(F.filter("halves", lambda key: key % 2 == 0))
        )
        .withColumn("right", F.explode(F.filter("halves", lambda key: key % 2 != 0)))
        .select("doc_id", F.xxhash64("left", "right").alias("key"))
    )
    bucket_members = scratch.materialize(
        _with_bucket_representatives(buckets).select("leader", "doc_id").distinct()
    )
    # A bucket's group id is the smallest id that shares any bucket with its representative.
    group_ids = bucket_members.groupBy("doc_id").agg(F.min("leader").alias("home"))
    group_members = lookup_join(
        bucket_members, group_ids.withColumnRenamed("doc_id", "leader"), "leader"
    )
    return group_members.select("home", "doc_id").distinct()


def _with_component_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``label``: the smallest id that each ``doc_id`` is known to be connected to."""
    roots = components.withColumnRenamed("node", "doc_id")
    with_roots = lookup_join(rows, roots, "doc_id", "left")
    return with_roots.withColumn("label", F.coalesce("root", "doc_id")).drop("root")


class _EdgeFinder:
    """Finds similarity edges within candidate groups, tile by tile."""

    def __init__(
        self,
        texts: DataFrame,
        resemblance: JaccardSimilarity,
        block_weight: int,
        scratch: ScratchSpace,
    ) -> None:
        self._texts = texts
        self._resemblance = resemblance
        self._block_weight = block_weight
        self._scratch = scratch

    def components(self, members: DataFrame) -> DataFrame:
        """Return ``node, root`` for each member that is not the smallest id in its component."""
        members = self._scratch.materialize(members)
        block_counts = members.groupBy("home").agg(
            self._blocks(_total_weight()).alias("blocks")
        )
        oversized_groups, metrics = self._scratch.measure(
            block_counts.filter("blocks > 1"), homes=F.count("*")
        )
        components = connected_components(
            self._links(_assign_random_tiles(members, oversized_groups))
        )
        if not metrics.homes:
            return components
        labelled_members = _with_component_labels(
            lookup_join(members, oversized_groups, "home", "left_semi"), components
        )
        extra_edges = self._links(
            self._remaining_tiles(self._scratch.materialize(labelled_members))
        )
        extra_edges, metrics = self._scratch.measure(extra_edges, links=F.count("*"))
        return (
            connected_components(extra_edges.union(components))
            if metrics.links
            else components
        )

    def _blocks(self, weight: Column) -> Column:
        return F.ceil(weight / self._block_weight)

    def _remaining_tiles(self, labelled_members: DataFrame) -> DataFrame:
        """Build tiles pairing each block outside a group's largest component with every block."""
        weights = labelled_members.groupBy("home", "label").agg(
            _total_weight().alias("weight")
        )
        block_layout = weights.groupBy("home").agg(
            F.max(F.struct("weight", "label"))["label"].alias("core"),
            self._blocks(F.max("weight")).alias("inner"),
            self._blocks(F.sum("weight") - F.max("weight")).alias("outer"),
        )
        inner_count, outer_count, own_block, other_block = map(
            F.col, ("inner", "outer", "own", "other")
        )
        in_largest_component = F.col("label") == F.col("core")
        doc_hash = F.xxhash64("doc_id")
        tile_count = F.when(in_largest_component, outer_count).otherwise(
            outer_count + inner_count
        )
        block_id = F.when(
            in_largest_component, outer_count + F.pmod(doc_hash, inner_count)
        ).otherwise(F.pmod(doc_hash, outer_count))
        return (
            lookup_join(labelled_members, block_layout.filter(outer_count > 0), "home")
            .withColumn("own", block_id)
            .withColumn("other", F.explode(F.sequence(F.lit(0), tile_count - 1)))
            .withColumn(
                "tile",
                F.xxhash64(
                    "home",
                    F.least(own_block, other_block),
                    F.greatest(own_block, other_block),
                ),
            )
            .withColumn(
                "side",
                F.when(own_block == other_block, F.col("doc_id")).otherwise(own_block),
            )
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Find edges ``a, b`` between labels of similar documents on different sides of a tile."""
        sketches = _by_tile(tiles, "doc_id", "label", "side", "n_shingles", "bitmap")
        prefilter_fn = partial(_prefilter_candidates, self._resemblance)
        candidates = map_sorted_groups(
            sketches, "tile long, doc_id long, label long", prefilter_fn
        )
        candidates, metrics = self._scratch.measure(candidates, rows=F.count("*"))
        if metrics.rows <= _MAX_BROADCAST_IDS:
            candidates = F.broadcast(candidates)
        # Deduplicate first, since identical rows would all be sent to the same tile.
        candidate_texts = lookup_join(self._texts, candidates, "doc_id").distinct()
        texts = _by_tile(candidate_texts, "doc_id", "label", "text")
        return map_sorted_groups(
            texts, "a long, b long", partial(_verify_candidates, self._resemblance)
        )


def _total_weight() -> Column:
    return F.sum(F.col("n_shingles") + _BASE_WEIGHT)


def _assign_random_tiles(members: DataFrame, oversized_groups: DataFrame) -> DataFrame:
    """Assign one tile per group; hash oversized groups into ``blocks`` twice, independently."""
    block_count = F.coalesce("blocks", F.lit(1))
    block_id = F.pmod(F.xxhash64("deal", "doc_id"), block_count)
    return (
        lookup_join(members, oversized_groups, "home", "left")
        .withColumn(
            "deal", F.explode(F.sequence(F.lit(1), F.least(block_count, F.lit(2))))
        )
        .withColumn("tile", F.xxhash64("home", "deal", block_id))
        .withColumns({"label": F.col("doc_id"), "side": F.col("doc_id")})
    )


def _by_tile(rows: DataFrame, *columns: str) -> DataFrame:
    return (
        rows.select("tile", *columns)
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
    )


def _prefilter_candidates(
    resemblance: JaccardSimilarity, tile: int, members: Iterator[tuple]
) -> Iterator[tuple]:
    """Return the members of a tile whose bitmaps do not rule out a new edge."""
    doc_ids, labels, sides, sizes, bitmaps = zip(
        *sorted(members, key=lambda member: member[3])
    )
    is_candidate = np.zeros(len(doc_ids), bool)
    groupings = np.array(labels), np.array(sides)
    for i, candidates in resemblance.possible_partners(
        np.array(sizes), bitmaps, *groupings
    ):
        is_candidate[i] = is_candidate[candidates] = True
    return ((tile, doc_ids[i], labels[i]) for i in np.flatnonzero(is_candidate))


def _verify_candidates(
    resemblance: JaccardSimilarity, _: int, members: Iterator[tuple]
) -> list[tuple]:
    """Verify a tile's pairs; return an edge from each merged label to its component's minimum."""
    sketches = []
    for _, label, text in members:
        hashes = resemblance.hashes(text or "")
        sketches.append((len(hashes), bitmap(hashes), label, text or ""))
    sizes, bitmaps, initial_labels, texts = zip(*sorted(sketches))
    labels = np.array(initial_labels)
    get_shingles = lru_cache(maxsize=8)(resemblance.shingles)
    for i, candidates in resemblance.possible_partners(
        np.array(sizes), bitmaps, labels
    ):
        while len(candidates := candidates[labels[candidates] != labels[i]]):
            j, candidates = candidates[0], candidates[1:]
            if resemblance.holds(get_shingles(texts[i]), get_shingles(texts[j])):
                min_label, max_label = sorted(labels[[i, j]])
                labels[labels == max_label] = min_label
    return sorted(
        {edge for edge in zip(initial_labels, labels.tolist()) if edge[0] != edge[1]}
    )
