"""Approximate nearest neighbours by inner product, with one vantage-point tree per shard.

The inner product is not a metric, so each shard's vectors get an extra coordinate that lifts them
onto a sphere. There the largest inner product is the smallest Euclidean distance (Bachrach et al.,
2014), and the triangle inequality bounds the distance from a query to a subtree (Yianilos, 1993).

Trees are stored implicitly in row order. A node is a range of positions: the vantage point, then
the half inside its ``radius``, then the half outside. A range without a radius is a leaf.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.llm import vectors as tiling
from starcart.llm.tasks import deal, compute_partition_count, prepare_workers
from starcart.sources.scratch import materialize

_QUERY_BATCH_SIZE = 512
# Upper bound on the rounding error of a distance on the unit sphere.
_DISTANCE_TOLERANCE = 1e-6


def build_index(
    vectors: DataFrame, shard_rows: int = tiling.SHARD_ROWS, leaf_size: int = 64
) -> DataFrame:
    """Index every ``vec_id, embedding`` in random shards of about ``shard_rows`` rows.

    The index is an ordinary table, ``shard, position, vec_id, embedding, radius``, that can be
    saved and searched later. Null ids are dropped, as are vectors that are null, empty, zero, or
    contain a null or non-finite component. Rows are deduplicated by id.
    """
    prepare_workers(vectors.sparkSession)
    shard_count = compute_partition_count(vectors.count(), shard_rows)
    sharded = _filter_searchable_vectors(vectors).withColumn(
        "shard", tiling.hash_partition_id(shard_count)
    )
    embedding_type = sharded.schema["embedding"].dataType.simpleString()

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id").select(["shard", "vec_id", "embedding"])
        order, radius = _build_tree_layout(
            _lift_to_unit_sphere(tiling.as_matrix(shard, np.float64)), leaf_size
        )
        tree = shard.take(order).add_column(
            1, "position", pa.array(np.arange(len(order)))
        )
        return tree.append_column("radius", pa.array(radius, mask=np.isnan(radius)))

    schema = f"shard long, position long, vec_id long, embedding {embedding_type}, radius double"
    by_shard = deal(sharded, "shard", shard_count).groupBy("task", "shard")
    return materialize(by_shard.applyInArrow(build_shard, schema), "vantage-index")


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    relaxation: float = 3.0,
    block_rows: int = tiling.BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` inner products found per query as ``query_id, rank, vec_id, score``.

    A subtree is pruned if ``relaxation`` times its minimum possible distance exceeds the current
    k-th best distance. At 1 the search is exact; higher values prune more and may miss neighbours.
    The lower the intrinsic dimensionality of the vectors, the more a given factor prunes.

    Queries are cleaned like the indexed vectors, and never match their own id. Scores are summed
    in double precision in component order, so equal vectors tie, and ties go to the smaller id.
    When two vectors differ in dimension, the shorter is zero-padded.
    """
    if relaxation < 1 or k < 1:
        raise ValueError("relaxation and k must be at least 1")
    shard_count = (index.agg(F.max("shard")).first()[0] or 0) + 1
    block_count = compute_partition_count(queries.count(), block_rows)
    search_fn = partial(_search_tile, k, relaxation)
    schema = tiling.MATCH_SCHEMA_TEMPLATE.format("double")
    matches = tiling.for_each_tile(
        _filter_searchable_vectors(queries),
        block_count,
        index,
        shard_count,
        schema,
        search_fn,
    )
    return tiling.select_top_k_matches(matches, k)


def _filter_searchable_vectors(vectors: DataFrame) -> DataFrame:
    return tiling.clean_vectors(vectors.filter(F.exists("embedding", lambda x: x != 0)))


def _lift_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Scale the vectors into the unit ball and append a coordinate that gives them unit norm."""
    scaled = vectors / np.linalg.norm(vectors, axis=1).max()
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _split_index(start: int, end: int) -> int:
    return (start + 1 + end) // 2


def _build_tree_layout(
    points: np.ndarray, leaf_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the point indices in tree order and the radius at each position (NaN in leaves)."""
    order = np.arange(len(points))
    radius = np.full(len(points), np.nan)
    stack = [(0, len(points))]
    while stack:
        start, end = stack.pop()
        if end - start <= max(leaf_size, 2):
            continue
        # Use the point farthest from the parent's vantage point, as boundary points split well.
        vantage = order[end - 1]
        others = order[start : end - 1]
        distance = np.linalg.norm(points[others] - points[vantage], axis=1)
        nearest_first = np.argsort(distance, kind="stable")
        order[start:end] = np.append(vantage, others[nearest_first])
        middle = _split_index(start, end)
        radius[start] = distance[nearest_first[middle - start - 1]]
        stack += [(start + 1, middle), (middle, end)]
    return order, radius


class _ShardTree:
    """In-memory vantage-point tree for one shard of the index."""

    def __init__(self, shard: pa.Table) -> None:
        shard = shard.sort_by("position")
        self.ids = shard["vec_id"].to_numpy()
        self.vectors = tiling.as_matrix(shard, np.float64)
        self.radius = shard["radius"].to_numpy()
        self.longest = np.linalg.norm(self.vectors, axis=1).max()


def _search_tile(
    k: int, relaxation: float, block: pa.Table, shard: pa.Table
) -> Iterator[tuple]:
    tree = _ShardTree(shard)
    for start in range(0, len(block), _QUERY_BATCH_SIZE):
        yield _BatchSearch(
            tree, block.slice(start, _QUERY_BATCH_SIZE), k, relaxation
        ).run()


class _BatchSearch:
    """Traverses one tree for a batch of queries, using one matrix product per node."""

    def __init__(
        self, tree: _ShardTree, queries: pa.Table, k: int, relaxation: float
    ) -> None:
        dim = tree.vectors.shape[1]
        self.tree = tree
        self.k = k
        self.relaxation = relaxation
        self.ids = queries["vec_id"].to_numpy()
        self.queries = tiling.as_matrix(queries, np.float64, dim)
        scale = np.linalg.norm(self.queries, axis=1) * tree.longest
        self.scale = np.where(scale > 0, scale, 1)
        self.rounding = self.scale * 4 * dim * np.finfo(np.float64).eps
        # Each query's current top-k scores, with the lowest in column 0.
        self.best = np.full((len(queries), k), -np.inf)
        self.first_leaf = np.full(len(queries), -1)
        self.hits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, neighbour ids and scores for at most k neighbours per query."""
        query_idx = np.arange(len(self.ids))
        self._descend(0, len(self.tree.ids), query_idx)
        self._visit(0, len(self.tree.ids), query_idx, np.zeros(len(query_idx)))
        return self._winners()

    def _descend(self, start: int, end: int, query_idx: np.ndarray) -> None:
        """Search the leaf that each query falls into, so that pruning starts with a tight bound."""
        if not len(query_idx):
            return
        if np.isnan(self.tree.radius[start]):
            self.first_leaf[query_idx] = start
            self._offer(start, end, query_idx)
            return
        scores = self.queries[query_idx] @ self.tree.vectors[start]
        is_inside = self._distance(query_idx, scores) < self.tree.radius[start]
        self._descend(start + 1, _split_index(start, end), query_idx[is_inside])
        self._descend(_split_index(start, end), end, query_idx[~is_inside])

    def _visit(
        self, start: int, end: int, query_idx: np.ndarray, lower_bound: np.ndarray
    ) -> None:
        """Search or prune a subtree, given a ``lower_bound`` on its distance from each query."""
        search_radius = self._distance(query_idx, self.best[query_idx, 0])
        should_visit = (
            self.relaxation * (lower_bound - _DISTANCE_TOLERANCE) <= search_radius
        )
        query_idx = query_idx[should_visit]
        lower_bound = lower_bound[should_visit]
        if not len(query_idx):
            return
        if np.isnan(self.tree.radius[start]):
            self._offer(start, end, query_idx[self.first_leaf[query_idx] != start])
            return
        scores = self._offer(start, start + 1, query_idx)[:, 0]
        margin = self._distance(query_idx, scores) - self.tree.radius[start]
        self._visit(
            start + 1,
            _split_index(start, end),
            query_idx,
            np.maximum(lower_bound, margin),
        )
        self._visit(
            _split_index(start, end), end, query_idx, np.maximum(lower_bound, -margin)
        )

    def _distance(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * scores / self.scale[query_idx], 0))

    def _offer(self, start: int, end: int, query_idx: np.ndarray) -> np.ndarray:
        """Score a range of the tree, record each query's top-k candidates and return the scores."""
        scores = self.queries[query_idx] @ self.tree.vectors[start:end].T
        is_hit = scores >= self._bar(query_idx)[:, None]
        is_hit &= self.ids[query_idx, None] != self.tree.ids[start:end]
        has_hit = is_hit.any(axis=1)
        update_idx = query_idx[has_hit]
        is_hit = is_hit[has_hit]
        new_scores = scores[has_hit]
        merged = np.hstack(
            [self.best[update_idx], np.where(is_hit, new_scores, -np.inf)]
        )
        self.best[update_idx] = np.partition(merged, -self.k, axis=1)[:, -self.k :]
        row, column = np.nonzero(
            is_hit & (new_scores >= self._bar(update_idx)[:, None])
        )
        self.hits.append((update_idx[row], start + column, new_scores[row, column]))
        return scores

    def _bar(self, query_idx: np.ndarray) -> np.ndarray:
        return self.best[query_idx, 0] - self.rounding[query_idx]

    def _winners(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rescore the remaining hits and return the top k per query.

        Scores are summed in a fixed order because matrix product rounding varies with position.
        """
        query_idx, position, approx_scores = map(np.concatenate, zip(*self.hits))
        meets_threshold = approx_scores >= self._bar(query_idx)
        query_idx = query_idx[meets_threshold]
        position = position[meets_threshold]
        scores = np.zeros(len(query_idx))
        for query_component, index_component in zip(
            self.queries.T, self.tree.vectors.T
        ):
            scores += query_component[query_idx] * index_component[position]
        order = np.lexsort((self.tree.ids[position], -scores, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k_idx = order[rank < self.k]
        return (
            self.ids[query_idx[top_k_idx]],
            self.tree.ids[position[top_k_idx]],
            scores[top_k_idx],
        )
