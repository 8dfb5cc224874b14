"""Exact top-k search over integer vectors by distributed histogram selection.

Every query is scored against every candidate, tile by tile, but only histogram counts are
shuffled; the score matrix is never stored. Each query tracks a range containing its k-th score.
Each pass merges the per-tile histograms of that range and narrows it to one bin, until a single
threshold remains. A final pass emits the scores above the threshold, plus enough ties to reach k.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcart.functions import ColumnOrName
from starcart.functions.numbers import is_finite
from starcart.llm import vectors as tiling
from starcart.llm.tasks import compute_partition_count
from starcart.sources.scratch import ScratchSpace, materialize

_HISTOGRAM_SCHEMA = "vec_id long, wanted long, low long, matches long"
_SCORE_BATCH_SIZE = 1 << 19
_LONG = np.iinfo(np.int64)


def quantize(vector: ColumnOrName, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is null or not finite."""
    return F.transform(
        vector, lambda x: F.when(is_finite(x), F.floor(x.cast("double") * scale))
    )


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    bits_per_pass: int = 8,
    shard_rows: int = tiling.SHARD_ROWS,
    block_rows: int = tiling.BLOCK_ROWS,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id, rank, vec_id, score``.

    Both inputs need a ``vec_id`` and an integer ``embedding``. A query never matches its own id,
    and gets all candidates if there are fewer than ``k``. Ties go to the smaller id. Histograms
    have ``2 ** bits_per_pass`` bins.

    Rows with a null id, vector or component are dropped, and rows are deduplicated by id. Shorter
    or empty vectors are zero-padded. Scores that overflow 64 bits are clamped to the int64 range.
    """
    if k < 1 or bits_per_pass < 1:
        raise ValueError("k and bits_per_pass must be at least 1")
    with ScratchSpace(queries.sparkSession) as scratch:
        valid_queries, query_count, max_query_norm = _store(queries, scratch)
        valid_candidates, candidate_count, max_candidate_norm = _store(
            candidates, scratch
        )
        shard_count = compute_partition_count(candidate_count, shard_rows)
        map_tiles = partial(
            tiling.for_each_tile,
            blocks=compute_partition_count(query_count, block_rows),
            candidates=valid_candidates.withColumn(
                "shard", tiling.hash_partition_id(shard_count)
            ),
            shards=shard_count,
        )
        # The k-th score is in [low, low + 2 ** bits); ``wanted`` is its rank within that range.
        bits = min(
            math.ceil(1.001 * max_query_norm * max_candidate_norm).bit_length() + 1, 64
        )
        initial_range = {"low": -(1 << (bits - 1)), "wanted": k}
        ranges = valid_queries.withColumns(
            {c: F.lit(v).cast("long") for c, v in initial_range.items()}
        )
        while bits:
            bin_bits = max(bits - bits_per_pass, 0)
            histogram_fn = partial(
                _compute_tile_histograms, 1 << (bits - bin_bits), bin_bits
            )
            narrowed = _select_threshold_bins(
                map_tiles(ranges, layout=_HISTOGRAM_SCHEMA, compute=histogram_fn)
            )
            ranges, bits = (
                scratch.materialize(valid_queries.join(narrowed, "vec_id")),
                bin_bits,
            )
        matches = map_tiles(
            ranges,
            layout=tiling.MATCH_SCHEMA_TEMPLATE.format("long"),
            compute=_select_tile_candidates,
        )
        return materialize(tiling.select_top_k_matches(matches, k), "top-k")


def _store(vectors: DataFrame, scratch: ScratchSpace) -> tuple[DataFrame, int, float]:
    """Materialize the valid vectors for reuse; return them with their count and maximum norm."""
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    stored, metrics = scratch.measure(
        tiling.clean_vectors(vectors),
        rows=F.count("*"),
        longest=F.max(F.sqrt(squared_norm)),
    )
    return stored, metrics.rows, metrics.longest or 0.0


def _select_threshold_bins(histograms: DataFrame) -> DataFrame:
    """Find the global bin containing each query's k-th score, and that score's rank in the bin."""
    bins = histograms.groupBy("vec_id", "wanted", "low").agg(
        F.sum("matches").alias("matches")
    )
    descending_window = Window.partitionBy("vec_id").orderBy(F.desc("low"))
    count_above = F.sum("matches").over(descending_window) - F.col("matches")
    return (
        bins.withColumn("wanted", F.col("wanted") - count_above)
        .filter(F.col("wanted") > 0)
        .groupBy("vec_id")
        .agg(F.min("low").alias("low"), F.min("wanted").alias("wanted"))
    )


def _compute_tile_histograms(
    bins: int, bin_bits: int, block: pa.Table, shard: pa.Table
) -> Iterator[tuple]:
    """Yield per-query counts for the bins that contain a tile's top ``wanted`` in-range scores."""
    for query_ids, low, needed, scores, is_self_match in _score_query_batches(
        block, shard
    ):
        # Scores below the range wrap around and share the overflow bin with those above it.
        offset = (scores - low[:, None]).view(np.uint64)
        flat_idx = np.minimum(offset >> bin_bits, bins).view(np.int64)
        flat_idx[is_self_match] = bins
        flat_idx += np.arange(len(query_ids))[:, None] * (bins + 1)
        counts = np.bincount(flat_idx.ravel(), minlength=len(query_ids) * (bins + 1))
        counts = counts.reshape(len(query_ids), -1)[:, :bins]
        count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        row, bin_idx = np.nonzero((counts > 0) & (count_above < needed[:, None]))
        yield query_ids[row], needed[row], low[row] + (bin_idx << bin_bits), counts[
            row, bin_idx
        ]


def _select_tile_candidates(block: pa.Table, shard: pa.Table) -> Iterator[tuple]:
    """Yield a tile's matches above each k-th score, plus the first ``wanted`` ties in id order."""
    shard = shard.sort_by("vec_id")
    candidate_ids = shard["vec_id"].to_numpy()
    for query_ids, thresholds, needed, scores, is_self_match in _score_query_batches(
        block, shard
    ):
        row, column = np.nonzero((scores >= thresholds[:, None]) & ~is_self_match)
        is_tie = scores[row, column] == thresholds[row]
        tie_rank = np.cumsum(is_tie) - is_tie
        tie_rank -= tie_rank[np.searchsorted(row, row)]
        is_selected = ~is_tie | (tie_rank < needed[row])
        row = row[is_selected]
        column = column[is_selected]
        yield query_ids[row], candidate_ids[column], scores[row, column]


def _score_query_batches(block: pa.Table, shard: pa.Table) -> Iterator[tuple]:
    """Yield the ids, range state, score matrix and self-match mask for each batch of queries."""
    candidate_ids = shard["vec_id"].to_numpy()
    candidates = tiling.as_matrix(shard, np.int64)
    float_candidates = candidates.astype(np.float64)
    max_norm = np.linalg.norm(float_candidates, axis=1).max()
    batch_size = max(_SCORE_BATCH_SIZE // len(shard), 1)
    for start in range(0, len(block), batch_size):
        batch = block.slice(start, batch_size)
        query_ids, low, needed = (
            batch[name].to_numpy() for name in ("vec_id", "low", "wanted")
        )
        queries = tiling.as_matrix(batch, np.int64, candidates.shape[1])
        float_scores = queries.astype(np.float64) @ float_candidates.T
        # Doubles multiply much faster than integers, and are exact while sums stay below 2 ** 53.
        if np.linalg.norm(queries, axis=1).max() * max_norm < 2.0**52:
            scores = float_scores.astype(np.int64)
        else:
            limit = np.where(float_scores > 0, _LONG.max, _LONG.min)
            scores = np.where(
                np.abs(float_scores) < 2.0**63, queries @ candidates.T, limit
            )
        yield query_ids, low, needed, scores, query_ids[:, None] == candidate_ids
