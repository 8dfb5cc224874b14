"""Shared vector search helpers: input cleaning, query-candidate tiling and top-k ranking."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcart.functions.numbers import is_finite
from starcart.llm.tasks import deal, prepare_workers
from starcart.operators.top import top_n_per_group

MATCH_SCHEMA_TEMPLATE = "query_id long, vec_id long, score {}"
SHARD_ROWS = 8_192
BLOCK_ROWS = 16_384


def clean_vectors(vectors: DataFrame) -> DataFrame:
    """Return one ``vec_id, embedding`` per id, dropping null ids and null or non-finite vectors.

    Rows with the same id are deduplicated by keeping the vector that sorts first.
    """
    all_finite = F.forall("embedding", lambda x: is_finite(x.cast("double")))
    valid_vectors = vectors.where(F.col("vec_id").isNotNull() & all_finite)
    by_id = valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def hash_partition_id(num_partitions: int) -> Column:
    """Return a partition id hashed from ``vec_id`` only, so identical vectors do not cause skew."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))


def for_each_tile(
    queries: DataFrame,
    blocks: int,
    candidates: DataFrame,
    shards: int,
    layout: str,
    compute: Callable[[pa.Table, pa.Table], Iterable[tuple[np.ndarray, ...]]],
) -> DataFrame:
    """Run ``compute`` once per tile, that is, per pair of query block and candidate ``shard``.

    ``compute(block, shard)`` yields any number of column batches matching the schema ``layout``.
    Neither side is broadcast, and a task holds one tile at a time.
    """
    prepare_workers(queries.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(layout))

    def compute_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = compute(block, shard) if len(block) and len(shard) else ()
        batches = [
            pa.record_batch(list(columns), schema=arrow_schema) for columns in results
        ]
        return pa.Table.from_batches(batches, arrow_schema)

    def group_by_tile(df: DataFrame, replica_col: str, num_replicas: int):
        replicated = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        tiled = replicated.withColumn(
            "tile", F.col("shard").cast("long") * blocks + F.col("block")
        )
        return deal(tiled.drop("shard", "block"), "tile", shards * blocks).groupBy(
            "task", "tile"
        )

    grouped_queries = group_by_tile(
        queries.withColumn("block", hash_partition_id(blocks)), "shard", shards
    )
    return grouped_queries.cogroup(
        group_by_tile(candidates, "block", blocks)
    ).applyInArrow(compute_tile, layout)


def as_matrix(vectors: pa.Table, dtype: type, width: int | None = None) -> np.ndarray:
    """Stack embeddings as rows, truncated or zero-padded to ``width`` (default: the longest)."""
    lengths = pc.list_value_length(vectors["embedding"]).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)), dtype)
    value_mask = np.arange(matrix.shape[1]) < lengths[:, None]
    matrix[value_mask] = pc.list_flatten(vectors["embedding"]).to_numpy()
    return matrix[:, :width]


def select_top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches by score, ranked from 1, breaking ties by lowest id."""
    ranked = top_n_per_group(
        matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", "score")
