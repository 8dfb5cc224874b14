"""Partition sizing: use all cores on small tables and limit task size on large ones."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Target rows per task for aggregations in which nearly every row is its own group.
ROWS_PER_TASK = 500_000
_SAMPLES_PER_TASK = 100


def splits_per_core(scan: DataFrame) -> float:
    """Return the number of input splits per core. A small table has at most about one."""
    return (
        scan.rdd.getNumPartitions() / scan.sparkSession.sparkContext.defaultParallelism
    )


def spread(scan: DataFrame, bulky_rows: bool = False) -> DataFrame:
    """Repartition a small file scan across all cores before expensive per-row work.

    A scan with at least one split per core is returned as is, so large tables are never shuffled.
    With ``bulky_rows``, such as whole documents, the threshold is two per core: one Parquet row
    group may then span many splits but is still read by a single task.
    """
    if splits_per_core(scan) >= (2 if bulky_rows else 1):
        return scan
    return scan.repartition(scan.sparkSession.sparkContext.defaultParallelism)


@dataclass(frozen=True)
class KeyLoad:
    """The number of ``tasks`` a table needs, and its hot keys (``heavy``): half a task or more.

    Both are estimates. They affect where rows are aggregated, never the result.
    """

    key: str
    tasks: int
    heavy: tuple

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "KeyLoad":
        """Estimate the load from a sample of the keys. At most two keys per task are collected."""
        fraction = min(1.0, _SAMPLES_PER_TASK / ROWS_PER_TASK)
        samples_per_task = fraction * ROWS_PER_TASK
        counts = df.select(key).sample(fraction=fraction, seed=0).groupBy(key).count()
        hot_keys_agg = F.collect_list(
            F.when(F.col("count") >= samples_per_task / 2, F.struct(key))
        )
        sample_count, hot_keys = counts.agg(F.sum("count"), hot_keys_agg).first()
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(num_cores, math.ceil((sample_count or 0) / samples_per_task))
        return cls(key, num_tasks, tuple(value for (value,) in hot_keys))

    def aggregate(
        self, df: DataFrame, agg_func: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``agg_func`` to subsets of ``df`` with disjoint keys and union the results.

        Spark's map-side aggregation uses a hash table that grows with the task if groups are small,
        so rows are first repartitioned by key to bound the rows per task. Hot keys skip that
        repartition, so they are partially aggregated before the shuffle.
        """
        if not self.heavy:
            return agg_func(df.repartition(self.tasks, self.key))
        key = F.col(self.key)
        non_null_hot_keys = [value for value in self.heavy if value is not None]
        is_hot = F.when(key.isNull(), None in self.heavy).otherwise(
            key.isin(non_null_hot_keys)
        )
        unskewed = df.filter(~is_hot).repartition(self.tasks, self.key)
        return agg_func(unskewed).unionByName(agg_func(df.filter(is_hot)))
