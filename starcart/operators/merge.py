"""Apply a batch to a stored table by appending or by rewriting the affected partitions.

Each function changes a table's rows in at most one commit and is safe to retry if interrupted.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starcart.operators.joins import lookup_join
from starcart.operators.top import latest_per_key
from starcart.sources.scratch import ScratchSpace
from starcart.sources.versioned import PARTITION, VersionedTable


def key_range(key: str) -> dict[str, Column]:
    """Return an integer key's ``low`` and ``high`` aggregates for :func:`filter_by_batch_keys`."""
    return {"low": F.min(key), "high": F.max(key)}


def filter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, key: str, bounds: Row
) -> DataFrame:
    """Return the stored rows whose ``key`` occurs in ``batch``, which has few rows per key.

    The batch's :func:`key_range` is pushed down to the scan, so row groups outside it are skipped.
    """
    in_range = stored.filter(F.col(key).between(bounds.low, bounds.high))
    return lookup_join(in_range, batch.select(key), key, "left_semi")


def upsert_if_newer(
    table: VersionedTable,
    changes: DataFrame,
    key: str,
    version_cols: Sequence[str],
    to_rows: Callable[[DataFrame], DataFrame] = lambda changes: changes,
) -> None:
    """Upsert ``changes``, replacing all stored rows of a key if its change has a higher version.

    ``changes`` has one row per key, which ``to_rows`` converts to table rows. Null versions are
    the oldest. To delete a key, write a tombstone so that late-arriving changes cannot restore it.
    """
    with ScratchSpace(table.spark) as scratch:
        incoming, bounds = scratch.measure(changes, **key_range(key))
        in_range = table.read_located().filter(
            F.col(key).between(bounds.low, bounds.high)
        )
        versions = incoming.select(key, F.struct(*version_cols).alias("offered"))
        is_outdated = (F.struct(*version_cols) < F.col("offered")).alias("outdated")
        matched, stats = scratch.measure(
            lookup_join(in_range, versions, key)
            .select(key, PARTITION, is_outdated)
            .distinct(),
            partitions=F.collect_set(F.when(F.col("outdated"), F.col(PARTITION))),
        )
        unchanged = lookup_join(
            table.read(stats.partitions), matched.filter("outdated"), key, "left_anti"
        )
        upserts = to_rows(
            lookup_join(incoming, matched.filter(~F.col("outdated")), key, "left_anti")
        )
        table.commit(upserts, replace=stats.partitions, kept=unchanged)
    table.merge_appends()


def read_rows_for_batch(
    table: VersionedTable, batch: DataFrame, key: str, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized batch and the table rows that match its keys.

    The table's partition must be derived from the key, so that only affected partitions are read.
    """
    affected_partitions = F.collect_set(table.partition)
    batch, stats = scratch.measure(
        batch, partitions=affected_partitions, **key_range(key)
    )
    keys = batch.select(key).distinct()
    return batch, filter_by_batch_keys(table.read(stats.partitions), keys, key, stats)


@dataclass(frozen=True)
class ChangeLog:
    """An append-only table in which the row with the highest ``version`` per ``key`` is current.

    Suits changes that are scattered across all partitions, since a batch writes only its own rows.
    """

    table: VersionedTable
    key: Sequence[str]
    version: Sequence[str]

    def latest(self, df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key from ``df``, or from the whole table by default."""
        return latest_per_key(
            self.table.read() if df is None else df, self.key, self.version
        )

    def append(self, changes: DataFrame, progress: int | None = None) -> None:
        """Append rows and periodically merge recent appends."""
        self.table.commit(changes, progress=progress)
        self.table.merge_appends(self.latest)

    def compact(self) -> None:
        """Rewrite the whole table, dropping superseded rows."""
        self.table.compact(self.latest)


def merge_batch(
    table: VersionedTable,
    batch: DataFrame,
    batch_id: int,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite affected partitions with ``combine(existing rows, batch)``, once per batch id."""
    if table.has_reached(batch_id):
        return
    with ScratchSpace(table.spark) as scratch:
        incoming, stats = scratch.measure(
            batch, partitions=F.collect_set(table.partition)
        )
        combined = combine(table.read(stats.partitions), incoming)
        table.commit(combined, replace=stats.partitions, progress=batch_id)


def append_batch(table: VersionedTable, batch: DataFrame, batch_id: int) -> None:
    """Append the batch once per batch id, and periodically merge recent appends."""
    if not table.has_reached(batch_id):
        table.commit(batch, progress=batch_id)
        table.merge_appends()


def refresh_summary(
    summary: VersionedTable,
    source: VersionedTable,
    summarize: Callable[[DataFrame], DataFrame],
) -> None:
    """Recompute the summary for the ``source`` partitions that changed since the last refresh.

    Both tables must have the same partitioning. A partition that lost all its rows is cleared.
    """
    stale_partitions = source.changed_since(summary.snapshot().progress or 0)
    if stale_partitions or not summary.exists():
        version = source.snapshot().version
        summary.commit(
            summarize(source.read(stale_partitions, version)),
            replace=stale_partitions,
            progress=version,
        )
