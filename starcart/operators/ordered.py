"""Running totals, ranks and as-of joins over groups of any size.

A plain window sorts each group in a single task. Here rows are range-partitioned by sort order into
evenly sized "slices", so a skewed group spans as many slices as it needs. Windows run within each
slice, and the state on its last row is carried over to the next: a parallel prefix scan whose
carryover table has one row per shuffle partition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcart.functions import ColumnOrName, as_column
from starcart.session import get_shuffle_partitions
from starcart.sources.scratch import ScratchSpace, materialize

_SLICE = "_slice"
_IS_SLICE_END = "_ends_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a group's ordered rows; see the three factory functions below.

    ``fold`` aggregates the values in a window, and ``resume`` merges in an earlier slice's state.
    """

    value: Column
    fold: Callable[[Column], Column]
    resume: Callable[[Column, Column], Column]
    includes_row: bool = True
    restart_on: tuple[str, ...] = ()

    def within(
        self, by: Sequence[str], order_by: Sequence[ColumnOrName], inclusive: bool
    ) -> Column:
        """Apply the aggregate over a plain window that ends at or just before the current row."""
        window = Window.partitionBy(*by, *self.restart_on).orderBy(
            *order_by[len(self.restart_on) :]
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        return self.fold(self.value).over(running_window)


def running_sum(
    value: ColumnOrName, restart_on: Sequence[str] = ()
) -> RunningAggregate:
    """Build a cumulative sum through the current row, treating nulls as 0.

    ``restart_on`` names leading columns of the sort order; the sum restarts when they change.
    """
    return RunningAggregate(as_column(value), F.sum, _add, restart_on=tuple(restart_on))


def latest_value(value: ColumnOrName) -> RunningAggregate:
    """Build an aggregate for the last non-null value up to and including the current row."""
    return RunningAggregate(as_column(value), _last_non_null, _coalesce_latest)


def previous_value(value: ColumnOrName) -> RunningAggregate:
    """Build an aggregate for the last non-null value before the current row."""
    return RunningAggregate(
        as_column(value), _last_non_null, _coalesce_latest, includes_row=False
    )


def _add(earlier: Column, later: Column) -> Column:
    return F.coalesce(earlier, F.lit(0)) + F.coalesce(later, F.lit(0))


def _coalesce_latest(earlier: Column, later: Column) -> Column:
    return F.coalesce(later, earlier)


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def with_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    scratch: ScratchSpace | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per ``by`` group, sorted by ``order_by``. Null is a regular group.

    Rows that tie on ``order_by`` share a slice, so end it with a tiebreaker column. Slices are
    materialized eagerly to pin their sampled boundaries; pass ``scratch`` if the result need not
    outlive it.
    """
    sliced = _store(_aggregate_within_slices(rows, by, order_by, aggregates), scratch)
    merged_cols = {}
    for name, agg in aggregates.items():
        is_same_group = F.col(f"_group_{name}") == _group(by, agg)
        merged_cols[name] = agg.resume(
            F.when(is_same_group, F.col(f"_carry_{name}")), F.col(name)
        )
    # Safe to broadcast: one row per slice, regardless of input size.
    carryover = F.broadcast(_compute_slice_carryover(sliced, by, aggregates))
    joined = sliced.join(carryover, _SLICE, "left")
    return joined.withColumns(merged_cols).select(*rows.columns, *aggregates)


def with_running_aggregates_per_key(
    rows: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    scratch: ScratchSpace | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Like :func:`with_running_aggregates`, but cheaper when most groups are small, e.g. customers.

    Only hot keys, those with more rows than an average shuffle partition, are sliced. There are
    fewer of them than shuffle partitions. All other keys use a plain window.
    """
    stored = _store(rows, scratch)
    rows_per_partition = stored.count() / get_shuffle_partitions(rows.sparkSession)
    hot_key_counts = (
        stored.groupBy(key).count().filter(F.col("count") > rows_per_partition)
    )
    hot_keys = {row[key] for row in hot_key_counts.collect()}
    in_hot_keys = F.col(key).isin(hot_keys - {None})
    is_hot = F.when(F.col(key).isNull(), None in hot_keys).otherwise(in_hot_keys)
    window_cols = {
        name: agg.resume(F.lit(None), agg.within([key], order_by, agg.includes_row))
        for name, agg in aggregates.items()
    }
    unskewed = stored.filter(~is_hot).withColumns(window_cols)
    if not hot_keys:
        return unskewed
    return unskewed.union(
        with_running_aggregates(
            stored.filter(is_hot), [key], order_by, scratch, **aggregates
        )
    )


def _store(rows: DataFrame, scratch: ScratchSpace | None) -> DataFrame:
    return scratch.materialize(rows) if scratch else materialize(rows, "ordered")


def _group(by: Sequence[str], agg: RunningAggregate) -> Column:
    """Build a struct group key for null-safe comparison. The constant handles an empty ``by``."""
    return F.struct(F.lit(0).alias("_all"), *by, *agg.restart_on)


def _aggregate_within_slices(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute each aggregate per slice, keeping its final state on the slice's last row."""
    sliced = (
        rows.repartitionByRange(*by, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
        # The windows would otherwise hash-partition the slices and put several in one task.
        .repartitionById(get_shuffle_partitions(rows.sparkSession), _SLICE)
    )
    is_slice_end = (
        F.lead(_SLICE).over(Window.partitionBy(_SLICE).orderBy(*by, *order_by)).isNull()
    )
    window_cols = {}
    for name, agg in aggregates.items():
        window_cols[name] = agg.within([_SLICE, *by], order_by, agg.includes_row)
        state = agg.within([_SLICE, *by], order_by, inclusive=True)
        window_cols[f"_state_{name}"] = F.when(F.col(_IS_SLICE_END), state)
    return sliced.withColumn(_IS_SLICE_END, is_slice_end).withColumns(window_cols)


def _compute_slice_carryover(
    sliced: DataFrame, by: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Return, for each slice, the previous slice's last group and its accumulated state.

    The windows here process only one row per slice.
    """
    carryover_cols = [F.lead(_SLICE).over(Window.orderBy(_SLICE)).alias("_next_slice")]
    for name, agg in aggregates.items():
        running_window = Window.partitionBy(*by, *agg.restart_on).orderBy(_SLICE)
        carryover_cols += [
            _group(by, agg).alias(f"_group_{name}"),
            agg.fold(F.col(f"_state_{name}"))
            .over(running_window)
            .alias(f"_carry_{name}"),
        ]
    last_rows = sliced.filter(F.col(_IS_SLICE_END))
    return last_rows.select(*carryover_cols).withColumnRenamed("_next_slice", _SLICE)


def rank_descending(
    rows: DataFrame, by: Sequence[str], value: str, spread_by: str, rank_col: str
) -> DataFrame:
    """Add SQL ``RANK`` by ``value`` descending, nulls last: ties share a rank and leave a gap.

    ``spread_by`` does not affect ranks; it lets a very large tie span several slices.
    """
    counted = with_running_aggregates(
        rows,
        by,
        [F.desc(value), spread_by],
        _in_group=running_sum(F.lit(1)),
        _in_tie=running_sum(F.lit(1), restart_on=[value]),
    )
    return counted.select(
        *rows.columns, (F.col("_in_group") - F.col("_in_tie") + 1).alias(rank_col)
    )


def join_as_of(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time: str,
    valid_from: str,
    tiebreak: str,
) -> DataFrame:
    """Join each event to its key's latest version with ``valid_from`` at or before ``event_time``.

    A null ``valid_from`` means valid from the start. Among versions with the same timestamp, the
    highest ``tiebreak`` wins. Unmatched events are kept with nulls. Both sides are unioned into one
    timeline, so the work is linear even for a key with very many events and versions.
    """
    payload_cols = [name for name in versions.columns if name not in (key, valid_from)]
    version_rows = versions.filter(F.col(key).isNotNull()).select(
        key,
        F.col(valid_from).alias(event_time),
        F.lit(False).alias("_is_event"),
        F.col(tiebreak).alias("_tiebreak"),
        F.struct(*payload_cols).alias("_version"),
    )
    event_rows = events.withColumns(
        {"_is_event": F.lit(True), "_spread": F.hash(*events.columns)}
    )
    timeline = with_running_aggregates_per_key(
        event_rows.unionByName(version_rows, allowMissingColumns=True),
        key,
        [event_time, "_is_event", "_tiebreak", "_spread"],
        _in_force=latest_value("_version"),
    )
    return timeline.filter(F.col("_is_event")).select(*events.columns, "_in_force.*")
