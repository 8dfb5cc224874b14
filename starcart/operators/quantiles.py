"""Exact quantiles for groups of any size. Spark's ``percentile`` collects a group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcart.operators.joins import lookup_join
from starcart.operators.ordered import running_sum, with_running_aggregates


def compute_cumulative_counts(
    df: DataFrame, by: Sequence[str], value: Column
) -> DataFrame:
    """Count each group's rows ``below`` and ``through`` each non-null ``value``, and in total."""
    counts = df.filter(value.isNotNull()).groupBy(*by, value.alias("value")).count()
    cumulative = with_running_aggregates(
        counts, by, ["value"], through=running_sum("count")
    )
    # Join on a struct so that groups with null key columns still match.
    keyed = cumulative.withColumn("_group", F.struct(*by))
    sizes = keyed.groupBy("_group").agg(F.sum("count").alias("size"))
    below = (F.col("through") - F.col("count")).alias("below")
    return lookup_join(keyed, sizes, "_group").select(
        *by, "value", below, "through", "size"
    )


def compute_exact_percentiles(
    df: DataFrame, by: Sequence[str], value: Column, fractions: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``count`` and a linearly interpolated percentile per named fraction."""

    def get_value_at(position: Column) -> Column:
        contains_position = (F.col("below") <= position) & (position < F.col("through"))
        return F.max(F.when(contains_position, F.col("value")))

    def interpolate(fraction: float) -> Column:
        position = fraction * (F.col("count") - 1)
        low = get_value_at(F.floor(position))
        high = get_value_at(F.ceil(position))
        return low + (position - F.floor(position)) * (high - low)

    cumulative = compute_cumulative_counts(df, by, value).withColumnRenamed(
        "size", "count"
    )
    return cumulative.groupBy(*by, "count").agg(
        *(interpolate(fraction).alias(name) for name, fraction in fractions.items())
    )


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], levels: int
) -> DataFrame:
    """Score each named integer metric as ``1 + floor(levels * rows strictly below / all rows)``.

    Unlike ``ntile``, equal values get equal scores. Only the minimum value for each score is
    collected, and rows are scored against those thresholds. ``df`` is read twice.
    """
    metric_structs = [
        F.struct(F.lit(name).alias("name"), metric.cast("long").alias("merit"))
        for name, metric in metrics.items()
    ]
    cumulative = compute_cumulative_counts(
        df.select(F.inline(F.array(*metric_structs))), ["name"], F.col("merit")
    )
    score = 1 + F.call_function("div", levels * F.col("below"), F.col("size"))
    thresholds = (
        cumulative.groupBy("name", score.alias("score")).agg(F.min("value")).collect()
    )
    scores = dict.fromkeys(metrics, F.lit(None).cast("int"))
    for name, level, threshold in sorted(thresholds):
        scores[name] = F.when(metrics[name] >= threshold, level).otherwise(scores[name])
    return df.withColumns(scores)
