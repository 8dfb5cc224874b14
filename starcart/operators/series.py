"""Gap-free daily and monthly series. Their size is bounded by the date range, not sales volume."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_date_spine(df: DataFrame, date_col: str, output_col: str) -> DataFrame:
    """Return every day in the range of ``date_col`` as ``output_col``; empty if it has no dates."""
    date_range = df.agg(F.sequence(F.min(date_col), F.max(date_col)).alias("days"))
    return date_range.select(F.explode("days").alias(output_col))


def fill_gaps(
    series: DataFrame,
    period: str,
    step: Literal["day", "month"],
    by: Sequence[str] = (),
) -> DataFrame:
    """Fill in missing periods so that each group spans the date range of the whole series.

    ``series`` is an aggregate with one row per group and non-null date, and with few groups. Its
    other columns are measures, set to 0 in the added rows. Each row generates the gap after it, so
    the input is computed once; a join to a date spine would recompute it for the bounds.
    """
    global_window = Window.partitionBy()
    group_window = Window.partitionBy(*by).orderBy(period)
    interval = F.expr(f"INTERVAL 1 {step}")
    is_first = F.lag(period).over(group_window).isNull()
    start = F.when(is_first, F.min(period).over(global_window)).otherwise(F.col(period))
    stop = F.coalesce(
        F.lead(period).over(group_window) - interval, F.max(period).over(global_window)
    )
    with_periods = series.withColumn("_covered", F.sequence(start, stop, interval))
    is_original = F.col("_period") == F.col(period)
    measures = [name for name in series.columns if name not in (period, *by)]
    return with_periods.withColumn("_period", F.explode("_covered")).select(
        *by,
        F.col("_period").alias(period),
        *(
            F.when(is_original, F.col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )
