"""Top-N rows per group.

Spark applies a limit of up to 1,000 on ``row_number`` in every map task before the shuffle, so even
a huge group sends only its top rows to the task that ranks it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcart.functions import ColumnOrName


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order_by``, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    top_rows = df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
    return top_rows.withColumn(rank_col, F.col(rank_col).cast("long"))


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_cols``. Nulls are oldest."""
    newest_first = [F.desc(column) for column in version_cols]
    return top_n_per_group(df, key_cols, newest_first, 1, "_recency").drop("_recency")
