"""Joins that tolerate skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

_JOIN_KEY = "_route"
_MATCH = "_match"
_SKEW_PADDING = "_ballast"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. No broadcast is forced: Spark
    broadcasts the lookup table if it is below the session's threshold, and otherwise shuffles and
    splits skewed partitions across tasks.

    Spark can only split a skewed join if no other operator relies on either shuffle. The first key
    is therefore replaced by a derived key that no upstream or downstream aggregation partitions by.
    """
    key, *other_keys = [on] if isinstance(on, str) else on
    join_key = _derive_join_key(F.col(key), df.schema[key].dataType)
    keyed_df = df.withColumn(_JOIN_KEY, join_key)
    keyed_lookup = lookup_df.withColumn(_JOIN_KEY, join_key).drop(key)
    return keyed_df.join(keyed_lookup, [_JOIN_KEY, *other_keys], how).drop(_JOIN_KEY)


def shuffle_hash_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Run :func:`lookup_join` as a shuffle hash join; a task holds one ``lookup_df`` partition.

    ``df`` is streamed unsorted, so its row count and width add no memory use or spill. Unlike a
    broadcast, this sends nothing through the driver on each step of an iterative algorithm.
    """
    return lookup_join(df, lookup_df.hint("shuffle_hash"), on, how)


def with_skew_padding(scan: DataFrame) -> DataFrame:
    """Pad each row of a Parquet scan with eight bytes that differ between duplicate rows.

    Spark detects skew by compressed size, so it would overlook a key whose rows are identical.
    """
    return scan.withColumn(_SKEW_PADDING, F.xxhash64("_metadata.row_index"))


def padded_left_lookup_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Run a left :func:`lookup_join` on an integer key; :func:`with_skew_padding` exposes skew."""
    if _SKEW_PADDING not in df.columns:
        return lookup_join(df, lookup_df, key, "left")
    join_key = _derive_join_key(F.col(key), df.schema[key].dataType)
    lookup_key = F.col(_MATCH)
    # Always true. Referencing both sides stops Spark from pruning the padding before the shuffle.
    retain_padding = F.greatest(_SKEW_PADDING, lookup_key) >= lookup_key
    keyed_lookup = lookup_df.withColumn(_MATCH, join_key).drop(key)
    return df.join(
        keyed_lookup, (join_key == lookup_key) & retain_padding, "left"
    ).drop(_MATCH, _SKEW_PADDING)


def flag_matched_keys(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a non-null ``flag_col`` marking keys found in ``lookup_df``, without duplicating rows."""
    lookup_keys = lookup_df.select(key).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(df, lookup_keys, key, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def _derive_join_key(key: Column, data_type: DataType) -> Column:
    """Return a different expression with the same equality and null semantics as ``key``."""
    if isinstance(data_type, IntegralType):
        return F.bitwise_not(key)
    if isinstance(data_type, StringType):
        return F.concat(key, F.lit("."))
    return F.when(key.isNotNull(), F.array(key))
