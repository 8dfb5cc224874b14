"""Profile the string fields of source tables before cleaning."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starcart.functions.numbers import total
from starcart.functions.text import is_padded
from starcart.operators.flatten import get_nested_field, iter_leaf_fields


def profile_string_fields(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile missing values, padding, cardinality and length per table and string field.

    Nested fields are included and all metrics are exact. ``top_value`` is the most frequent value,
    with ties broken by ascending code point order. Each table is scanned once, and each distinct
    value is evaluated once.
    """
    value_counts = reduce(
        DataFrame.unionByName, (_count_values(*item) for item in tables.items())
    )
    value, row_count = F.col("value"), F.col("rows")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-row_count).alias("rarity"), value))
    )
    return value_counts.groupBy("table_name", "field").agg(
        total(row_count).alias("row_count"),
        total(F.when(value.isNull(), row_count)).alias("null_count"),
        total(F.when(value == "", row_count)).alias("empty_count"),
        total(F.when(is_padded(value), row_count)).alias("padded_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).cast("long").alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["rarity"]).alias("top_count"),
    )


def _count_values(table_name: str, df: DataFrame) -> DataFrame:
    """Count rows per field and value, adding a zero count per field so empty tables appear too."""
    field_paths = {
        ".".join(path): path
        for path, data_type in iter_leaf_fields(df.schema)
        if isinstance(data_type, StringType)
    }
    if not field_paths:
        raise ValueError(f"{table_name} has no text field to profile")
    field_structs = [
        F.struct(F.lit(field).alias("field"), get_nested_field(path).alias("value"))
        for field, path in field_paths.items()
    ]
    grouped = df.select(F.inline(F.array(*field_structs))).groupBy("field", "value")
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(field_paths))).alias("field"), F.lit(0).alias("rows")
    )
    value_counts = grouped.agg(F.count("*").alias("rows")).unionByName(
        zero_counts, allowMissingColumns=True
    )
    return value_counts.withColumn("table_name", F.lit(table_name))
