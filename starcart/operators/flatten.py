"""Schema-driven flattening of nested records into columns."""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

FieldPath = tuple[str, ...]


def iter_leaf_fields(
    schema: StructType, parent_path: FieldPath = ()
) -> Iterator[tuple[FieldPath, DataType]]:
    """Yield the path and type of every non-struct field, in schema order."""
    for field in schema:
        path = (*parent_path, field.name)
        if isinstance(field.dataType, StructType):
            yield from iter_leaf_fields(field.dataType, path)
        else:
            yield path, field.dataType


def get_nested_field(path: FieldPath) -> Column:
    """Return the nested field at ``path``, escaping special characters in field names."""
    return F.col(".".join("`" + name.replace("`", "``") + "`" for name in path))


def flatten(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Select one column per leaf field, leaving values unchanged.

    ``aliases`` maps dotted paths to column names; other leaves are named by their path joined with
    underscores. Arrays and maps count as leaves.
    """
    columns = [
        (aliases.get(".".join(path), "_".join(path)), path)
        for path, _ in iter_leaf_fields(df.schema)
    ]
    name_counts = Counter(name.lower() for name, _ in columns)
    duplicates = sorted(name for name, count in name_counts.items() if count > 1)
    if duplicates:
        raise ValueError(
            f"several fields would be flattened to the same column: {duplicates}"
        )
    return df.select(*(get_nested_field(path).alias(name) for name, path in columns))
