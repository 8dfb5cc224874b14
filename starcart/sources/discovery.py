"""Profile downloaded JSON to detect fields that the declared schemas would drop."""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from starcart import schemas
from starcart.operators.joins import lookup_join
from starcart.sources.scratch import materialize

FIELD_KEY_COLUMNS = ["endpoint", "path", "json_type"]

_FIELD_COUNTS_SCHEMA = schemas.record(
    schemas.record(**dict.fromkeys(FIELD_KEY_COLUMNS, schemas.STRING)),
    value_count=schemas.LONG,
    record_count=schemas.LONG,
    first_response_id=schemas.LONG,
)
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
}
# Fields declared as strings because they arrive as either strings or numbers.
_STRING_OR_NUMBER_FIELDS = (("products", "price"), ("users", "age"))


def profile_json_fields(chosen_df: DataFrame) -> DataFrame:
    """Count the values in the records of usable responses by endpoint, path and JSON type.

    Paths use dot notation, with ``[]`` for array elements. Duplicate keys keep their last value.
    ``record_count`` is the number of records with that path and type, ``first_response_id`` is the
    lowest response id containing it, and ``endpoint_records`` is the endpoint's total record count.

    Records can be nested to any depth, so they are traversed in Python. Each task emits only
    partial aggregates.
    """

    def iter_field_types(record: dict) -> Iterator[tuple[str | None, str]]:
        yield None, "record"
        stack = list(record.items())
        while stack:
            path, value = stack.pop()
            yield path, _JSON_TYPES.get(type(value), "null")
            if isinstance(value, dict):
                stack += ((f"{path}.{key}", child) for key, child in value.items())
            elif isinstance(value, list):
                stack += ((f"{path}[]", element) for element in value)

    def profile_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        value_counts = Counter()
        record_counts = Counter()
        first_ids = defaultdict(lambda: 2**63)
        for endpoint, response_id, body in zip(*batch.columns):
            endpoint = endpoint.as_py()
            response_id = response_id.as_py()
            elements = json.loads(body.as_py(), parse_int=float)[endpoint]
            for record in (
                element for element in elements if isinstance(element, dict)
            ):
                for (path, json_type), count in Counter(
                    iter_field_types(record)
                ).items():
                    key = endpoint, path, json_type
                    value_counts[key] += count
                    record_counts[key] += 1
                    first_ids[key] = min(first_ids[key], response_id)
        return (
            (*key, value_counts[key], record_counts[key], first_ids[key])
            for key in value_counts
        )

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if columns := list(zip(*profile_batch(batch))):
                yield pa.record_batch(
                    list(map(pa.array, columns)), names=_FIELD_COUNTS_SCHEMA.names
                )

    counts_df = materialize(
        chosen_df.select("endpoint", "response_id", "body")
        .mapInArrow(profile_partition, _FIELD_COUNTS_SCHEMA)
        .groupBy(*FIELD_KEY_COLUMNS)
        .agg(
            *(F.sum(name).alias(name) for name in ("value_count", "record_count")),
            F.min("first_response_id").alias("first_response_id"),
        ),
        "fields",
    )
    is_total = F.col("path").isNull()
    totals_df = counts_df.filter(is_total).selectExpr(
        "endpoint", "record_count AS endpoint_records"
    )
    return lookup_join(counts_df.filter(~is_total), totals_df, "endpoint")


def find_schema_drift(profile_df: DataFrame) -> DataFrame:
    """Return :func:`profile_json_fields` rows flagged as ``unknown field`` or ``other type``."""
    declared_fields = [
        (endpoint, path, "number") for endpoint, path in _STRING_OR_NUMBER_FIELDS
    ] + [
        (endpoint, *path_and_type)
        for endpoint, schema in schemas.COLLECTIONS.items()
        for field in schema
        for path_and_type in _iter_schema_paths(field.name, field.dataType)
    ]
    is_known = F.concat_ws(" ", *FIELD_KEY_COLUMNS[:2]).isin(
        [" ".join(field[:2]) for field in declared_fields]
    )
    matches_schema = F.concat_ws(" ", *FIELD_KEY_COLUMNS).isin(
        [" ".join(field) for field in declared_fields]
    )
    is_type_mismatch = ~matches_schema & (F.col("json_type") != "null")
    problem = F.when(~is_known, "unknown field").when(is_type_mismatch, "other type")
    return profile_df.withColumn("problem", problem).filter(problem.isNotNull())


def _iter_schema_paths(path: str, data_type: DataType) -> Iterator[tuple[str, str]]:
    if isinstance(data_type, StructType):
        yield path, "object"
        for field in data_type:
            yield from _iter_schema_paths(f"{path}.{field.name}", field.dataType)
    elif isinstance(data_type, ArrayType):
        yield path, "array"
        yield from _iter_schema_paths(f"{path}[]", data_type.elementType)
    else:
        yield path, "string" if data_type == schemas.STRING else "number"
