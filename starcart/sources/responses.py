"""Validate landed API responses, choose one per page, and parse their records.

A valid body has the form ``{"<endpoint>": [record, ...], ...}``. Downloading happens outside Spark;
this module assumes a downloader has already stored every attempt, whether or not it succeeded.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from starcart import schemas
from starcart.functions.numbers import finite, parse_number
from starcart.operators.spread import spread
from starcart.sources.folders import Location, list_empty_files
from starcart.sources.raw import read_raw

HTTP_OK = 200
HTTP_THROTTLED = 429
PAGE_KEY_COLUMNS = ["endpoint", "page_id"]

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_FILE_GLOB = "*.json"
_FILE_NAME_PATTERN = r"^(.*?)(?:-(\d+)(?:-(\d+))?)?\.json$"


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read responses from a folder's ``api_responses.parquet``, falling back to its JSON files."""
    landing_dir = Location(spark, folder).require("the folder of landed responses")
    if (landing_dir / "api_responses.parquet").exists():
        return spread(read_raw(spark, folder, "api_responses"), bulky_rows=True)
    files_df = spark.read.text(folder, wholetext=True, pathGlobFilter=_FILE_GLOB)
    non_empty_df = _files_to_responses(files_df.select("value", "_metadata.*"))
    return non_empty_df.unionByName(read_empty_responses(spark, folder))


def stream_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream JSON files as responses, omitting empty files (see :func:`read_empty_responses`)."""
    files_df = spark.readStream.text(folder, wholetext=True, pathGlobFilter=_FILE_GLOB)
    return _files_to_responses(files_df.select("value", "_metadata.*"))


def read_empty_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return a response with an empty body for each zero-byte JSON file in a folder."""
    return _files_to_responses(
        list_empty_files(spark, [folder], _FILE_GLOB).withColumn("value", F.lit(""))
    )


def _files_to_responses(files_df: DataFrame) -> DataFrame:
    """Convert each ``<endpoint>-<page_id>-<response_id>.json`` file into one response row.

    The numeric suffixes are optional, so ``products.json`` is a single-page download. A file with
    no response id is treated as its page's first attempt and assigned a unique negative id.
    """
    endpoint, page_id, response_id = (
        F.regexp_extract("file_name", _FILE_NAME_PATTERN, i) for i in (1, 2, 3)
    )
    page_id = F.coalesce(page_id.try_cast("long"), F.lit(0))
    endpoint_index = F.array_position(F.lit(list(schemas.COLLECTIONS)), endpoint)
    fallback_id = -1 - endpoint_index - page_id * (len(schemas.COLLECTIONS) + 1)
    return files_df.select(
        F.coalesce(response_id.try_cast("long"), fallback_id).alias("response_id"),
        endpoint.alias("endpoint"),
        page_id.alias("page_id"),
        F.col("file_modification_time").cast(schemas.TIMESTAMP).alias("fetchedAt"),
        F.lit(HTTP_OK).alias("status"),
        F.col("value").alias("body"),
    )


def check_responses(responses: DataFrame) -> DataFrame:
    """Validate responses, adding ``problem`` (null if usable) and ``records`` as JSON strings.

    A usable response has status 200 and a body that is one complete JSON object with an array under
    the endpoint's name. A missing key is an error, not an empty page. ``records`` is null for
    unusable responses.
    """
    envelope = F.col("_envelope")
    body = F.get(envelope["values"], 0)
    problem = (
        F.when(F.col("status").isNull(), "connection broke")
        .when(F.col("status") != HTTP_OK, F.concat(F.lit("status "), "status"))
        .when(~F.col("endpoint").isin(*schemas.COLLECTIONS), "unknown endpoint")
        .when(F.col("body").isNull(), "no body")
        .when(
            body.isNotNull() & body["records"].isNull(),
            "no array under the endpoint's name",
        )
        .when(
            body.isNull() | ~_is_valid_envelope(envelope), "not a complete JSON object"
        )
    )
    records = F.when(F.col("problem").isNull(), body["records"])
    common_schema = _envelope_schema("records", schemas.STRING)
    envelopes = (
        _envelope(name, schemas.STRING).cast(common_schema)
        for name in schemas.COLLECTIONS
    )
    return (
        responses.withColumn("_envelope", F.coalesce(*envelopes))
        .withColumn("problem", problem)
        .withColumns(
            {"records": records, "record_count": F.array_size(records).cast("long")}
        )
        .drop("_envelope")
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Validate responses and parse their records into a typed array column per collection.

    Most bodies match their schema and are parsed in one pass. The rest are validated, then parsed
    one record and array element at a time, so a malformed one does not affect the others. Only
    unusable responses keep their body. Materialize the result if it is read more than once.
    """
    parsed_count = F.coalesce(*map(F.array_size, schemas.COLLECTIONS))
    needs_fallback = parsed_count.isNull()
    fallback_body = F.when(needs_fallback, F.col("body"))
    checked_df = check_responses(
        _parse_conforming_bodies(responses).withColumn("body", fallback_body)
    )

    def parse_collection(name: str) -> Column:
        schema = schemas.COLLECTIONS[name]
        fallback_records = F.transform(
            "records", lambda json_col: _parse_record_leniently(json_col, schema)
        )
        return F.coalesce(name, F.when(F.col("endpoint") == name, fallback_records))

    output_columns = {
        "problem": F.when(needs_fallback, F.col("problem")),
        "record_count": F.coalesce("record_count", parsed_count),
        "body": F.when(F.col("problem").isNotNull(), F.col("body")),
        **{name: parse_collection(name) for name in schemas.COLLECTIONS},
    }
    return checked_df.withColumns(output_columns).drop("records")


def _parse_record_leniently(json_col: Column, schema: StructType) -> Column:
    """Parse a JSON record, reading array elements independently and coercing e.g. 2.0 to 2."""
    array_fields = {
        f.name: ArrayType(schemas.STRING)
        for f in schema
        if isinstance(f.dataType, ArrayType)
    }
    long_fields = {
        field.name: schemas.DOUBLE for field in schema if field.dataType == schemas.LONG
    }
    parse_results = F.struct(
        F.from_json(
            json_col, schemas.record(schema, **array_fields), _STRICT_JSON_OPTIONS
        ).alias("declared"),
        F.from_json(
            json_col, schemas.record(**long_fields), _STRICT_JSON_OPTIONS
        ).alias("decimal"),
    )

    def extract_field(parsed: Column, field: StructField) -> Column:
        value = parsed["declared"][field.name]
        if field.name in array_fields:
            return F.transform(
                value,
                lambda item: _parse_record_leniently(item, field.dataType.elementType),
            )
        if field.name in long_fields:
            number = parsed["decimal"][field.name]
            is_exact_integer = (number == F.rint(number)) & (F.abs(number) <= 2**53)
            return F.coalesce(value, F.when(is_exact_integer, number.cast("long")))
        return value

    def build_struct(parsed: Column) -> Column:
        return F.struct(
            *(extract_field(parsed, field).alias(field.name) for field in schema)
        )

    # Transforming a single-element array makes Spark parse the JSON once, not once per field.
    return F.transform(F.array(parse_results), build_struct)[0]


def _parse_conforming_bodies(responses: DataFrame) -> DataFrame:
    """Add each collection's typed records for usable bodies that fully match the schema."""
    envelopes = {
        name: _envelope(name, schema) for name, schema in schemas.COLLECTIONS.items()
    }
    records = {
        name: F.when(
            _is_valid_envelope(F.col(name)), F.get(F.col(name)["values"], 0)[name]
        )
        for name in envelopes
    }
    return responses.withColumns(envelopes).withColumns(records)


def _envelope(endpoint: str, record_type: DataType) -> Column:
    """Parse a successful response from ``endpoint`` inside an envelope with an end marker.

    Spark's parser stops after the first value and would ignore trailing garbage. It only reaches
    the marker without error if the body is well formed. The marker is the body's hash, so the body
    cannot spoof it.
    """
    end_marker = F.xxhash64("body").cast("string")
    wrapped_body = F.concat(
        F.lit('{"values": ['), "body", F.lit('], "whole": '), end_marker, F.lit("}")
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"}
    should_parse = (F.col("endpoint") == endpoint) & (F.col("status") == HTTP_OK)
    return F.when(
        should_parse,
        F.from_json(wrapped_body, _envelope_schema(endpoint, record_type), options),
    )


def _envelope_schema(key: str, record_type: DataType) -> StructType:
    body_schema = schemas.record(**{key: ArrayType(record_type)})
    return schemas.record(
        values=ArrayType(body_schema), whole=schemas.LONG, error=schemas.STRING
    )


def _is_valid_envelope(envelope: Column) -> Column:
    """Check that the envelope parsed without errors and contains exactly one value."""
    is_well_formed = (
        envelope["whole"].eqNullSafe(F.xxhash64("body")) & envelope["error"].isNull()
    )
    return is_well_formed & (F.array_size(envelope["values"]) == 1)


def unusable_responses(checked_df: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with the reason in ``problem``."""
    return checked_df.filter(F.col("problem").isNotNull()).select(
        *schemas.RESPONSE.names, "problem"
    )


def get_first_usable_response_ids(checked_df: DataFrame) -> DataFrame:
    """Return each page's lowest usable ``response_id``, which identifies its chosen response."""
    usable_df = checked_df.filter(F.col("problem").isNull())
    return usable_df.groupBy(*PAGE_KEY_COLUMNS).agg(
        F.min("response_id").alias("response_id")
    )


def traced_records(chosen_df: DataFrame, collection: str) -> DataFrame:
    """Explode a collection's records with their source response, page and 1-based ``record_no``."""
    lineage_columns = ["response_id", *PAGE_KEY_COLUMNS]
    records_df = chosen_df.select(
        *lineage_columns, F.posexplode(collection).alias("_index", "_record")
    )
    return records_df.select(
        *lineage_columns, (F.col("_index") + 1).alias("record_no"), "_record.*"
    )


def build_record_index(
    products_df: DataFrame, users_df: DataFrame, carts_df: DataFrame
) -> DataFrame:
    """Union all collections into one row per record, with its lineage, id, label and amount."""

    def select_index_columns(
        records_df: DataFrame, label: Column, amount: Column
    ) -> DataFrame:
        return records_df.select(
            "response_id",
            "record_no",
            *PAGE_KEY_COLUMNS,
            F.col("id").alias("record_id"),
            label.alias("label"),
            amount.alias("amount"),
        )

    return (
        select_index_columns(products_df, F.col("title"), parse_number("price"))
        .unionByName(
            select_index_columns(users_df, F.col("company.name"), parse_number("age"))
        )
        .unionByName(select_index_columns(carts_df, F.lit(None), finite("total")))
    )


def audit_pages(checked_df: DataFrame) -> DataFrame:
    """Return each page's attempt counts by outcome, chosen response and refetch flag."""
    is_usable = F.col("problem").isNull()
    usable_id = F.when(is_usable, F.col("response_id"))
    return checked_df.groupBy(*PAGE_KEY_COLUMNS).agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("status") == HTTP_THROTTLED).alias("throttled"),
        F.count_if((F.col("status") == HTTP_OK) & ~is_usable).alias("malformed"),
        F.count(usable_id).alias("usable"),
        F.min(usable_id).alias("chosen_response_id"),
        F.min_by("record_count", usable_id).alias("record_count"),
        (F.count(usable_id) == 0).alias("refetch"),
    )
