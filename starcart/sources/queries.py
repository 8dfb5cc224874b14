"""Queries over landed responses and CSV tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcart import schemas
from starcart.model.staging import CART_COLUMNS, LINE_COLUMNS, explode_cart_lines
from starcart.sources import discovery, responses
from starcart.sources.download import assess_download, parse_download
from starcart.sources.scratch import (
    ScratchSpace,
    materialize,
    new_scratch_path,
    write_table,
)

log = logging.getLogger(__name__)


def explode_landed_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode landed carts into one row per line item, with its source response and position."""
    landed_df = responses.read_responses(spark, data_dir).filter(
        F.col("endpoint") == "carts"
    )
    with ScratchSpace(spark) as scratch:
        carts_df = materialize(
            parse_download(landed_df, scratch).traced_records("carts"), "carts"
        )
    lineage_columns = ["response_id", "record_no", "line_no"]
    return explode_cart_lines(carts_df).select(
        *lineage_columns, *CART_COLUMNS.values(), *LINE_COLUMNS.values()
    )


def fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's fetch attempts, their outcomes, and whether it must be refetched."""
    landed_df = responses.read_responses(spark, data_dir)
    return responses.audit_pages(responses.check_responses(landed_df))


def audit_response_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile a download's fields and JSON types; write schema drift to ``output_dir/uncovered``."""
    output_dir = output_dir or new_scratch_path(spark, "schema-audit")
    checked_df = responses.check_responses(responses.read_responses(spark, data_dir))
    with ScratchSpace(spark) as scratch:
        download = assess_download(
            scratch.materialize(checked_df.drop("records")), scratch
        )
        profile_df = write_table(
            discovery.profile_json_fields(download.chosen), f"{output_dir}/fields"
        )
    drift_df = write_table(
        discovery.find_schema_drift(profile_df), f"{output_dir}/uncovered"
    )
    count, example = drift_df.agg(
        F.count("*"), F.min(F.concat_ws(" ", *discovery.FIELD_KEY_COLUMNS))
    ).first()
    if count:
        log.warning(
            "%d field type(s) are not in the declared schemas, such as %s",
            count,
            example,
        )
    return profile_df
