"""End-to-end jobs over a data directory. ``output`` defaults to a new scratch directory."""

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from starcart.functions.money import total_money
from starcart.model.dating import DEFAULT_BACKFILL, Backfill
from starcart.model.sales import build_sales_fact
from starcart.model.shop import Shop
from starcart.operators.joins import with_skew_padding
from starcart.plans import consolidate, load
from starcart.plans.chain import run_pipeline
from starcart.plans.refresh import refresh_as_downloads_finish, refresh_star
from starcart.quality.integrity import audit_integrity
from starcart.reports.digest import stack_reports
from starcart.reports.standard import run_reports
from starcart.schemas import STAR_TABLES
from starcart.sources.responses import read_responses
from starcart.sources.scratch import ScratchSpace, materialize, new_scratch_path


def refresh_star_from_responses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    backfill: Backfill = DEFAULT_BACKFILL,
    strict: bool = False,
) -> DataFrame:
    """Build the five CSV tables from landed responses and return a single-row run report."""
    # Missing collections are safe in a new directory: empty tables cannot overwrite an export.
    is_new_output = output is None
    responses = read_responses(spark, data_dir)
    output = output or new_scratch_path(spark, "refresh")
    return refresh_star(
        responses, output, backfill, strict, allow_missing_collections=is_new_output
    )


def refresh_when_complete(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Refresh after each download finishes, skipping the write while any collection is missing."""
    responses = read_responses(spark, data_dir)
    output = output or new_scratch_path(spark, "refresh")
    return refresh_as_downloads_finish(responses, output, DEFAULT_BACKFILL, strict)


def publish_star_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the star schema directly from the raw tables and query each table's row count."""
    load.publish_star(
        Shop(spark, data_dir).star(), output or new_scratch_path(spark, "warehouse")
    )
    row_count_sql = "SELECT '{0}' AS table_name, count(*) AS row_count FROM {0}"
    return spark.sql(" UNION ALL ".join(map(row_count_sql.format, STAR_TABLES)))


def load_star_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the four star tables from CSV and return load metrics for each."""
    return load.load_star(
        spark, data_dir, output or new_scratch_path(spark, "warehouse")
    ).report()


def run_star_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the star schema from CSV and return the union of all seven reports."""
    loaded = load.load_star(
        spark, data_dir, output or new_scratch_path(spark, "warehouse")
    )
    return stack_reports(run_reports(loaded.star))


def star_integrity_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the star schema from CSV and count duplicate keys, orphans and unbalanced amounts."""
    loaded = load.load_star(
        spark, data_dir, output or new_scratch_path(spark, "warehouse")
    )
    return audit_integrity(loaded.star)


def responses_to_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline from landed responses to reports and return the product ranking."""
    responses = read_responses(spark, data_dir)
    workspace = output or new_scratch_path(spark, "chain")
    result = run_pipeline(
        responses, workspace, DEFAULT_BACKFILL, allow_missing_collections=output is None
    )
    return result.reports["product_rank_in_category"]
