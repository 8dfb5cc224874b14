"""Full refresh: transform landed JSON responses into a validated star schema in five CSV tables."""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starcart.functions.money import total_money
from starcart.model.dating import OrderDates
from starcart.model.star import build_star
from starcart.plans.export import export_star, read_export
from starcart.schemas import (
    BOOLEAN,
    COLLECTIONS,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    record,
)
from starcart.sources.download import Download, assess_download, parse_download
from starcart.sources.folders import Location
from starcart.sources.responses import parse_responses
from starcart.sources.scratch import ScratchSpace, write_table

log = logging.getLogger(__name__)

_REFRESH_ATTEMPT_SCHEMA = record(
    record(
        tried_at=TIMESTAMP,
        missing_collections=STRING,
        missing_pages=LONG,
        published=BOOLEAN,
    ),
    record(dim_produtos=LONG, dim_clientes=LONG, fato_vendas=LONG, faturamento=DOUBLE),
)


def refresh_star(
    responses: DataFrame,
    output: str,
    order_dates: OrderDates,
    strict: bool = False,
    allow_missing_collections: bool = False,
) -> DataFrame:
    """Rebuild the five CSV tables in ``output`` and return a single-row run report.

    The report contains the row count per table, the four validation counts, net revenue and the
    sales period. It is saved in ``output/audit`` along with unusable responses and missing pages.
    The refresh is idempotent, so an interrupted run can be recovered by rerunning it.

    If products, users or carts are missing entirely, the run fails before writing any output,
    unless ``allow_missing_collections`` is set. With ``strict``, any missing page also fails it.
    """
    with ScratchSpace(responses.sparkSession) as scratch:
        download = parse_download(responses, scratch)
        if strict or not allow_missing_collections:
            download.require_collections()
        for name in download.missing_collections:
            log.warning("%s has no usable response, and counts as empty", name)
        return _publish(download, output, order_dates, strict)


def refresh_as_downloads_finish(
    responses: DataFrame, output: str, order_dates: OrderDates, strict: bool = False
) -> DataFrame:
    """Attempt a refresh as of each collection's last response, using all data fetched by then.

    An attempt publishes only if all three collections have a usable response, and otherwise writes
    nothing. Return one row per attempt with the missing collections, the missing page count and
    metrics for the export in ``output`` after the attempt, if one exists.
    """
    spark, attempts = responses.sparkSession, []
    collection_responses = responses.where(F.col("endpoint").isin(*COLLECTIONS))
    with ScratchSpace(spark) as scratch:
        parsed = scratch.materialize(parse_responses(collection_responses))
        end_times = (
            parsed.groupBy("endpoint")
            .agg(F.max("fetchedAt").alias("end"))
            .dropna()
            .collect()
        )
        for cutoff in sorted({row.end for row in end_times}):
            snapshot = parsed.where(
                F.col("fetchedAt") <= F.lit(str(cutoff)).cast(TIMESTAMP)
            )
            download = assess_download(snapshot, scratch)
            if not download.missing_collections:
                _publish(download, output, order_dates, strict)
            attempt = {
                "tried_at": cutoff,
                "missing_collections": ",".join(download.missing_collections),
                "missing_pages": download.missing_pages.count(),
                "published": not download.missing_collections,
            }
            attempts.append(attempt | _compute_export_metrics(Location(spark, output)))
    return spark.createDataFrame(
        pa.Table.from_pylist(attempts, to_arrow_schema(_REFRESH_ATTEMPT_SCHEMA)),
        _REFRESH_ATTEMPT_SCHEMA,
    )


def _publish(
    download: Download, output: str, order_dates: OrderDates, strict: bool
) -> DataFrame:
    write_table(download.unusable, f"{output}/audit/unusable_responses")
    write_table(download.missing_pages, f"{output}/audit/missing_pages")
    if strict:
        download.require_pages()
    products, users, carts = map(download.records, COLLECTIONS)
    star = build_star(products, users, order_dates.attach(carts))

    violation_counts = star.validation.first().asDict()
    log.info("validation: %s", violation_counts)
    export = export_star(star, output)
    log.info("rows written: %s", export.rows)

    count_cols = {
        name: F.lit(count).cast("long")
        for name, count in (export.rows | violation_counts).items()
    }
    run_report = export.summary.withColumns(count_cols).select(
        *count_cols, *export.summary.columns
    )
    return write_table(run_report, run_report_path(output))


def _compute_export_metrics(location: Location) -> dict[str, float]:
    """Compute row counts and revenue from the exported files, or return ``{}`` if none exist."""
    if not (location / "fato_vendas").exists():
        return {}
    tables = read_export(location.spark, location.path)
    line_count, revenue = (
        tables["fato_vendas"].agg(F.count("*"), total_money("valor_liquido")).first()
    )
    dimension_counts = {
        name: tables[name].count() for name in ("dim_produtos", "dim_clientes")
    }
    return dimension_counts | {"fato_vendas": line_count, "faturamento": revenue}


def run_report_path(output: str) -> str:
    """Return the path of the latest run report written by :func:`refresh_star`."""
    return f"{output}/audit/run"
