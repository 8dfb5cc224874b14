"""A resumable pipeline that runs the refresh, load and reports stages."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starcart.concurrency import run_for_each
from starcart.model.dating import Backfill
from starcart.model.star import Star
from starcart.plans.load import load_star, register_star
from starcart.plans.refresh import refresh_star, run_report_path
from starcart.reports.standard import REPORT_ORDER, sort_report, run_reports
from starcart.sources.folders import Location
from starcart.sources.scratch import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PipelineResult:
    """The one-row refresh report with validation counts, the star schema and the seven reports."""

    run: DataFrame
    star: Star
    reports: dict[str, DataFrame]


def run_pipeline(
    raw_responses: DataFrame,
    workspace: str,
    backfill: Backfill,
    strict: bool = False,
    allow_missing_collections: bool = False,
) -> PipelineResult:
    """Process raw responses into ``csv``, ``tables`` and ``reports`` under ``workspace``.

    A workspace belongs to one run. Each stage writes a success marker once its output is complete,
    and only then does the next start. Rerunning with the same workspace skips completed stages and
    restarts the interrupted one. Both flags are passed to :func:`refresh_star`.
    """
    spark = raw_responses.sparkSession
    csv_dir, tables_dir, reports_dir = (
        f"{workspace}/{name}" for name in ("csv", "tables", "reports")
    )
    settings = {
        "end": backfill.end.isoformat(),
        "months": backfill.months,
        "seed": backfill.seed,
    }

    def run_stage(name: str, action: Callable[[], object]) -> None:
        marker = Location(spark, f"{workspace}/stages/{name}.json")
        if not marker.exists():
            action()
            marker.create_json(settings)
        elif (saved_settings := marker.read_json()) != settings:
            raise ValueError(
                f"{workspace} holds a run with other settings: {saved_settings}"
            )
        else:
            log.info("stage %s is already done", name)

    flags = strict, allow_missing_collections
    run_stage("refresh", lambda: refresh_star(raw_responses, csv_dir, backfill, *flags))
    run_stage("load", lambda: load_star(spark, csv_dir, tables_dir))
    star = register_star(spark, tables_dir)
    run_stage("reports", lambda: _write_reports(star, reports_dir))
    reports = {
        name: spark.read.parquet(f"{reports_dir}/{name}") for name in REPORT_ORDER
    }
    sorted_reports = {name: sort_report(name, df) for name, df in reports.items()}
    return PipelineResult(
        spark.read.parquet(run_report_path(csv_dir)), star, sorted_reports
    )


def _write_reports(star: Star, output_dir: str) -> None:
    spark = star.fato_vendas.sparkSession
    reports = run_reports(star)
    run_for_each(
        spark, reports, lambda name: write_table(reports[name], f"{output_dir}/{name}")
    )
