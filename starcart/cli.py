"""Command-line interface: ``python -m starcart <command> ...``."""

import argparse
import inspect
import logging
import re
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starcart.model.dating import Backfill
from starcart.plans.chain import run_pipeline
from starcart.plans.load import load_star, open_star
from starcart.plans.refresh import refresh_star
from starcart.registry import all_queries
from starcart.reports.standard import run_reports
from starcart.session import build_session
from starcart.sources.csv_files import write_csv_table
from starcart.sources.download import IncompleteDownload
from starcart.sources.responses import read_responses
from starcart.sources.scratch import get_run_folder, write_table

Results = dict[str, DataFrame]
Command = Callable[[SparkSession, argparse.Namespace], Results]

_STATEMENT_END = re.compile(r";[ \t]*$", re.MULTILINE)
_COMMENT_LINE = re.compile(r"^\s*--.*$", re.MULTILINE)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _parser().parse_args(argv)
    if options.command is None:
        for name, query in sorted(all_queries().items()):
            print(f"{name:32}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("starcart").setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    try:
        with get_run_folder(spark):
            for name, rows in options.command(spark, options).items():
                _deliver(name, rows, options)
    except (FileNotFoundError, IncompleteDownload, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _refresh(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Transform the JSON responses in the landing folder into the five CSV tables."""
    responses = read_responses(spark, options.landing)
    return {
        "run": refresh_star(
            responses, options.csv_folder, _build_backfill(options), options.strict
        )
    }


def _load(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Load the four star schema tables from CSV files into a warehouse folder."""
    return {"load": load_star(spark, options.csv_folder, options.warehouse).report()}


def _reports(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Run the seven standard reports against a warehouse folder."""
    return run_reports(open_star(spark, options.warehouse))


def _sql(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Run one SQL statement against the star schema in a warehouse folder."""
    open_star(spark, options.warehouse)
    return {"result": spark.sql(options.statement)}


def _script(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Run a file of SQL statements, each terminated by a semicolon at the end of a line."""
    *statements, remainder = _STATEMENT_END.split(
        Path(options.file).read_text(encoding="utf-8-sig")
    )
    if _COMMENT_LINE.sub("", remainder).strip():
        raise ValueError(
            f"the last statement in {options.file} has no closing semicolon"
        )
    open_star(spark, options.warehouse)
    return {
        f"result_{index}": spark.sql(statement)
        for index, statement in enumerate(statements, start=1)
    }


def _chain(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Run the refresh, load and report steps as one resumable pipeline."""
    responses = read_responses(spark, options.landing)
    result = run_pipeline(
        responses, options.workspace, _build_backfill(options), options.strict
    )
    return {"run": result.run, **result.reports}


def _query(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Run a registered query on a folder of raw tables."""
    query = all_queries().get(options.name)
    if query is None:
        raise ValueError(
            f"there is no query named {options.name}; see the list command"
        )
    if options.output is None:
        return {options.name: query(spark, options.data_folder)}
    if "output" not in inspect.signature(query).parameters:
        raise ValueError(f"{options.name} keeps no tables; use --save for its result")
    return {options.name: query(spark, options.data_folder, output=options.output)}


def _build_backfill(options: argparse.Namespace) -> Backfill:
    return Backfill(options.end, options.months, options.seed)


def _deliver(name: str, rows: DataFrame, options: argparse.Namespace) -> None:
    if options.save is None:
        print(name)
        rows.show(options.show, truncate=False)
        return
    write = write_csv_table if options.format == "csv" else write_table
    write(rows, f"{options.save}/{name}")
    print(f"{name} saved in {options.save}/{name}")


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--master", help="Spark master, such as local[8]")
    common_parser.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    common_parser.add_argument(
        "--save", metavar="FOLDER", help="write whole results instead of printing"
    )
    common_parser.add_argument(
        "--format", choices=("parquet", "csv"), default="parquet"
    )

    defaults = Backfill()
    refresh_parser = argparse.ArgumentParser(add_help=False)
    date_group = refresh_parser.add_argument_group("made-up order dates")
    date_group.add_argument(
        "--end", type=date.fromisoformat, default=defaults.end, metavar="YYYY-MM-DD"
    )
    date_group.add_argument("--months", type=int, default=defaults.months)
    date_group.add_argument("--seed", type=int, default=defaults.seed)
    refresh_parser.add_argument(
        "--strict", action="store_true", help="stop if a page never arrived"
    )

    parser = argparse.ArgumentParser(
        prog="starcart", description="Retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *arguments: str, with_refresh_options: bool = False
    ) -> argparse.ArgumentParser:
        parents = (
            [common_parser, refresh_parser] if with_refresh_options else [common_parser]
        )
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        for argument in arguments:
            subparser.add_argument(argument)
        subparser.set_defaults(command=command)
        return subparser

    add_command("refresh", _refresh, "landing", "csv_folder", with_refresh_options=True)
    add_command("load", _load, "csv_folder", "warehouse")
    add_command("reports", _reports, "warehouse")
    add_command("sql", _sql, "warehouse", "statement")
    add_command("script", _script, "warehouse", "file")
    add_command("chain", _chain, "landing", "workspace", with_refresh_options=True)
    query_parser = add_command("query", _query, "name", "data_folder")
    query_parser.add_argument(
        "--output", metavar="FOLDER", help="where a job keeps tables and resumes"
    )
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser
