"""The command line: run the job or one of its stages, and look at its tables."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import functions as F

from shopstrata.feeds import FEEDS, Feed
from shopstrata.operators.checks import QualityGateError, add_report_position
from shopstrata.operators.merge import MergeConflictError
from shopstrata.plans.bronze import MixedTrackingError
from shopstrata.plans.ingestion import report_files
from shopstrata.plans.medallion import (
    DEFAULT_SCHEMA,
    STAGES,
    MedallionJob,
    UncheckedSilverError,
)
from shopstrata.plans.run_reports import table_counts
from shopstrata.plans.warehouse import Warehouse
from shopstrata.session import build_session
from shopstrata.sources.landing import ColumnBinding, FolderLanding, MissingFeedError
from shopstrata.sources.locations import Location
from shopstrata.sources.tables import MissingTableError
from shopstrata.streaming.bronze import merge_landed_files
from shopstrata.streaming.sinks import run_until_caught_up

log = logging.getLogger("shopstrata")

# Dedicated exit codes let a scheduler distinguish these errors from a crash (1) or usage error (2).
EXIT_CODES = {
    QualityGateError: 3,
    MissingFeedError: 4,
    MergeConflictError: 5,
    MissingTableError: 6,
    UncheckedSilverError: 6,
    MixedTrackingError: 7,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"shopstrata {args.command}")
    feeds = list({feed.name: feed for feed in [*FEEDS, *args.feed]}.values())
    warehouse = Warehouse(Location(spark, args.tables), args.catalog_schema, feeds)
    try:
        args.action(warehouse, args)
    except tuple(EXIT_CODES) as error:
        log.error("%s", error)
        return EXIT_CODES[type(error)]
    return 0


def _run_batch(warehouse: Warehouse, args: argparse.Namespace) -> None:
    landing = replace(
        _build_landing(warehouse, args),
        binding=args.bind,
        source_files=args.source_files,
    )
    job = MedallionJob(
        landing,
        warehouse,
        as_of=args.as_of,
        strict=args.strict,
        record_after_gold=args.record_after_gold,
        quarantine=args.quarantine,
        incremental=args.incremental,
    )
    job.run(args.stages or STAGES)
    if not args.stages:
        _print_report(warehouse, args)


def _run_streaming(warehouse: Warehouse, args: argparse.Namespace) -> None:
    landing = _build_landing(warehouse, args)
    writers = [
        merge_landed_files(landing, table) for table in warehouse.bronze.values()
    ]
    warehouse.resume()
    report_files(landing.screen(landing.files(required=())))
    run_until_caught_up(warehouse.spark, *writers)


def _build_landing(warehouse: Warehouse, args: argparse.Namespace) -> FolderLanding:
    root = Location(warehouse.spark, args.landing)
    return FolderLanding(root, args.check_headers, feeds=warehouse.feeds)


def _parse_feed(definition: str) -> Feed:
    name, columns, key = definition.split(":")
    return Feed(name, tuple(columns.split(",")), tuple(key.split(",")))


def _print_report(warehouse: Warehouse, _: argparse.Namespace) -> None:
    if warehouse.audit_log.exists():
        is_latest = F.col("run_no") == warehouse.audit_log.note("run_no")
        warehouse.audit_log.read().filter(is_latest).show(truncate=False)
    if warehouse.quality_results.exists():
        results = add_report_position(warehouse.quality_results.read()).orderBy(
            "position"
        )
        results.show(results.count(), truncate=False)
    table_counts(warehouse).orderBy("table_name").show(truncate=False)


def _list_superseded(warehouse: Warehouse, _: argparse.Namespace) -> None:
    for table in warehouse.tables:
        for path in table.superseded():
            print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shopstrata", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--tables", required=True, help="folder of the stored tables"
        )
        subparser.add_argument(
            "--feed",
            type=_parse_feed,
            action="append",
            default=[],
            metavar="NAME:COLUMN,...:KEY,...",
            help="add a feed, or give one of the shop's further columns or another merge key",
        )
        subparser.set_defaults(action=action, catalog_schema=None)
        return subparser

    run = add_command("run", _run_batch, "ingest new files, clean, check and publish")
    stream = add_command(
        "stream",
        _run_streaming,
        "ingest new files with a checkpoint in place of the ledger",
    )
    for command in (run, stream):
        command.add_argument(
            "--landing", required=True, help="folder with one subfolder per feed"
        )
        command.add_argument(
            "--check-headers", action="store_true", help="fail on a wrong header"
        )
        command.add_argument(
            "--catalog-schema",
            default=DEFAULT_SCHEMA,
            help="schema in which SQL finds the tables",
        )
    run.add_argument(
        "--stages", nargs="+", choices=STAGES, help="run only these stages"
    )
    run.add_argument(
        "--as-of", type=date.fromisoformat, help="last valid order date; else today"
    )
    run.add_argument(
        "--strict", action="store_true", help="refuse files with conflicting rows"
    )
    run.add_argument(
        "--record-after-gold",
        action="store_true",
        help="record files only once Gold is published",
    )
    run.add_argument(
        "--bind",
        type=ColumnBinding,
        choices=list(ColumnBinding),
        default=ColumnBinding.POSITION,
        help="how fields find their columns",
    )
    run.add_argument(
        "--source-files", action="store_true", help="keep each row's file with it"
    )
    mode = run.add_mutually_exclusive_group()
    mode.add_argument(
        "--quarantine", action="store_true", help="hold back rows that fail checks"
    )
    mode.add_argument(
        "--incremental", action="store_true", help="rewrite only rows that change"
    )
    add_command(
        "report",
        _print_report,
        "show the latest run, its quality results and the row counts",
    )
    add_command(
        "superseded", _list_superseded, "list old table versions that can be expired"
    )
    return parser
